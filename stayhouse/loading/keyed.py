"""Key-based inserts and upserts, without validation rules or foreign key checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.loading.loader import is_blank
from stayhouse.quality.quarantine import to_quarantine_records, quarantine
from stayhouse.results import JobResult
from stayhouse.schema import Table
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.warehouse import Warehouse, new_load_id


def insert_new(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, load_id: str | None = None
) -> JobResult:
    """Append the batch's non-blank rows whose key isn't in the table yet. The report contains the inserted rows."""
    non_blank_df = batch_df.filter(~is_blank(table))
    inserted_df = warehouse.append_new(table, non_blank_df, load_id or new_load_id())
    inserted_count = inserted_df.count()
    return JobResult.finished(
        "insert_new",
        {"inserted": inserted_count, "skipped": non_blank_df.count() - inserted_count},
        inserted_df,
    )


def get_current_table(warehouse: Warehouse, table: Table) -> VersionedTable:
    """Return `<table>_current`, which holds the latest version and first export date of each key."""
    columns = {**table.columns, "first_export_date": "date"}
    return VersionedTable(
        warehouse, replace(table, name=f"{table.name}_current", columns=columns)
    )


def upsert(warehouse: Warehouse, table: Table, batch_df: DataFrame) -> None:
    """Merge exported rows into the table from `get_current_table`, inserting new keys and updating existing ones.

    The latest export takes precedence and ties go to the greatest row, so the merge is idempotent and
    independent of batch order. Rows with a null in their key are quarantined.
    """
    non_key_cols = [name for name in table.content if name not in table.key]

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy(*table.key)
            .agg(
                F.max(F.struct("export_date", *non_key_cols)).alias("latest"),
                F.min("first_export_date").alias("first_export_date"),
            )
            .select(*table.key, "latest.*", "first_export_date")
        )

    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in table.key))
    null_key_df = to_quarantine_records(
        batch_df.filter(~has_key), table, F.lit("no key")
    )
    quarantine(warehouse, null_key_df, new_load_id())
    current_table = get_current_table(warehouse, table)
    changes_df = batch_df.filter(has_key).select(
        *table.columns, F.col("export_date").alias("first_export_date")
    )
    current_table.merge(changes_df, get_latest_versions, current_table.next_revision())

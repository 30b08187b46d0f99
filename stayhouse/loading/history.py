"""Initial loads, backfills and dry-run audits of historical nightly exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions.text import row_digest
from stayhouse.loading.ledger import close_run, table_totals
from stayhouse.loading.loader import Load, as_nightly_batches, as_one_batch, is_blank
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.ranking import get_latest_per_key
from stayhouse.operators.star import sum_facts_by_key
from stayhouse.quality.foreign_keys import drop_orphans
from stayhouse.quality.rules import apply_rules, is_rejected
from stayhouse.results import JobResult
from stayhouse.schema import LOAD_ORDER, NIGHTLY_FACTS, Table
from stayhouse.session import run_concurrently, create_literal_df
from stayhouse.storage.scratch import materialize


def load_all_tables(load: Load, read_table: Callable[[Table], DataFrame]) -> JobResult:
    """Load each of the ten tables as one batch."""
    started_at = datetime.now(UTC)
    ledger_df = load.run(
        {
            table: as_one_batch(table, read_table(table), "initial load")
            for table in LOAD_ORDER
        }
    )
    return close_run(
        load.warehouse, "initial_load", load.load_id, started_at, ledger_df
    )


def build_load_report(ledger_df: DataFrame) -> DataFrame:
    """Return row counts by outcome, including blank rows, for each of the ten tables and in total."""
    tables_df = create_literal_df(
        ledger_df.sparkSession, [{"table_name": table.name} for table in LOAD_ORDER]
    )
    entries_df = union_all(
        [ledger_df.withColumn("rows_read", F.expr("rows_read + blank_rows")), tables_df]
    )
    count_cols = [
        "rows_read",
        "blank_rows",
        "rule_rejected",
        "orphan_rejected",
        "inserted",
        "error_count",
    ]
    return table_totals(entries_df, count_cols)


def backfill(
    load: Load,
    table: Table,
    exports_df: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> JobResult:
    """Replay a table's exports from `start_date` to `end_date` inclusive, one batch per export date."""
    started_at = datetime.now(UTC)
    if start_date:
        exports_df = exports_df.filter(F.col("export_date") >= start_date)
    if end_date:
        exports_df = exports_df.filter(F.col("export_date") <= end_date)
    ledger_df = load.run({table: as_nightly_batches(table, exports_df)})
    return close_run(load.warehouse, "backfill", load.load_id, started_at, ledger_df)


def get_loadable_rows(
    table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the exported rows that a load would accept: non-blank, repaired, valid and not orphaned."""
    valid_df = apply_rules(read_table(table).filter(~is_blank(table))).filter(
        ~is_rejected()
    )
    return drop_orphans(table, valid_df.select(*table.columns), read_table)


def get_first_versions(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the row from the earliest export; ties go to the greatest row.

    Rows with a null in their key can only be distinguished by content, so they are deduplicated by content.
    """
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in table.key))
    content_hash = F.when(has_null_key, row_digest(table.content))
    annotated_df = df.withColumns(
        {"_content": content_hash, "_age": -F.unix_date("export_date")}
    )
    return get_latest_per_key(annotated_df, [*table.key, "_content"], ["_age"]).select(
        *df.columns
    )


def audit_insert_only_load(
    read_table: Callable[[Table], DataFrame], tables: Sequence[Table] = NIGHTLY_FACTS
) -> DataFrame:
    """Count the inserts, skipped duplicates and lost updates of an insert-only load, per table and export date."""

    def build_row_counts(table: Table) -> DataFrame:
        exports_df = read_table(table)
        blank_flag = is_blank(table).cast("int")
        read_counts_df = exports_df.select(
            "export_date", F.lit(1).alias("rows_read"), blank_flag.alias("blank_rows")
        )
        skipped_counts_df = find_skipped_rows(table, exports_df).selectExpr(
            "export_date",
            "IF(changed, 0, copies) AS skipped_same",
            "IF(changed, copies, 0) AS skipped_changed",
        )
        return union_all([read_counts_df, skipped_counts_df]).withColumn(
            "table_name", F.lit(table.name)
        )

    group_cols = ["table_name", "export_date"]
    totals_df = sum_facts_by_key(
        run_concurrently(read_table(tables[0]).sparkSession, build_row_counts, tables),
        group_cols,
    ).fillna(0)
    inserted_sql = "rows_read - blank_rows - skipped_same - skipped_changed AS inserted"
    return totals_df.selectExpr(
        *group_cols,
        "rows_read",
        "blank_rows",
        inserted_sql,
        "skipped_same",
        "skipped_changed",
    )


def find_skipped_rows(table: Table, exports_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose key appeared in an earlier export, with their number of `copies`.

    `changed` is true unless identical content appeared in the key's first export. Full rows are compared
    only for the few keys that span several export dates.
    """
    non_blank_df = exports_df.filter(~is_blank(table))
    date_ranges_df = non_blank_df.groupBy(*table.key).agg(
        F.min("export_date").alias("key_since"), F.max("export_date").alias("until")
    )
    resent_keys_df = materialize(
        date_ranges_df.filter("key_since < until").drop("until"), "resent"
    )
    versions_df = (
        join_lookup(non_blank_df, resent_keys_df, table.key, "inner")
        .groupBy(*table.columns, "key_since")
        .count()
    )
    # Duplicates are already aggregated, so each window partition has at most one row per export date.
    content_first_seen = F.min("export_date").over(Window.partitionBy(*table.content))
    return (
        versions_df.withColumn("changed", content_first_seen > F.col("key_since"))
        .filter("export_date > key_since")
        .selectExpr(
            *table.columns,
            "key_since AS first_export_date",
            "changed",
            "count AS copies",
        )
    )

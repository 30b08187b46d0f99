"""Quarantine storage for rows rejected during a load."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import row_digest, row_json
from stayhouse.quality.rules import ROOM_CAP, apply_rules, is_rejected
from stayhouse.schema import Table
from stayhouse.session import run_concurrently
from stayhouse.storage.warehouse import Warehouse

# All sources share one table: `record` is the raw CSV text, or the row as JSON.
_QUARANTINE_COLUMNS = {
    "table_name": "string",
    "source": "string",
    "reason": "string",
    "record": "string",
}
QUARANTINE = Table(
    "quarantine", {**_QUARANTINE_COLUMNS, "digest": "binary"}, key=("digest",)
)


def quarantine(warehouse: Warehouse, records_df: DataFrame, load_id: str) -> None:
    """Append the records that are not already in the quarantine table, matching on digest."""
    warehouse.append_new(
        QUARANTINE,
        records_df.select(
            *_QUARANTINE_COLUMNS, row_digest(_QUARANTINE_COLUMNS).alias("digest")
        ),
        load_id,
    )


def to_quarantine_records(df: DataFrame, table: Table, reason: Column) -> DataFrame:
    """Convert a table's exported rows to the quarantine schema, using the export date as `source`."""
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col("export_date").cast("string").alias("source"),
        reason.alias("reason"),
        row_json(table.columns).alias("record"),
    )


def split_by_rules(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    load_id: str,
    room_cap: int = ROOM_CAP,
) -> tuple[DataFrame, DataFrame]:
    """Apply the rules, then append valid rows to `<table>_clean` and the rest, with `violations`, to `<table>_quarantine`."""
    checked_df = apply_rules(df, room_cap)
    clean_table = replace(table, name=f"{table.name}_clean")
    quarantine_table = replace(
        table,
        name=f"{table.name}_quarantine",
        columns={**table.columns, "violations": "string"},
    )
    outputs = [
        (clean_table, checked_df.filter(~is_rejected())),
        (quarantine_table, checked_df.filter(is_rejected())),
    ]
    return tuple(
        run_concurrently(
            warehouse.spark, lambda output: warehouse.append(*output, load_id), outputs
        )
    )

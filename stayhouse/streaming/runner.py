"""Shared helpers for starting streaming jobs and writing each micro-batch exactly once.

Writes are idempotent: they are keyed by batch ID, and the warehouse skips IDs it has already committed.
When Spark retries a micro-batch after a failure, only the missing writes are performed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.operators.joins import join_lookup, find_matching_keys
from stayhouse.schema import Table
from stayhouse.storage.scratch import materialize, scratch_scope
from stayhouse.storage.warehouse import Warehouse


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`.

    `every` is the trigger interval; without it, the query processes all available data and stops.
    The checkpoint is stored in the warehouse because batch IDs are only meaningful together with it.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )


def make_load_id(name: str, batch_id: int) -> str:
    """Return the load ID for a job's micro-batch."""
    return f"{name}-{batch_id:012d}"


def build_date_filter(df: DataFrame, date_col: str) -> Column:
    """Build a filter on the distinct dates in `df`, enabling data skipping when scanning a large table.

    Collecting the dates to the driver is safe because dates have low cardinality.
    """
    return F.col(date_col).isin(df.agg(F.collect_set(date_col)).first()[0])


def deduplicate_across_batches(
    warehouse: Warehouse, seen_table: Table, df: DataFrame, date_col: str, load_id: str
) -> DataFrame:
    """Return the distinct rows not seen in any earlier micro-batch, and append them to `seen_table`.

    Duplicates can arrive arbitrarily late, so a watermark could not bound the streaming state. Using a
    table instead needs no executor memory, and each batch reads only the dates that it contains.
    """
    df = materialize(df.distinct(), "arrived")
    seen_df = warehouse.read_without(seen_table, load_id).filter(
        build_date_filter(df, date_col)
    )
    new_df = join_lookup(
        df, find_matching_keys(seen_df, df, seen_table.key), seen_table.key, "left_anti"
    )
    return warehouse.append(seen_table, new_df.sortWithinPartitions(date_col), load_id)


def sum_by_keys(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combine function for `VersionedTable.merge` that sums all non-key columns per key."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return combine

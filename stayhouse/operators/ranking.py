"""Latest row, top N and row numbering per key, without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup
from stayhouse.storage.scratch import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by `order_by`, breaking ties on the other columns; nulls sort lowest.

    This runs as an aggregation, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, numbered from 1 in `position`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows consecutively from 1 by `order_by`, restarting for each group of `within`.

    A window would send a whole group to one task. Instead, rows are sorted globally and numbered
    within each partition, and only the per-partition counts are combined to compute the offsets.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_mark": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(id_cols), "sorted"
    )
    partition_stats_df = sorted_df.groupBy(*within, "_slice").agg(
        F.count("*").alias("_size"), F.max("_mark").alias("_last_mark")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets_df = partition_stats_df.select(
        *within, "_slice", (last_row_number - F.col("_last_mark")).alias("_offset")
    )
    joined_df = join_lookup(sorted_df, offsets_df, [*within, "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_mark") + F.col("_offset")).alias(output_col)
    )

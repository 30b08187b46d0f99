"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup

SKETCH_ACCURACY = 10_000


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the `size`, `median` and any additional `aggregates` of the non-null values per key.

    Spark's built-in exact percentile holds all of a group's values in one task. Instead, a quantile
    sketch first gives lower and upper bounds for each median, with a margin of twice its error bound.
    Values below the lower bound are only counted, and just the distinct values within the bounds, at
    most 6 / `accuracy` of the group, are sorted. Decimal values give an exact decimal median.
    """
    margin = 2 / accuracy
    non_null_df = df.filter(F.col(value_col).isNotNull())
    group_stats_df = non_null_df.groupBy(*keys).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
        F.count("*").alias("size"),
        *aggregates,
    )
    passthrough_cols = [
        name for name in group_stats_df.columns if name not in (*keys, "_bracket")
    ]
    passthrough_aggs = [F.max(name).alias(name) for name in passthrough_cols]

    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]
    value_counts_df = (
        join_lookup(non_null_df, group_stats_df, keys)
        .filter(F.col(value_col) <= upper_bound)
        .groupBy(
            *keys,
            F.when(F.col(value_col) >= lower_bound, F.col(value_col)).alias("_value"),
        )
        .agg(F.count("*").alias("_rows"), *passthrough_aggs)
    )
    value_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value"))
    ranked_df = value_counts_df.withColumn("_rank", F.sum("_rows").over(value_window))
    median_low = F.min(F.when(2 * F.col("_rank") >= F.col("size"), F.col("_value")))
    median_high = F.min(F.when(2 * F.col("_rank") > F.col("size"), F.col("_value")))
    return ranked_df.groupBy(*keys).agg(
        ((median_low + median_high) / 2).alias("median"), *passthrough_aggs
    )

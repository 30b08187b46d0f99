"""Daily counts of active date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_active_intervals_per_day(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    days_df: DataFrame,
) -> DataFrame:
    """Count the intervals with `start_col <= day < end_col` per key and `day` of `days_df`.

    The count is returned in `ranges`; zero counts are omitted. Each interval emits +1 at its start
    and -1 at its exclusive end, so its length does not affect the cost and the deltas are partially
    aggregated before the shuffle. The running total processes one row per key and date.
    Intervals with a null bound or reversed bounds are ignored.
    """
    boundary_events = F.array(
        F.struct(F.col(start_col).alias("_from"), F.lit(1).alias("_change")),
        F.struct(F.col(end_col).alias("_from"), F.lit(-1).alias("_change")),
    )
    deltas_df = (
        intervals_df.filter(F.col(start_col) < F.col(end_col))
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "_from")
        .agg(F.sum("_change").alias("_change"))
    )
    date_window = Window.partitionBy(*keys).orderBy("_from")
    running_totals_df = deltas_df.withColumns(
        {
            "ranges": F.sum("_change").over(date_window),
            "_until": F.lead("_from").over(date_window),
        }
    )
    clipped_df = running_totals_df.filter(F.col("ranges") > 0).withColumns(
        {
            "_first": F.greatest("_from", days_df.agg(F.min("day")).scalar()),
            "_last": F.least(
                F.date_sub("_until", 1), days_df.agg(F.max("day")).scalar()
            ),
        }
    )
    active_days = F.when(
        F.col("_first") <= F.col("_last"),
        F.sequence(F.unix_date("_first"), F.unix_date("_last")),
    )
    return (
        clipped_df.select(*keys, "ranges", F.explode(active_days).alias("_day"))
        .select(*keys, F.date_from_unix_date("_day").alias("day"), "ranges")
        .join(days_df, "day", "left_semi")
    )

"""Lag and run-length encoding for time series too long for one task.

Each series is first partitioned by minute. Only the first and last rows of a minute depend on
other minutes, so a second window combines just those; interior rows stay partitioned by minute.
No window partition holds more than one minute of a series, or two rows for each of its minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions.dates import epoch_minute


def add_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's time and value, null for a series' first row.

    Timestamps must be unique within a series.
    """
    point = F.struct(time_col, value_col)
    minute_window = Window.partitionBy(*keys, "_minute").orderBy(time_col)
    lagged_df = df.withColumn("_minute", epoch_minute(time_col)).withColumns(
        {
            "previous": F.lag(point).over(minute_window),
            "_next": F.lead(time_col).over(minute_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_minute"))
    ).orderBy(time_col)
    previous = F.coalesce("previous", F.lag(point).over(boundary_window))
    return lagged_df.select(*df.columns, previous.alias("previous"))


def collapse_constant_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive equal values, using null-safe equality.

    Besides the keys and the value, a run has `valid_from`, `valid_to` (the start of the next run,
    null for the last), its number of `observations` and the `previous_value`.
    Timestamps must be unique within a series.
    """
    minute_runs_df = _find_runs_per_minute(df, keys, time_col, value_col)
    is_interior = ~F.col("_opens_minute") & F.col("valid_to").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_zone").orderBy("valid_from")
    previous = F.when(
        F.col("_opens_minute"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col("previous_value"))
    linked_df = minute_runs_df.withColumn(
        "_zone", F.when(is_interior, F.col("_minute"))
    ).withColumns(
        {
            "previous_value": previous,
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(boundary_window)
            ),
        }
    )
    value_changed = ~F.col(value_col).eqNullSafe(F.col("previous_value"))
    return (
        linked_df.withColumn("_run", F.count_if(value_changed).over(boundary_window))
        .groupBy(*keys, "_zone", "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
            F.min_by("previous_value", "valid_from").alias("previous_value"),
        )
        .drop("_zone", "_run")
    )


def _find_runs_per_minute(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    minute_window = Window.partitionBy(*keys, "_minute").orderBy(time_col)
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumn("_minute", epoch_minute(time_col)).withColumns(
        {
            "_number": F.row_number().over(minute_window),
            "_minute_size": F.count("*").over(full_minute_window),
            "previous_value": F.lag(value_col).over(minute_window),
        }
    )
    is_first_in_minute = F.col("_number") == 1
    run_starts_df = numbered_df.filter(
        is_first_in_minute | ~F.col(value_col).eqNullSafe(F.col("previous_value"))
    )
    next_run_start = F.coalesce(
        F.lead("_number").over(minute_window), F.col("_minute_size") + 1
    )
    return run_starts_df.select(
        *keys,
        "_minute",
        value_col,
        "previous_value",
        is_first_in_minute.alias("_opens_minute"),
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(minute_window).alias("valid_to"),
        (next_run_start - F.col("_number")).alias("observations"),
    )

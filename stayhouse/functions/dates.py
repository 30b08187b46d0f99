"""Date helpers that are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date_col) >= 5


def epoch_minute(ts_col: str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.expr(
        f"unix_date(date(`{ts_col}`)) * 1440L + hour(`{ts_col}`) * 60 + minute(`{ts_col}`)"
    )


def period_start(ts_col: str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its `minutes`-long interval, aligned to the hour."""
    date_hour_parts = (
        extract(ts_col) for extract in (F.year, F.month, F.dayofmonth, F.hour)
    )
    return F.make_timestamp_ntz(
        *date_hour_parts, F.minute(ts_col) - F.minute(ts_col) % minutes, F.lit(0)
    )


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(col_name)
    )


def date_spine_for_months(
    spark: SparkSession, months: Sequence[tuple[int, int]], col_name: str
) -> DataFrame:
    """Return one row per day in the given (year, month) pairs, which need not be consecutive."""
    month_starts = [date(year, month, 1) for year, month in months]
    end_date = max(month_starts).replace(day=monthrange(*max(months))[1])
    return date_spine(spark, min(month_starts), end_date, col_name).filter(
        F.trunc(col_name, "month").isin(month_starts)
    )

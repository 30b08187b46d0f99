"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.dates import date_key, date_spine, is_weekend
from stayhouse.operators.ranking import get_latest_per_key

PEAK_MONTHS = (6, 7, 8)


def calendar(
    holidays: DataFrame,
    start_date: date,
    end_date: date,
    peak_months: Sequence[int] = PEAK_MONTHS,
) -> DataFrame:
    """Build one row per day from `start_date` to `end_date` with week, season, weekend and holiday attributes.

    `holidays` provides `is_holiday` and `holiday_name` by `full_date`; missing dates are non-holidays.
    """
    deduped_holidays = get_latest_per_key(
        holidays.select("full_date", "is_holiday", "holiday_name"),
        ["full_date"],
        ["is_holiday"],
    )
    full_date = F.col("full_date")
    is_peak_month = F.month(full_date).isin(*peak_months)
    spine = date_spine(holidays.sparkSession, start_date, end_date, "full_date")
    return spine.join(deduped_holidays, "full_date", "left").select(
        date_key(full_date).alias("date_key"),
        full_date,
        (F.weekday(full_date) + 1).alias("day_of_week"),
        F.date_format(full_date, "EEEE").alias("day_name"),
        F.dayofmonth(full_date).alias("day_of_month"),
        F.weekofyear(full_date).alias("week_number"),
        F.month(full_date).alias("month_number"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        F.when(is_peak_month, "Peak Summer").otherwise("Non-peak").alias("season_name"),
        is_peak_month.alias("is_peak_month"),
        is_weekend(full_date).alias("is_weekend"),
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        "holiday_name",
    )

"""Forecast rooms sold per room type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions.numbers import ratio, total
from stayhouse.models.fitting import COEFFICIENT_DIGITS
from stayhouse.operators.joins import join_lookup
from stayhouse.operators.star import get_member_dimension, join_date_dimension
from stayhouse.storage.scratch import materialize

HORIZON_DAYS = 14

# Exponential decay half-lives, in days, for the hotel's demand level and each room type's share of it.
LEVEL_HALF_LIFE = 5
SHARE_HALF_LIFE = 56


def forecast_rooms(
    revenue: DataFrame,
    dates: DataFrame,
    members: DataFrame,
    start_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual sales per room type for `horizon_days` from `start_date`, trained on prior days.

    Sales per room type are too sparse to model individually, so the forecast is the product of the
    hotel's recent demand level, a day-type (weekday or holiday) factor and the room type's long-run share.
    """
    day_type = (
        F.when(F.col("is_holiday"), "holiday")
        .otherwise(F.dayname("stay_date"))
        .alias("kind")
    )
    sales = materialize(
        join_date_dimension(revenue, dates)
        .withColumnRenamed("full_date", "stay_date")
        .groupBy("room_type_id", "stay_date", day_type)
        .agg(total("rooms_sold").alias("rooms")),
        "sales",
    )
    history = sales.filter(F.col("stay_date") < start_date).withColumn(
        "age", F.datediff(F.lit(start_date), "stay_date") - 1
    )

    daily_totals = history.groupBy("age", "kind").agg(F.sum("rooms").alias("rooms"))
    factors = _compute_day_type_factors(daily_totals)
    level = join_lookup(daily_totals, factors, ["kind"]).agg(
        ratio(
            _decay_weighted_sum("rooms", LEVEL_HALF_LIFE),
            _decay_weighted_sum("factor", LEVEL_HALF_LIFE)
            * _decay_weighted_sum("rooms", SHARE_HALF_LIFE),
        )
    )
    shares = history.groupBy("room_type_id").agg(
        _decay_weighted_sum("rooms", SHARE_HALF_LIFE).alias("share")
    )

    forecast_dates = F.explode(
        F.array(
            *(F.date_add(F.lit(start_date), offset) for offset in range(horizon_days))
        )
    ).alias("stay_date")
    holidays = dates.groupBy(F.col("full_date").alias("stay_date")).agg(
        F.bool_or("is_holiday").alias("is_holiday")
    )
    grid = join_lookup(
        get_member_dimension(members, "room_type"), shares, ["room_type_id"]
    ).select("*", forecast_dates)
    grid = join_lookup(
        join_lookup(grid, holidays, ["stay_date"]).select("*", day_type),
        factors,
        ["kind"],
    )
    actuals = (
        sales.filter(F.col("stay_date") >= start_date)
        .groupBy("room_type_id", "stay_date")
        .sum("rooms")
    )
    forecast = F.col("share") * level.scalar() * F.coalesce("factor", F.lit(1.0))
    return join_lookup(
        grid,
        actuals.toDF("room_type_id", "stay_date", "rooms"),
        ["room_type_id", "stay_date"],
    ).select(
        "room_type_id",
        "stay_date",
        F.coalesce("rooms", F.lit(0)).alias("actual_rooms"),
        F.round(F.greatest(forecast, F.lit(0.0)), COEFFICIENT_DIGITS).alias(
            "forecast_rooms"
        ),
    )


def _decay_weighted_sum(column: str, half_life: int) -> Column:
    return F.sum(F.col(column) * F.pow(0.5, F.col("age") / half_life))


def _compute_day_type_factors(daily_totals: DataFrame) -> DataFrame:
    """Compute each day type's seasonality factor as its sales relative to the weekly mean."""
    week_window = Window.partitionBy(F.expr("age DIV 7"))
    with_weekly_mean = daily_totals.withColumn(
        "usual", F.avg("rooms").over(week_window)
    )
    return with_weekly_mean.groupBy("kind").agg(
        ratio(F.sum("rooms"), F.sum("usual")).alias("factor")
    )

"""The daily room revenue fact, derived from bookings, with the contribution profit of each sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup
from stayhouse.operators.ranking import get_latest_per_key
from stayhouse.operators.star import get_member_dimension, sum_facts_by_key
from stayhouse.revenue.bookings import has_status
from stayhouse.storage.scratch import materialize

_SALE_KEYS = ("room_type_id", "channel_id", "segment_id", "promotion_id")
_AMOUNT_COLUMNS = ("gross_room_revenue", "commission_amount", "promotion_cost")


def compute_daily_contribution(
    bookings_df: DataFrame, costs_df: DataFrame, dates: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return rooms sold, revenue, costs and contribution per night, room type, channel, segment and promotion.

    The amounts of each confirmed stay are allocated evenly across its nights, and each day's variable costs
    are allocated in proportion to the rooms sold that day. Null and negative amounts are treated as 0.
    """
    sales_df = materialize(_allocate_nightly_sales(bookings_df, dates), "sales")
    rooms_sold_df = sales_df.selectExpr("date_key", "rooms_sold AS day_rooms")
    daily_totals_df = sum_facts_by_key(
        [rooms_sold_df, _get_latest_variable_costs(costs_df, members_df)], ["date_key"]
    )
    return (
        join_lookup(sales_df, daily_totals_df, ["date_key"])
        .selectExpr(
            *sales_df.columns,
            "gross_room_revenue - commission_amount AS net_room_revenue",
            "coalesce(double(day_cost), 0) * rooms_sold / day_rooms AS variable_cost",
        )
        .withColumn(
            "room_contribution_profit",
            F.expr("net_room_revenue - promotion_cost - variable_cost"),
        )
    )


def _clamp_to_zero(column: str) -> Column:
    return F.greatest(column, F.lit(0))


def _allocate_nightly_sales(bookings_df: DataFrame, dates: DataFrame) -> DataFrame:
    """Allocate the amounts of confirmed stays evenly across their nights.

    Stays with the same keys and dates are aggregated before the explode, which generates only the nights
    within the date dimension's range.
    """
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in dates.agg(F.min("full_date"), F.max("full_date")).first()
    )
    first_night = F.greatest("check_in_date", min_date)
    last_night = F.least(F.date_sub("check_out_date", 1), max_date)
    night_count = F.datediff("check_out_date", "check_in_date")
    return (
        bookings_df.filter(
            has_status("confirmed") & (night_count > 0) & (first_night <= last_night)
        )
        .groupBy(*_SALE_KEYS, "check_in_date", "check_out_date")
        .agg(
            F.count("*").alias("rooms_sold"),
            *(
                F.sum(_clamp_to_zero(name)).cast("double").alias(name)
                for name in _AMOUNT_COLUMNS
            ),
        )
        .withColumn("stay_date", F.explode(F.sequence(first_night, last_night)))
        .join(dates.selectExpr("date_key", "full_date AS stay_date"), "stay_date")
        .groupBy("date_key", "stay_date", *_SALE_KEYS)
        .agg(
            F.sum("rooms_sold").alias("rooms_sold"),
            *(F.sum(F.col(name) / night_count).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )


def _get_latest_variable_costs(costs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return the latest exported cost for each day and variable cost category."""
    variable_categories_df = get_member_dimension(
        members_df, "cost_category", is_fixed="is_fixed_cost"
    ).filter("NOT is_fixed")
    latest_costs_df = get_latest_per_key(
        costs_df, ["date_key", "cost_category_id"], ["export_date", "cost_amount"]
    )
    variable_costs_df = latest_costs_df.join(
        variable_categories_df, "cost_category_id", "left_semi"
    )
    return variable_costs_df.select(
        "date_key", _clamp_to_zero("cost_amount").alias("day_cost")
    )

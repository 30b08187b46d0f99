"""Reports on room sales against capacity, and on the revenue mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.dates import is_weekend
from stayhouse.functions.numbers import percentage, ratio, total
from stayhouse.operators.joins import union_all
from stayhouse.operators.star import get_member_dimension, join_date_dimension


def _union_sales_and_capacity(
    revenue_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Union sales and capacity rows, so that one aggregation covers both without join fan-out."""
    return union_all(
        [
            revenue_df.select(
                "date_key", "room_type_id", "rooms_sold", "net_room_revenue"
            ),
            inventory_df.select("date_key", "room_type_id", "sellable_rooms"),
        ]
    )


def compute_monthly_room_type_kpis(
    revenue_df: DataFrame,
    inventory_df: DataFrame,
    dates: DataFrame,
    members_df: DataFrame,
) -> DataFrame:
    """Return occupancy, ADR and RevPAR per month and room type, with ADR as a percentage of the rack rate."""
    monthly_df = (
        join_date_dimension(_union_sales_and_capacity(revenue_df, inventory_df), dates)
        .groupBy("month", "room_type_id")
        .agg(
            total("sellable_rooms").alias("rooms_available"),
            total("rooms_sold").alias("rooms_sold"),
            total("net_room_revenue").alias("net_revenue"),
        )
    )
    room_types_df = get_member_dimension(
        members_df, "room_type", room_type_name="member_name", rack_rate="rack_rate_vnd"
    )
    adr = ratio("net_revenue", "rooms_sold")
    return monthly_df.join(room_types_df, "room_type_id").select(
        "month",
        "room_type_id",
        "room_type_name",
        "rooms_available",
        "rooms_sold",
        "net_revenue",
        percentage("rooms_sold", "rooms_available").alias("occupancy_pct"),
        adr.alias("adr"),
        ratio("net_revenue", "rooms_available").alias("revpar"),
        percentage(adr, "rack_rate").alias("rack_rate_pct"),
    )


def find_overbooked_days(revenue_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the days on which a room type's rooms sold across all channels exceeded its sellable rooms.

    Capacity is the maximum recorded value, so duplicate inventory rows do not inflate it.
    """
    return (
        _union_sales_and_capacity(revenue_df, inventory_df)
        .filter("date_key IS NOT NULL AND room_type_id IS NOT NULL")
        .groupBy("date_key", "room_type_id")
        .agg(
            F.sum("rooms_sold").alias("rooms_sold"),
            F.max("sellable_rooms").alias("sellable_rooms"),
        )
        .withColumn("excess_rooms", F.col("rooms_sold") - F.col("sellable_rooms"))
        .filter(F.col("excess_rooms") > 0)
    )


def compute_revenue_mix(
    revenue_df: DataFrame, dates: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return revenue by month, day type, channel category and segment group, with all subtotals.

    A null attribute marks a subtotal. The fact table is pre-aggregated by day, channel and segment, so
    neither the joins nor the cube's 16x row expansion run on the raw fact rows.
    """
    daily_totals_df = revenue_df.groupBy("date_key", "channel_id", "segment_id").agg(
        F.count("*").alias("revenue_rows"),
        total("rooms_sold").alias("rooms_sold"),
        total("gross_room_revenue").alias("gross_revenue"),
        total("net_room_revenue").alias("net_revenue"),
    )
    measure_dtypes = daily_totals_df.dtypes[3:]
    day_type = (
        F.when(F.col("is_holiday"), "holiday")
        .when(is_weekend("full_date"), "weekend")
        .otherwise("weekday")
    )
    return (
        join_date_dimension(daily_totals_df, dates)
        .join(
            get_member_dimension(
                members_df, "channel", channel_category="member_group"
            ),
            "channel_id",
            "left",
        )
        .join(
            get_member_dimension(members_df, "segment", segment_group="member_group"),
            "segment_id",
            "left",
        )
        .fillna("Unknown", ["channel_category", "segment_group"])
        .withColumn("day_type", day_type)
        .cube("month", "day_type", "channel_category", "segment_group")
        .agg(*(F.sum(name).cast(dtype).alias(name) for name, dtype in measure_dtypes))
        .withColumn("adr", ratio("net_revenue", "rooms_sold"))
    )

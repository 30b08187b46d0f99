"""Benchmark the group's own prices and occupancy against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import percentage, ratio
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.medians import compute_exact_median
from stayhouse.operators.ranking import get_top_n_per_key
from stayhouse.operators.star import join_date_dimension, sum_facts_by_key
from stayhouse.revenue.bookings import get_current_bookings
from stayhouse.storage.scratch import materialize

NEAREST_COMPETITOR_COUNT = 5


def get_current_prices(snapshots_df: DataFrame) -> DataFrame:
    """Return the lowest one-night price per hotel and check-in date from the latest collection day with a price."""
    latest_then_lowest = F.struct(
        (-F.unix_date(snapshot.collection_day())).alias("age"),
        F.col("discounted_price_vnd").alias("price"),
    )
    return (
        snapshots_df.filter(snapshot.is_comparable())
        .groupBy("checkin_date", "hotel_id")
        .agg(F.min(latest_then_lowest)["price"].alias("price_vnd"))
    )


def _aggregate_own_daily_totals(dates: DataFrame, *fact_dfs: DataFrame) -> DataFrame:
    daily_totals_df = join_date_dimension(
        sum_facts_by_key(fact_dfs, ["date_key"]), dates
    ).drop("date_key", "month", "is_holiday")
    return sum_facts_by_key(
        [daily_totals_df.withColumnRenamed("full_date", "checkin_date")],
        ["checkin_date"],
    )


def compute_star_class_index(
    snapshots_df: DataFrame,
    hotels_df: DataFrame,
    revenue_df: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Compute the group's gross ADR as a percentage of the median competitor price, per check-in date and star class."""
    competitors_df = hotels_df.filter(F.col("hotel_type") == "Competitor").selectExpr(
        "hotel_id", "coalesce(star_rating, 0) AS star_rating"
    )
    prices_df = get_current_prices(snapshots_df).join(competitors_df, "hotel_id")
    medians_df = compute_exact_median(
        prices_df, ["checkin_date", "star_rating"], "price_vnd"
    )
    own_totals_df = _aggregate_own_daily_totals(
        dates, revenue_df.select("date_key", "gross_room_revenue", "rooms_sold")
    )
    own_adr = ratio("gross_room_revenue", "rooms_sold")
    return medians_df.join(own_totals_df, "checkin_date", "left").select(
        "checkin_date",
        "star_rating",
        F.col("size").alias("hotels"),
        F.col("median").cast("double").alias("median_price_vnd"),
        own_adr.alias("own_adr"),
        percentage(own_adr, "median").alias("price_index"),
    )


def find_nearest_competitors(
    snapshots_df: DataFrame, hotels_df: DataFrame, count: int = NEAREST_COMPETITOR_COUNT
) -> DataFrame:
    """Return the closest-priced competitors per check-in date, with the group's price and its rank (1 is cheapest)."""
    own_hotels_df = hotels_df.filter(F.col("hotel_type") == "Internal").selectExpr(
        "hotel_id", "true AS is_own"
    )
    prices_df = materialize(
        get_current_prices(snapshots_df).join(own_hotels_df, "hotel_id", "left"),
        "prices",
    )
    own_prices_df = (
        prices_df.filter("is_own")
        .groupBy("checkin_date")
        .agg(F.min("price_vnd").alias("own_price_vnd"))
    )
    competitors_df = join_lookup(
        prices_df.filter("is_own IS NULL"), own_prices_df, ["checkin_date"], "inner"
    )
    gap = F.col("price_vnd") - F.col("own_price_vnd")
    ranks_df = competitors_df.groupBy("checkin_date").agg(
        (F.count_if(gap < 0) + 1).alias("own_rank")
    )
    nearest_df = get_top_n_per_key(
        competitors_df, ["checkin_date"], [F.abs(gap), "hotel_id"], count
    )
    return nearest_df.join(ranks_df, "checkin_date").select(
        "checkin_date", "position", "hotel_id", "price_vnd", "own_price_vnd", "own_rank"
    )


def compute_sellout_pressure(
    snapshots_df: DataFrame,
    revenue_df: DataFrame,
    inventory_df: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Compute the share of hotels sold out when last observed, per check-in date and area, with the group's occupancy."""
    availability_by_day = F.struct(
        snapshot.collection_day().alias("day"), (~snapshot.sold_out()).alias("on_sale")
    )
    area_counts_df = (
        snapshots_df.filter(
            snapshot.is_successful() & snapshot.is_one_night() & snapshot.has_hotel()
        )
        .groupBy("checkin_date", "location_area", "hotel_id")
        .agg(F.max(availability_by_day)["on_sale"].alias("on_sale"))
        .groupBy("checkin_date", "location_area")
        .agg(
            F.count("*").alias("hotels"),
            F.count_if(~F.col("on_sale")).alias("sold_out_hotels"),
        )
    )
    own_totals_df = _aggregate_own_daily_totals(
        dates,
        revenue_df.select("date_key", "rooms_sold"),
        inventory_df.select("date_key", "sellable_rooms"),
    )
    return area_counts_df.join(own_totals_df, "checkin_date", "left").select(
        *area_counts_df.columns,
        percentage("sold_out_hotels", "hotels").alias("sold_out_pct"),
        percentage("rooms_sold", "sellable_rooms").alias("own_occupancy_pct"),
    )


def compare_booking_rates_to_market(
    booking_exports_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Compare each current booking's nightly rate with the latest market median as of its booking date.

    The as-of join runs on distinct (check-in date, booking date) pairs, so its size is bounded by
    the date range. Bookings are then matched to their pair with an equi-join.
    """
    join_keys = ["check_in_date", "booking_date"]
    lowest_prices_df = (
        snapshots_df.filter(snapshot.is_comparable())
        .groupBy("checkin_date", snapshot.collection_day().alias("day"), "hotel_id")
        .agg(F.min("discounted_price_vnd").alias("price"))
    )
    market_medians_df = compute_exact_median(
        lowest_prices_df, ["checkin_date", "day"], "price"
    ).selectExpr(
        "checkin_date AS check_in_date",
        "day AS booking_date",
        "struct(day AS market_date, CAST(median AS double) AS market_price_vnd) AS quote",
    )
    date_pairs_df = booking_exports_df.select(*join_keys).dropna().distinct()
    as_of_window = Window.partitionBy("check_in_date").orderBy(
        "booking_date", F.col("quote").isNull()
    )
    as_of_prices_df = (
        union_all([market_medians_df, date_pairs_df])
        .withColumn("market", F.last("quote", ignorenulls=True).over(as_of_window))
        .filter(F.col("quote").isNull())
        .select(*join_keys, "market.*")
    )
    nightly_rate = F.when(
        F.col("gross_room_revenue") > 0, ratio("gross_room_revenue", "length_of_stay")
    )
    return join_lookup(
        get_current_bookings(booking_exports_df), as_of_prices_df, join_keys
    ).select(
        "booking_id",
        "market_date",
        "market_price_vnd",
        nightly_rate.alias("nightly_rate_vnd"),
        percentage(nightly_rate, "market_price_vnd").alias("price_index"),
    )

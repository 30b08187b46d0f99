"""Booking reports. They expect the output of `get_current_bookings`, since a booking is re-exported as it changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import percentage, ratio, total
from stayhouse.operators.intervals import count_active_intervals_per_day
from stayhouse.operators.ranking import get_latest_per_key
from stayhouse.operators.star import (
    get_member_dimension,
    join_date_dimension,
    sum_facts_by_key,
)
from stayhouse.schema import MONEY_TOTAL

PACE_HORIZONS = (0, 7, 14, 30, 60, 90)

# Inclusive lower bound, in days, of each lead-time band.
LEAD_BANDS = {"0-6": 0, "7-29": 7, "30-89": 30, "90+": 90}


def get_current_bookings(exports_df: DataFrame) -> DataFrame:
    """Return the latest exported version of each booking, breaking ties deterministically by the greatest row."""
    return get_latest_per_key(
        exports_df.filter(F.col("booking_id").isNotNull()),
        ["booking_id"],
        ["export_date"],
    )


def has_status(status: str) -> Column:
    """Return a predicate matching the lower-case `status`, ignoring case and padding in the exported value."""
    return F.lower(F.trim("status")).eqNullSafe(status)


def summarise_promotions(bookings_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return each promotion's bookings, cancellations and contribution from confirmed nights after costs."""

    def when_confirmed(column: str) -> Column:
        return F.when(has_status("confirmed"), F.col(column))

    totals_df = bookings_df.groupBy("promotion_id").agg(
        F.count("*").alias("bookings"),
        F.count_if(has_status("cancelled")).alias("cancelled"),
        F.sum(when_confirmed("length_of_stay")).alias("nights"),
        F.sum(when_confirmed("gross_room_revenue")).alias("gross_revenue"),
        F.sum(when_confirmed("promotion_cost")).alias("promotion_cost"),
        F.sum(when_confirmed("commission_amount")).alias("commission"),
    )
    return (
        get_member_dimension(members_df, "promotion", promotion_name="member_name")
        .join(totals_df, "promotion_id", "left")
        .fillna(0)
        .withColumn(
            "contribution",
            F.expr("gross_revenue - commission - promotion_cost").cast(MONEY_TOTAL),
        )
        .withColumn("contribution_per_night", ratio("contribution", "nights"))
        .drop("commission")
    )


def summarise_cancellations(bookings_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return cancellations, no-shows and lost revenue per channel and lead-time band."""
    band_exprs = (
        F.when(F.col("lead_time_days") >= min_days, band)
        for band, min_days in reversed(LEAD_BANDS.items())
    )
    is_cancelled = has_status("cancelled")
    totals_df = bookings_df.groupBy(
        "channel_id", F.coalesce(*band_exprs, F.lit("unknown")).alias("lead_band")
    ).agg(
        F.count("*").alias("bookings"),
        F.count_if(is_cancelled).alias("cancelled"),
        F.count_if(has_status("no-show")).alias("no_shows"),
        total(F.when(is_cancelled, F.col("gross_room_revenue"))).alias("lost_revenue"),
    )
    return totals_df.join(
        get_member_dimension(members_df, "channel", channel_name="member_name"),
        "channel_id",
        "left",
    ).select(
        "channel_id",
        "lead_band",
        "channel_name",
        "bookings",
        "cancelled",
        "no_shows",
        percentage("cancelled", "bookings").alias("cancellation_pct"),
        "lost_revenue",
    )


def summarise_review_scores(
    bookings_df: DataFrame, reviews_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return the number of reviewed bookings and the mean review score (1 to 5) per room type.

    Reviews exported more than once are deduplicated to their latest version.
    """
    valid_reviews_df = reviews_df.filter(
        "booking_id IS NOT NULL AND review_date IS NOT NULL AND score BETWEEN 1 AND 5"
    )
    latest_reviews_df = get_latest_per_key(
        valid_reviews_df.select("booking_id", "review_date", "export_date", "score"),
        ["booking_id", "review_date"],
        ["export_date", "score"],
    )
    per_booking_df = latest_reviews_df.groupBy("booking_id").agg(
        F.count("*").alias("reviews"), F.sum("score").alias("points")
    )
    totals_df = (
        bookings_df.join(per_booking_df, "booking_id", "left")
        .groupBy("room_type_id")
        .agg(
            F.count("*").alias("bookings"),
            F.count("reviews").alias("reviewed_bookings"),
            total("reviews").alias("reviews"),
            ratio(F.sum("points"), F.sum("reviews")).alias("avg_score"),
        )
    )
    room_types_df = get_member_dimension(
        members_df, "room_type", room_type_name="member_name"
    )
    return totals_df.join(room_types_df, "room_type_id", "left").select(
        *room_types_df.columns, *totals_df.columns[1:]
    )


def reconcile_sales(
    bookings_df: DataFrame, revenue_df: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Return the nights up to `as_of` on which a room type's recorded sales differ from its confirmed stays."""
    past_dates_df = dates.filter(F.col("full_date") <= as_of)
    booked_df = count_active_intervals_per_day(
        bookings_df.filter(has_status("confirmed")),
        ["room_type_id"],
        "check_in_date",
        "check_out_date",
        past_dates_df.selectExpr("full_date AS day"),
    ).selectExpr("day AS stay_date", "room_type_id", "ranges AS booked_rooms")
    recorded_df = join_date_dimension(revenue_df, past_dates_df).selectExpr(
        "full_date AS stay_date", "room_type_id", "rooms_sold AS recorded_rooms"
    )
    return (
        sum_facts_by_key([booked_df, recorded_df], ["stay_date", "room_type_id"])
        .filter(F.col("room_type_id").isNotNull())
        .fillna(0)
        .withColumn("difference", F.col("recorded_rooms") - F.col("booked_rooms"))
        .filter(F.col("difference") != 0)
    )


def compute_booking_pace(
    bookings_df: DataFrame, dates: DataFrame, horizons: Sequence[int] = PACE_HORIZONS
) -> DataFrame:
    """Count, per night and horizon, the confirmed rooms that were booked at least that many days ahead.

    For each horizon, a stay counts from the later of its check-in date and its booking date plus the
    horizon. The null horizon covers the whole stay and gives the final room count.
    """
    stays_df = (
        bookings_df.filter(has_status("confirmed"))
        .dropna(subset=["booking_date", "check_in_date", "check_out_date"])
        .withColumn("horizon", F.explode(F.lit([None, *horizons])))
        .withColumn(
            "counts_from",
            F.greatest("check_in_date", F.date_add("booking_date", "horizon")),
        )
    )
    nightly_df = (
        count_active_intervals_per_day(
            stays_df,
            ["horizon"],
            "counts_from",
            "check_out_date",
            dates.selectExpr("full_date AS day"),
        )
        .groupBy(F.col("day").alias("stay_date"))
        .agg(
            F.max("ranges").alias("final_rooms"),
            F.array(*map(_rooms_on_books, horizons)).alias("curve"),
        )
    )
    return nightly_df.select("stay_date", F.inline("curve"), "final_rooms").withColumn(
        "on_books_pct", percentage("rooms_on_books", "final_rooms")
    )


def _rooms_on_books(horizon: int) -> Column:
    room_count = total(F.when(F.col("horizon") == horizon, F.col("ranges")))
    return F.struct(
        F.lit(horizon).alias("days_ahead"), room_count.alias("rooms_on_books")
    )

"""Keys, predicates and column expressions shared by all jobs that read price snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayhouse.functions.text import parse_flag
from stayhouse.schema import UNKNOWN_HOTEL

# Natural key of a listing. Length of stay is not part of the key.
LISTING_KEY = (
    "checkin_date_key",
    "competitor_hotel_name",
    "source_platform",
    "room_type_raw",
)

# Identifies the price time series of one product. `platform` is the lowercased `source_platform`.
PRICE_SERIES_KEY = (
    "hotel_id",
    "platform",
    "checkin_date",
    "search_los",
    "room_type_raw",
)

RATING_PATTERN = r"\A[0-9][0-9]?(\.[0-9])?\z"


def platform() -> Column:
    """Return the lowercased platform name, since casing varies between collection runs."""
    return F.lower("source_platform")


def collection_day() -> Column:
    """Return the UTC date on which the snapshot was taken."""
    return F.col("snapshot_datetime").cast("date")


def collected_before(day: date) -> Column:
    """Match snapshots taken before `day`, in a form that supports Parquet predicate pushdown."""
    return F.expr(f"snapshot_datetime < TIMESTAMP_NTZ '{day.isoformat()}'")


def collected_on(day: date) -> Column:
    return ~collected_before(day) & collected_before(day + timedelta(days=1))


def is_successful() -> Column:
    return F.col("scrape_status") == "success"


def has_hotel() -> Column:
    return F.col("hotel_id") != UNKNOWN_HOTEL


def has_price() -> Column:
    return F.col("discounted_price_vnd") > 0


def is_one_night() -> Column:
    return F.col("search_los") == 1


def is_comparable() -> Column:
    """Match positive one-night prices for known hotels. Only these are comparable across hotels."""
    return is_one_night() & has_price() & has_hotel()


def sold_out() -> Column:
    """Parse the sold-out flag, defaulting to false because one platform leaves it empty for available rooms."""
    return F.coalesce(parse_flag("is_sold_out"), F.lit(False))


def guest_rating() -> Column:
    """Parse a rating of one or two digits, optionally followed by a dot and one digit; otherwise return null."""
    return F.when(
        F.col("rating_score").rlike(RATING_PATTERN),
        F.col("rating_score").try_cast("decimal(3,1)"),
    )

"""Extract and clean offers. An offer is a single listing on a stored search page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.collection import markup
from stayhouse.collection.platforms import PLATFORMS, Platform
from stayhouse.functions import text
from stayhouse.session import ensure_min_partitions

# Pickle the HTML parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)

STANDARD_ROOM = "RT01"

# Room class keywords, ordered from highest class to lowest. The first match takes precedence.
ROOM_KEYWORDS = {
    "penthouse": "RT09",
    "suite": "RT08",
    "villa": "RT07",
    "family": "RT06",
    "connecting": "RT05",
    "deluxe": "RT04",
    "superior": "RT03",
    "oasis": "RT02",
    "standard": STANDARD_ROOM,
}


def room_class(room_name: str) -> Column:
    """Map a free-text room name to its class: standard if no keyword matches, null if the name is null or empty."""
    matched_class = text.match_first_keyword(F.lower(room_name), ROOM_KEYWORDS)
    return F.when(
        F.col(room_name) != "", F.coalesce(matched_class, F.lit(STANDARD_ROOM))
    )


def audit_room_classes(snapshots: DataFrame) -> DataFrame:
    """Return each room name's class, snapshot count and number of snapshots with a stale class."""
    stored_class_counts = snapshots.groupBy(
        "room_type_raw", F.col("mapped_room_type_id").alias("stored")
    ).count()
    return (
        stored_class_counts.withColumn(
            "mapped_room_type_id", room_class("room_type_raw")
        )
        .groupBy("room_type_raw", "mapped_room_type_id")
        .agg(
            F.sum("count").alias("snapshot_rows"),
            F.expr("sum(IF(stored <=> mapped_room_type_id, 0, count))").alias(
                "stale_rows"
            ),
        )
    )


def extract_offers(
    pages: DataFrame,
    platforms: Sequence[Platform] = PLATFORMS,
    *,
    with_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per listing for the given platforms, keeping all page columns except `html`.

    A card's missing title defaults to 'Unknown', and a listing with no price digits is marked sold out.
    Tiles have only a name and a price, and are also marked sold out if the price is zero.
    `with_empty_pages` adds a row with a null `position` for each page that has no listings.
    """
    layout = F.coalesce(
        *(F.when(platform.matches(), platform.layout) for platform in platforms)
    )
    pages_with_layout = pages.withColumn("layout", layout)
    pages_with_layout = ensure_min_partitions(
        pages_with_layout
        if with_empty_pages
        else pages_with_layout.dropna(subset=["layout", "html"])
    )
    passthrough_fields = [
        (name, dtype) for name, dtype in pages_with_layout.dtypes if name != "html"
    ]
    schema = [
        *passthrough_fields,
        ("position", "int"),
        *((name, "string") for name in markup.FIELDS),
    ]
    listings = pages_with_layout.mapInArrow(
        markup.read_listings, ", ".join(map(" ".join, schema))
    )
    if not with_empty_pages:
        listings = listings.dropna(subset="position")

    is_tile = F.col("layout") == "tiles"
    card_name = text.collapse_spaces(F.coalesce("name", F.lit("Unknown")))
    link = F.coalesce(
        *(
            F.when(platform.matches(), text.normalize_url("href", platform.site))
            for platform in platforms
        )
    )
    offers = listings.select(
        *(name for name, _ in passthrough_fields),
        "position",
        F.when(is_tile, text.null_if_empty("name"))
        .otherwise(card_name)
        .alias("hotel_name"),
        link.alias("hotel_link"),
        text.collapse_spaces("room").alias("room_type_raw"),
        text.parse_rating("rating").alias("rating_score"),
        text.digits_only("price").alias("price_digits"),
    )
    price_digits = F.col("price_digits")
    return offers.withColumn(
        "is_sold_out", price_digits.isNull() | (is_tile & ~price_digits.rlike("[1-9]"))
    )

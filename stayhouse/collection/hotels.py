"""Resolve free-text hotel names against the hotel dimension and register unmatched names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import match_first_keyword, name_key, strip
from stayhouse.operators.joins import join_lookup
from stayhouse.operators.ranking import add_row_numbers
from stayhouse.schema import HOTELS
from stayhouse.storage.warehouse import Warehouse

# Keyword-to-id mapping for hotels that the platforms list under varying names.
# The first matching keyword takes precedence.
HOTEL_KEYWORDS = {
    "song lua": 2,
    "sóng lụa": 2,
    "mela": 3,
    "astra velis": 4,
    "korvatel": 5,
    "gionga": 1,
    "gió ngà": 1,
}

# Default attributes for a hotel known only by name. Numeric attributes default to 0.
NEW_HOTEL_DEFAULTS = {
    "hotel_code": "AUTO_GEN",
    "hotel_type": "Competitor",
    "address": "Unknown",
    "location_area": "Unknown",
    "data_source": "Scraper Auto-Discovery",
}


def resolve_hotel_ids(
    df: DataFrame, hotels: DataFrame, keywords: Mapping[str, int] = HOTEL_KEYWORDS
) -> DataFrame:
    """Set each row's `hotel_id` from its `competitor_hotel_name`, and say what it was `matched_by`.

    A 'keyword' comes first, then the newest hotel of the same 'name'; with 'none' the id is null.
    """
    name_lookup = (
        hotels.filter(F.col("hotel_name").isNotNull())
        .groupBy(name_key("hotel_name").alias("_name"))
        .agg(F.max("hotel_id").alias("_by_name"))
    )
    keyed_df = df.withColumn("_name", name_key("competitor_hotel_name"))
    matches = join_lookup(keyed_df, name_lookup, ["_name"]).withColumn(
        "_by_keyword", match_first_keyword(F.col("_name"), keywords)
    )
    matched_by_sql = "CASE WHEN _by_keyword IS NOT NULL THEN 'keyword' WHEN _by_name IS NOT NULL THEN 'name' ELSE 'none' END"
    resolved = matches.withColumns(
        {
            "hotel_id": F.coalesce("_by_keyword", "_by_name"),
            "matched_by": F.expr(matched_by_sql),
        }
    )
    return resolved.drop("_name", "_by_name", "_by_keyword")


def audit_hotel_names(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return each name's resolved hotel id, snapshot count and number of snapshots with a stale id."""
    name_col = "competitor_hotel_name"
    stored_id_counts = (
        snapshots.dropna(subset=name_col)
        .groupBy(name_col, F.col("hotel_id").alias("stored"))
        .count()
    )
    return (
        resolve_hotel_ids(stored_id_counts, hotels)
        .groupBy(name_col, "hotel_id", "matched_by")
        .agg(
            F.sum("count").alias("snapshot_rows"),
            F.expr("sum(IF(stored <> hotel_id, count, 0))").alias("stale_rows"),
        )
    )


def new_hotels(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Build hotel dimension rows for unmatched names, with a `first_seen` timestamp.

    Ids continue from the current maximum in first-seen order. Each hotel keeps its earliest spelling.
    """
    name_col = "competitor_hotel_name"
    spellings = snapshots.groupBy(name_col).agg(
        F.min(F.struct("snapshot_datetime", "snapshot_id")).alias("sight")
    )
    unmatched = (
        resolve_hotel_ids(spellings, hotels)
        .filter(F.col("hotel_id").isNull() & (strip(name_col) != ""))
        .groupBy(name_key(name_col))
        .agg(
            F.min(F.struct("sight.*", strip(name_col).alias("hotel_name"))).alias(
                "first"
            )
        )
        .selectExpr(
            "first.snapshot_datetime AS first_seen",
            "first.snapshot_id",
            "first.hotel_name",
        )
    )
    numbered = add_row_numbers(unmatched, unmatched.columns, "number")
    max_id = hotels.agg(F.greatest(F.max("hotel_id"), F.lit(0))).scalar()
    column_values = {
        "hotel_id": max_id + F.col("number"),
        "hotel_name": F.col("hotel_name"),
        **NEW_HOTEL_DEFAULTS,
    }
    return numbered.select(
        *(
            F.lit(column_values.get(column, 0)).alias(column)
            for column in HOTELS.columns
        ),
        "first_seen",
    )


def register(warehouse: Warehouse, snapshots: DataFrame, load_id: str) -> DataFrame:
    """Append new hotels found in the snapshots to the hotel dimension and return them."""
    added_hotels = new_hotels(snapshots, warehouse.read_without(HOTELS, load_id))
    warehouse.append(HOTELS, added_hotels, load_id)
    return added_hotels

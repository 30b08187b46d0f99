"""Price collection and reporting queries over a dataset directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayhouse.collection import duplicates, hotels, monitoring, offers, snapshots
from stayhouse.collection.platforms import ROAMVI, STAYLO
from stayhouse.defaults import INTERRUPTED_COLLECTION_DAY, SEASON_MONTHS
from stayhouse.schema import HOTELS, PAGES, SNAPSHOTS
from stayhouse.sources.dataset import read_table, read_tables, create_temp_warehouse
from stayhouse.storage.warehouse import new_load_id

log = logging.getLogger(__name__)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES).select(
        "page_id", "source_platform", "html"
    )


def extract_card_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, link, room, rating and price from each listing card in the stored pages."""
    return offers.extract_offers(_read_pages(spark, data_dir), [STAYLO]).drop(
        "source_platform", "layout"
    )


def extract_tile_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each hotel name and its nearest price from pages with the tile layout."""
    tiles = offers.extract_offers(_read_pages(spark, data_dir), [ROAMVI])
    return tiles.select(
        "page_id", "position", "hotel_name", "price_digits", "is_sold_out"
    )


def collect_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored pages into price snapshots and write them, registering any new hotels."""
    result = snapshots.collect(
        read_table(spark, data_dir, PAGES),
        create_temp_warehouse(spark, data_dir, HOTELS),
    )
    log.info(result.summary)
    return result.report


def resolve_hotel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each collected name to a registered hotel and count snapshots with a stale id."""
    return hotels.audit_hotel_names(*read_tables(spark, data_dir, SNAPSHOTS, HOTELS))


def register_new_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unmatched hotel names to the hotel dimension and return the new rows."""
    warehouse = create_temp_warehouse(spark, data_dir, HOTELS)
    added_hotels = hotels.register(
        warehouse, read_table(spark, data_dir, SNAPSHOTS), new_load_id()
    )
    return added_hotels.drop(
        "total_rooms",
        "address",
        "distance_to_beach_m",
        "has_pool",
        "has_spa",
        "has_restaurant",
    )


def map_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each collected room name to a room class and count snapshots with a stale class."""
    return offers.audit_room_classes(read_table(spark, data_dir, SNAPSHOTS))


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    as_of: date = INTERRUPTED_COLLECTION_DAY,
    months: monitoring.Months = SEASON_MONTHS,
) -> DataFrame:
    """Return the pending searches for a collection run interrupted on `as_of`."""
    return monitoring.find_pending_searches(
        read_table(spark, data_dir, SNAPSHOTS), as_of, months
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, success and warning counts per collection date and platform."""
    return monitoring.build_nightly_summary(read_table(spark, data_dir, SNAPSHOTS))


def collection_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no collected prices for each platform and check-in date."""
    return monitoring.find_coverage_gaps(read_table(spark, data_dir, SNAPSHOTS))


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct hotel and listing counts per collection date and trailing week."""
    return monitoring.estimate_market_coverage(read_table(spark, data_dir, SNAPSHOTS))


def frequent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotel names that make up about 1% or more of a platform's results, with approximate counts."""
    return monitoring.find_frequent_names(read_table(spark, data_dir, SNAPSHOTS))


def similar_hotel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of registered hotels whose names are at most two edits apart."""
    return duplicates.find_similar_names(read_table(spark, data_dir, HOTELS))


def hotel_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotel ids that refer to the same property by transitively matching links and names."""
    return duplicates.build_identity_clusters(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS)
    )

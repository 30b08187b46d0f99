"""Collection job that converts stored search pages into price snapshots with resolved hotel ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.collection import hotels
from stayhouse.collection.offers import STANDARD_ROOM, extract_offers, room_class
from stayhouse.functions.dates import date_key
from stayhouse.functions.snapshots import is_successful
from stayhouse.functions.text import digits_only
from stayhouse.operators.joins import union_all
from stayhouse.results import JobResult
from stayhouse.schema import HOTELS, MONEY, SNAPSHOTS, UNKNOWN_HOTEL
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import (
    LOAD_BATCH,
    COLLECTED,
    DryRunWarehouse,
    Warehouse,
    new_load_id,
)

SEARCH_AREA = "Pearl Strand"


def collect(
    pages: DataFrame,
    warehouse: Warehouse,
    *,
    area: str = SEARCH_AREA,
    dry_run: bool = False,
    load_id: str | None = None,
) -> JobResult:
    """Register new hotels and append the snapshots parsed from `pages`. A dry run skips both writes.

    The report contains all parsed snapshots with their `page_id` and `position`. The job is idempotent:
    a page always produces the same snapshots, so reprocessing it inserts no rows.
    """
    warehouse = DryRunWarehouse(warehouse) if dry_run else warehouse
    load_id = load_id or new_load_id()
    unresolved_snapshots = materialize(
        _build_unresolved_snapshots(extract_offers(pages), area), "offers"
    )
    existing_hotels = warehouse.read_without(HOTELS, load_id)
    added_hotels = warehouse.append(
        HOTELS, hotels.new_hotels(unresolved_snapshots, existing_hotels), load_id
    )
    snapshots = (
        hotels.resolve_hotel_ids(
            unresolved_snapshots, union_all([existing_hotels, added_hotels])
        )
        .fillna({"hotel_id": UNKNOWN_HOTEL})
        .select("page_id", "position", *SNAPSHOTS.columns)
    )
    counts = unresolved_snapshots.agg(
        F.count("*").alias("records"),
        F.count_if(is_successful()).alias("successes"),
        F.count_if(~is_successful()).alias("warnings"),
    )
    inserted = warehouse.append_new(
        SNAPSHOTS, snapshots.withColumn(LOAD_BATCH, F.lit(COLLECTED)), load_id
    )
    counts = counts.first().asDict() | {
        "new_hotels": added_hotels.count(),
        "inserted": inserted.count(),
    }
    return JobResult.finished("collect", counts, snapshots, counts["warnings"])


def _snapshot_id() -> Column:
    """Build an id that sorts by page and position. The fetch timestamp avoids collisions when runs reuse page ids."""
    padded_page_id_sql = f"lpad(CAST(page_id AS DECIMAL(20, 0)) + {10**19}BD, 20, '0')"
    prefix = F.expr(
        f"concat('page-', {padded_page_id_sql}, '-', lpad(position, 10, '0'), '-')"
    )
    return F.concat(prefix, digits_only(F.col("fetched_at").cast("string")))


def _build_unresolved_snapshots(offers: DataFrame, area: str) -> DataFrame:
    price = F.when(~F.col("is_sold_out"), F.col("price_digits").try_cast(MONEY))
    room_type_id = F.when(F.col("layout") == "tiles", STANDARD_ROOM).otherwise(
        room_class("room_type_raw")
    )
    return offers.withColumns(
        {
            "snapshot_id": _snapshot_id(),
            "checkin_date_key": date_key("checkin_date"),
            "search_los": F.datediff("checkout_date", "checkin_date"),
            "location_area": F.lit(area),
            "mapped_room_type_id": room_type_id,
            "listed_price_vnd": price,
            "discounted_price_vnd": price,
            "scrape_status": F.lit("success"),
        }
    ).withColumnsRenamed(
        {"fetched_at": "snapshot_datetime", "hotel_name": "competitor_hotel_name"}
    )

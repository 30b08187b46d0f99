"""Extract offers from a stream of fetched search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.collection.offers import extract_offers
from stayhouse.functions.numbers import total
from stayhouse.functions.snapshots import platform
from stayhouse.schema import PAGES, Table
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import runner

OFFERS = Table(
    "page_offers",
    {name: dtype for name, dtype in PAGES.columns.items() if name != "html"}
    | {"position": "int"}
    | dict.fromkeys(
        ["hotel_name", "hotel_link", "room_type_raw", "rating_score", "price_digits"],
        "string",
    )
    | {"is_sold_out": "boolean"},
    key=("page_id", "position"),
)

_COUNT_COLUMNS = ("pages", "empty_pages", "offers", "sold_out_offers")

PROGRESS = Table(
    "collection_progress",
    {"platform": "string", "checkin_date": "date"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    | {"last_fetched_at": "timestamp_ntz"},
    key=("platform", "checkin_date"),
)


def start_page_offers(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append offers from incoming pages to `page_offers` and update `collection_progress`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = materialize(
            extract_offers(batch_df, with_empty_pages=True), "listings"
        )
        warehouse.append(
            OFFERS,
            listings_df.dropna(subset="position"),
            runner.make_load_id(OFFERS.name, batch_id),
        )
        VersionedTable(warehouse, PROGRESS).merge(
            _compute_progress(listings_df), _aggregate_progress, batch_id
        )

    return runner.start(OFFERS.name, pages, warehouse, process_batch, every)


def collection_progress(warehouse: Warehouse) -> DataFrame:
    """Return cumulative page and offer counts per platform and check-in date."""
    return VersionedTable(warehouse, PROGRESS).read()


def _compute_progress(listings_df: DataFrame) -> DataFrame:
    entries = listings_df.withColumn("platform", platform()).selectExpr(
        *PROGRESS.key,
        "fetched_at AS last_fetched_at",
        "int(coalesce(position, 1) = 1) AS pages",
        "int(position IS NULL) AS empty_pages",
        "int(position IS NOT NULL) AS offers",
        "int(position IS NOT NULL AND is_sold_out) AS sold_out_offers",
    )
    return _aggregate_progress(entries)


def _aggregate_progress(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*PROGRESS.key).agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )

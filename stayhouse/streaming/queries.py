"""Entry points that run the streaming jobs on a dataset directory.

Each replays the dataset's history as a stream into a temporary warehouse, over several micro-batches
with restarts in between, and returns the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayhouse import schema
from stayhouse.sources.dataset import read_table, read_tables, create_temp_warehouse
from stayhouse.sources.drop_folder import DEBOUNCE_SECONDS, DropFolder, VersionedFolder
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import health, ingest, pages, prices, profit, reviews
from stayhouse.streaming.replay import replay, replay_files


def _replay_snapshots(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Warehouse:
    """Replay the price snapshots, selecting only the columns that the streaming jobs read."""
    warehouse = Warehouse.temporary(spark)
    snapshots_df = read_table(spark, data_dir, schema.SNAPSHOTS).select(
        *("snapshot_id", "snapshot_datetime", "scrape_status", "discounted_price_vnd"),
        *("hotel_id", "source_platform", "checkin_date", "search_los", "room_type_raw"),
    )
    replay(
        [snapshots_df], "snapshot_datetime", partial(start_query, warehouse=warehouse)
    )
    return warehouse


def changed_file_reload(
    spark: SparkSession, data_dir: str, quiet_seconds: float = DEBOUNCE_SECONDS
) -> DataFrame:
    """Reload each modified export once it is stable, and return the load result for every file version."""
    warehouse = create_temp_warehouse(spark, data_dir, *schema.LOAD_ORDER)
    archive_df = read_table(spark, data_dir, schema.EXPORT_FILE_VERSIONS)
    folder = VersionedFolder.for_archive(archive_df)
    replay_files(
        archive_df,
        folder,
        ingest.FolderWatcher(folder, warehouse, quiet_seconds).catch_up,
    )
    return ingest.get_file_version_results(warehouse)


def stream_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store offers from incoming pages and return page and offer counts per platform and check-in date."""
    warehouse = Warehouse.temporary(spark)
    start_query = partial(pages.start_page_offers, warehouse=warehouse)
    replay(read_tables(spark, data_dir, schema.PAGES), "fetched_at", start_query)
    return pages.collection_progress(warehouse)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest price and price range."""
    return prices.price_board(
        _replay_snapshots(spark, data_dir, prices.start_price_board)
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price that dropped by at least 10% since the listing's previous observation."""
    return prices.drop_alerts(
        _replay_snapshots(spark, data_dir, prices.start_drop_alerts)
    )


def stream_collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and failures per 10-minute window and platform, flagging failure rates above 10%."""
    return health.period_health(
        _replay_snapshots(spark, data_dir, health.start_period_counts)
    )


def stream_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit from the revenue, cost and inventory streams, deduplicating resent rows."""
    warehouse = Warehouse.temporary(spark)
    start_query = partial(
        profit.start_daily_profit,
        dates=read_table(spark, data_dir, schema.DATES),
        warehouse=warehouse,
    )
    replay(
        read_tables(spark, data_dir, schema.REVENUE, schema.COSTS, schema.INVENTORY),
        "export_date",
        start_query,
    )
    return profit.get_live_daily_profit(warehouse)


def stream_review_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reviews to bookings that may arrive up to 30 days later, and quarantine unmatched reviews."""
    warehouse = Warehouse.temporary(spark)
    start_query = partial(reviews.start_review_matching, warehouse=warehouse)
    replay(
        read_tables(spark, data_dir, schema.REVIEWS, schema.BOOKINGS),
        "export_date",
        start_query,
    )
    reviews.quarantine_waiting_reviews(warehouse)
    return reviews.get_review_outcomes(warehouse)

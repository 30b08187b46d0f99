"""Load jobs over a dataset folder. Each uses a temporary warehouse and leaves the dataset unchanged."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.defaults import CUTOVER_DATE, FIRST_COMPACTION_DATE
from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import total
from stayhouse.loading import history, keyed, sync
from stayhouse.loading.extra_columns import read_extra_values
from stayhouse.loading.findings import FINDINGS
from stayhouse.loading.loader import Load, as_nightly_batches, as_one_batch
from stayhouse.operators.bloom import build_bloom_filter, might_contain
from stayhouse.quality.rules import ROOM_CAP
from stayhouse.schema import (
    BOOKINGS,
    DATES,
    INVENTORY,
    LOAD_ORDER,
    MEMBERS,
    REVENUE,
    REVIEWS,
    SNAPSHOTS,
)
from stayhouse.sources.dataset import (
    read_table,
    restore_drop_folder,
    create_temp_warehouse,
)
from stayhouse.storage.compaction import TARGET_FILE_BYTES
from stayhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _split_bookings_at_cutover(
    spark: SparkSession, data_dir: str, cutover: date
) -> tuple[DataFrame, DataFrame]:
    exports_df = read_table(spark, data_dir, BOOKINGS)
    return exports_df.filter(F.col("export_date") < cutover), exports_df.filter(
        F.col("export_date") >= cutover
    )


def full_sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table and in total, what a full sync would insert, skip and reject."""
    load = Load(create_temp_warehouse(spark, data_dir, *LOAD_ORDER))
    return sync.sync_folder(
        restore_drop_folder(spark, data_dir), load, dry_run=True
    ).report


def load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder and return the data quality findings to fix, by file, rule and column."""
    load = Load(create_temp_warehouse(spark, data_dir, *LOAD_ORDER))
    log.info(sync.sync_folder(restore_drop_folder(spark, data_dir), load).summary)
    return load.warehouse.read(FINDINGS).selectExpr(
        *(
            "source AS file_path",
            "table_name",
            "rule",
            "column_name",
            "severity",
            "row_count",
        ),
        *("orphan_values", "examples", "has_more"),
        "array_join(CAST(blocked_rows.position AS array<string>), ',') AS alert_records",
        "message",
    )


def keep_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder with schema evolution and return every value stored in the added columns."""
    load = Load(create_temp_warehouse(spark, data_dir, *LOAD_ORDER))
    sync.sync_folder(
        restore_drop_folder(spark, data_dir), load, keep_extra_columns=True
    )
    return read_extra_values(load.warehouse)


def sync_one_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the room revenue files and return the inserted rows."""
    load = Load(create_temp_warehouse(spark, data_dir, REVENUE, DATES, MEMBERS))
    log.info(
        sync.sync_folder(
            restore_drop_folder(spark, data_dir), load, file_name=REVENUE.file_name
        ).summary
    )
    return sync.get_added_rows(load, REVENUE)


def repair_orphan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the dimension files and report which orphaned revenue rows become loadable."""
    load = Load(create_temp_warehouse(spark, data_dir, DATES, MEMBERS))
    revenue_df = read_table(spark, data_dir, REVENUE)
    return sync.recover_orphans(
        restore_drop_folder(spark, data_dir), load, REVENUE, revenue_df
    ).select(
        "room_revenue_id", "export_date", "missing_before", "missing_after", "recovered"
    )


def initial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean warehouse from the raw tables and return a load report per table and in total."""
    result = history.load_all_tables(
        Load(Warehouse.temporary(spark)), partial(read_table, spark, data_dir)
    )
    return history.build_load_report(result.report)


def backfill_room_inventory(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    room_cap: int = ROOM_CAP,
) -> DataFrame:
    """Replay the nightly inventory exports into an empty table and return its contents."""
    load = Load(
        create_temp_warehouse(spark, data_dir, DATES, MEMBERS), room_cap=room_cap
    )
    history.backfill(
        load, INVENTORY, read_table(spark, data_dir, INVENTORY), first, last
    )
    return load.warehouse.read(INVENTORY)


def load_guest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bookings, then the reviews in nightly batches, and return each review's outcome."""
    audit_columns = ("booking_id", "review_date", "score", "export_date")
    load = Load(
        create_temp_warehouse(spark, data_dir, MEMBERS),
        keyless_facts_count=False,
        noted=audit_columns,
    )
    bookings_df = as_one_batch(
        BOOKINGS, read_table(spark, data_dir, BOOKINGS), "all exports"
    )
    load.run(
        {
            BOOKINGS: bookings_df,
            REVIEWS: as_nightly_batches(REVIEWS, read_table(spark, data_dir, REVIEWS)),
        }
    )
    return load.outcomes(REVIEWS)


def nightly_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that insert-only loading adds and the corrections it drops, per table and export date."""
    return history.audit_insert_only_load(partial(read_table, spark, data_dir))


def lost_revenue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid revenue corrections that insert-only loading drops because their id already exists."""
    loadable_df = history.get_loadable_rows(
        REVENUE, partial(read_table, spark, data_dir)
    ).dropna(subset=list(REVENUE.key))
    return (
        history.find_skipped_rows(REVENUE, loadable_df)
        .filter("changed")
        .drop("changed")
    )


def insert_new_bookings(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Insert the bookings exported before `cutover`, then insert and return the new ones from the remaining exports."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in _split_bookings_at_cutover(spark, data_dir, cutover):
        result = keyed.insert_new(warehouse, BOOKINGS, batch_df)
        log.info(result.summary)
    return result.report


def upsert_bookings(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Upsert the booking exports in two batches and return each booking's latest version."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in _split_bookings_at_cutover(spark, data_dir, cutover):
        keyed.upsert(warehouse, BOOKINGS, batch_df)
    return keyed.get_current_table(warehouse, BOOKINGS).read()


def approx_known_booking_screen(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Save a Bloom filter of the ids stored before `cutover` and test the later ids against it."""
    stored_df, batch_df = _split_bookings_at_cutover(spark, data_dir, cutover)
    bloom_filter = Warehouse.temporary(spark).publish(
        "booking_id_filter", build_bloom_filter(stored_df, "booking_id")
    )
    ids_df = (
        batch_df.dropna(subset="booking_id")
        .groupBy("booking_id")
        .agg(F.count("*").alias("batch_rows"))
    )
    return might_contain(ids_df, "booking_id", bloom_filter, "maybe_stored")


def compact_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    first_compaction_date: date = FIRST_COMPACTION_DATE,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each night's snapshots as a small load, compact them, and summarize each check-in date.

    Compaction runs on `first_compaction_date` and again after the last load.
    """
    warehouse = Warehouse.temporary(spark)
    unpartitioned_table = replace(SNAPSHOTS, partitioned_by=None)
    snapshots_df = read_table(spark, data_dir, SNAPSHOTS)
    before_compaction = snapshot.collected_before(first_compaction_date)
    for period_filter in (before_compaction, ~before_compaction):
        warehouse.append_each(
            unpartitioned_table,
            snapshots_df.filter(period_filter),
            snapshot.collection_day().cast("string"),
        )
        result = warehouse.compacted(unpartitioned_table).compact(
            "checkin_date", target_bytes
        )
        log.info(result.summary)
    by_checkin_date = warehouse.read(unpartitioned_table).groupBy("checkin_date")
    return by_checkin_date.agg(
        F.count("*").alias("snapshot_rows"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.size(F.collect_set(snapshot.collection_day()))
        .cast("bigint")
        .alias("collection_days"),
        F.max("snapshot_datetime").alias("last_seen"),
        total("discounted_price_vnd").alias("price_sum_vnd"),
    ).join(result.report, "checkin_date")

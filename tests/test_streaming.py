"""Check that streaming jobs produce the same results regardless of arrival order or crashes."""

import os
import time
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stayhouse import schema
from stayhouse.catalog import get_query_sql
from stayhouse.quality.quarantine import QUARANTINE
from stayhouse.sources.dataset import read_table, read_tables
from stayhouse.sources.drop_folder import VersionedFolder
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import (
    health,
    ingest,
    pages,
    prices,
    profit,
    queries,
    reviews,
    runner,
)
from stayhouse.streaming.replay import replay
from tests.support import pages_by_hand
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that fails once in the second micro-batch, after a write but before Spark commits the batch."""

    crashed = False

    def announce(self, table, load_id):
        if load_id.endswith("01") and not self.crashed:
            self.crashed = True
            raise ConnectionError("staged crash")
        super().announce(table, load_id)


def _stream_out_of_order(spark, dfs, start_query):
    """Replay the rows in three random batches, restarting the query after the injected crash."""
    warehouse = CrashingWarehouse.temporary(spark)
    arrival_date = F.expr("date_add(DATE '2026-01-01', int(rand(1) * 3))")

    def run_with_restart(*streams):
        query = start_query(
            *(stream.drop("delivery") for stream in streams), warehouse=warehouse
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "staged crash" in str(error)
            return run_with_restart(*streams)
        return query

    replay(
        [df.withColumn("delivery", arrival_date) for df in dfs],
        "delivery",
        run_with_restart,
        deliveries=6,
    )
    assert warehouse.crashed or dfs[0].isEmpty()
    return warehouse


@pytest.mark.parametrize(
    "tables, start, result, query",
    [
        (
            [schema.SNAPSHOTS],
            prices.start_price_board,
            prices.price_board,
            queries.stream_latest_prices,
        ),
        (
            [schema.SNAPSHOTS],
            prices.start_drop_alerts,
            prices.drop_alerts,
            queries.stream_price_drop_alerts,
        ),
        (
            [schema.SNAPSHOTS],
            health.start_period_counts,
            health.period_health,
            queries.stream_collection_health,
        ),
    ],
    ids=["board", "alerts", "health"],
)
def test_results_are_unaffected_by_out_of_order_data_and_crash(
    spark, data_dir, tables, start, result, query
):
    warehouse = _stream_out_of_order(
        spark, read_tables(spark, data_dir, *tables), start
    )
    assert_rows_equal(result(warehouse), run_sql(get_query_sql(query), data_dir))


def test_out_of_order_reviews_are_matched_and_stored_exactly_once(spark, data_dir):
    dfs = read_tables(spark, data_dir, schema.REVIEWS, schema.BOOKINGS)
    warehouse = _stream_out_of_order(spark, dfs, reviews.start_review_matching)
    outcomes = run_sql(get_query_sql(queries.stream_review_matching), data_dir)
    assert_rows_equal(reviews.get_review_outcomes(warehouse), outcomes)
    get_key = itemgetter(*reviews.REVIEW_MATCHES.key)
    matched_keys = {get_key(row) for row in outcomes if row["outcome"] != "orphan"}
    distinct_rows = {
        tuple(row.values()): row
        for row in read_rows(data_dir, schema.REVIEWS)
        if get_key(row) in matched_keys
    }
    assert_rows_equal(
        warehouse.read(reviews.MATCHED_REVIEWS).drop("digest"),
        list(distinct_rows.values()),
    )


def test_daily_profit_handles_out_of_order_data(spark, data_dir):
    fact_dfs = read_tables(
        spark, data_dir, schema.REVENUE, schema.COSTS, schema.INVENTORY
    )
    start_query = partial(
        profit.start_daily_profit, dates=read_table(spark, data_dir, schema.DATES)
    )
    warehouse = _stream_out_of_order(spark, fact_dfs, start_query)
    assert_rows_equal(
        profit.get_live_daily_profit(warehouse),
        run_sql(get_query_sql(queries.stream_daily_profit), data_dir),
    )


def test_offers_are_stored_and_counted_exactly_once(spark, data_dir):
    warehouse = _stream_out_of_order(
        spark, read_tables(spark, data_dir, schema.PAGES), pages.start_page_offers
    )
    offers = [
        offer
        for page in read_rows(data_dir, schema.PAGES)
        for offer in pages_by_hand.offers(page)
    ]
    expected = sorted((offer["page_id"], offer["position"]) for offer in offers)
    assert (
        collect_sorted_tuples(warehouse.read(pages.OFFERS), "page_id", "position")
        == expected
    )
    assert sum(
        row.offers for row in pages.collection_progress(warehouse).collect()
    ) == len(offers)


def test_review_matches_booking_arriving_up_to_thirty_days_late(spark, warehouse):
    review_rows = [
        {"booking_id": key, "review_title": key, "export_date": date(2026, 6, 1)}
        for key in "ABCD"
    ]
    review_rows.append({"booking_id": "E", "export_date": date(2026, 6, 3)})
    export_dates = {
        "A": date(2026, 7, 1),
        "B": date(2026, 7, 2),
        "C": date(2025, 6, 1),
        "D": date(2025, 5, 31),
    }
    booking_rows = [
        {"booking_id": key, "export_date": export_date}
        for key, export_date in export_dates.items()
    ]
    dfs = [
        make_df(spark, schema.REVIEWS, review_rows),
        make_df(spark, schema.BOOKINGS, booking_rows),
    ]
    replay(
        dfs, "export_date", partial(reviews.start_review_matching, warehouse=warehouse)
    )

    today = date(2026, 7, 2)
    outcomes = dict(
        collect_sorted_tuples(
            reviews.get_review_outcomes(warehouse, today), "booking_id", "outcome"
        )
    )
    assert outcomes == {
        "A": "waited",
        "B": "orphan",
        "C": "matched",
        "D": "orphan",
        "E": "waiting",
    }
    assert collect_sorted_tuples(
        warehouse.read(reviews.MATCHED_REVIEWS), "review_title"
    ) == [("A",), ("C",)]
    assert warehouse.read(QUARANTINE).count() == 2
    for _ in range(2):
        reviews.quarantine_waiting_reviews(warehouse)
    assert warehouse.read(QUARANTINE).count() == 3


class WarehouseWithoutPriceHistory(Warehouse):
    def read(self, table, **options):
        assert table is not prices.OBSERVATIONS
        return super().read(table, **options)


def test_in_order_prices_do_not_read_price_history(spark):
    warehouse = WarehouseWithoutPriceHistory.temporary(spark)
    series_key = {
        "hotel_id": 1,
        "source_platform": "staylo",
        "checkin_date": date(2026, 7, 1),
        "search_los": 1,
    }
    snapshots = [
        series_key
        | {
            "snapshot_datetime": datetime(2026, 6, day),
            "discounted_price_vnd": Decimal(price),
        }
        for day, price in enumerate([100, 90, 82], 1)
    ]
    replay(
        [make_df(spark, schema.SNAPSHOTS, snapshots)],
        "snapshot_datetime",
        partial(prices.start_drop_alerts, warehouse=warehouse),
    )
    assert collect_sorted_tuples(
        prices.drop_alerts(warehouse), "previous_price_vnd", "price_vnd"
    ) == [(100, 90)]


def test_each_page_is_read_once(spark, warehouse):
    started_queries = []
    page = {"source_platform": "staylo", "html": "<p>"}

    def start_query(stream):
        started_queries.append(pages.start_page_offers(stream, warehouse))
        return started_queries[-1]

    replay(
        [
            make_df(
                spark,
                schema.PAGES,
                [page | {"page_id": page_id} for page_id in range(12)],
            )
        ],
        "fetched_at",
        start_query,
    )
    assert [
        progress.numInputRows
        for query in started_queries
        for progress in query.recentProgress
    ] == [12]


def test_large_backlog_of_file_versions_is_recorded_in_one_manifest_load(
    spark, drop, warehouse
):
    versions = range(10_050)
    folder = VersionedFolder(
        spark, drop({f"{version}/dim_date.csv": "" for version in versions}).root
    )
    ingest.FolderWatcher(folder, warehouse).notice()
    (load_id,) = warehouse.loads(ingest.MANIFEST)
    manifest_rows = collect_sorted_tuples(
        warehouse.read_load(ingest.MANIFEST, load_id), "version_id", "superseded"
    )
    assert sorted(manifest_rows) == [
        (version, version != versions[-1]) for version in versions
    ]


def test_each_load_is_streamed_as_one_micro_batch_regardless_of_file_count(
    spark, warehouse
):
    table = schema.Table("numbers", {"id": "bigint"})
    batches = []
    warehouse.append(table, spark.range(8, numPartitions=4), "many")
    warehouse.append(
        table, spark.range(8, numPartitions=4).filter("id > 5"), "first-is-empty"
    )
    stream = warehouse.stream_loads(table)
    runner.start(
        "loads",
        stream,
        warehouse,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        None,
    ).awaitTermination()
    assert batches == [[("many",)], [("first-is-empty",)]]


def test_large_backlog_of_new_files_is_recorded_in_one_manifest_load(drop, warehouse):
    files = {f"desk_{number}/dim_date.csv": "" for number in range(10_050)}
    ingest.FolderWatcher(drop(files), warehouse).notice()
    (load_id,) = warehouse.loads(ingest.MANIFEST)
    assert sorted(
        collect_sorted_tuples(
            warehouse.read_load(ingest.MANIFEST, load_id), "file_path"
        )
    ) == sorted(zip(files))

"""Check that approximate query results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from stayhouse.collection.monitoring import (
    find_frequent_names,
    estimate_market_coverage,
)
from stayhouse.defaults import CUTOVER_DATE
from stayhouse.functions.snapshots import LISTING_KEY
from stayhouse.loading.queries import approx_known_booking_screen
from stayhouse.market.levels import QUANTILES
from stayhouse.operators.bloom import might_contain
from stayhouse.schema import BOOKINGS, SNAPSHOTS
from stayhouse.storage.warehouse import Warehouse
from tests.support.tables import (
    use_query_result,
    assert_rows_equal,
    make_df,
    read_rows,
    collect_sorted_tuples,
    write_dataset,
)


@use_query_result("approx_market_price_quantiles")
def test_quantile_rank_error_is_within_one_percent(answer, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, SNAPSHOTS):
        if row["search_los"] == 1 and (row["discounted_price_vnd"] or 0) > 0:
            day = row["checkin_date"]
            platform = row["source_platform"].lower()
            for group in ((day, platform), (day, None), (None, None)):
                groups[group].append(row["discounted_price_vnd"])
    for row in answer.collect():
        prices = sorted(groups.pop((row.checkin_date, row.platform)))
        assert row.prices == len(prices)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.01 * len(prices) + 1
                for rank in ranks
            )
    assert not groups


@use_query_result("approx_market_coverage")
def test_daily_and_rolling_7d_coverage_is_within_tolerance(answer, data_dir):
    rows_by_date = defaultdict(list)
    for row in read_rows(data_dir, SNAPSHOTS):
        if row["scrape_status"] == "success":
            rows_by_date[row["snapshot_datetime"].date()].append(row)
    coverage = answer.collect()
    assert {result[0]: result.snapshot_rows for result in coverage} == {
        day: len(rows) for day, rows in rows_by_date.items()
    }
    for result in coverage:
        for suffix, days in (("", 1), ("_7d", 7)):
            rows = [
                row
                for day in rows_by_date
                if 0 <= (result.collection_date - day).days < days
                for row in rows_by_date[day]
            ]
            hotels = {row["hotel_id"] for row in rows} - {-1}
            listings = {tuple(row[name] for name in LISTING_KEY) for row in rows}
            for name, distinct_keys in (("hotels", hotels), ("listings", listings)):
                assert abs(result[name + suffix] - len(distinct_keys)) <= max(
                    2, 0.05 * len(distinct_keys)
                )


def _make_skewed_listings(spark):
    """Build enough listings to exceed sketch capacity, with two frequent hotel names (33% and 1% of rows)."""
    return spark.range(150_000).selectExpr(
        "id AS hotel_id",
        "CASE WHEN id % 100 = 1 THEN 'Warm' WHEN id % 3 = 0 THEN ' HOT' ELSE string(id) END AS competitor_hotel_name",
        "TIMESTAMP_NTZ '2026-06-01' AS snapshot_datetime",
        *(
            "1L AS checkin_date_key",
            "'staylo' AS source_platform",
            "'' AS room_type_raw",
            "'success' AS scrape_status",
        ),
    )


def test_saturated_sketches_stay_accurate_and_distinct_counts_ignore_duplicates(spark):
    listings_df = _make_skewed_listings(spark)
    once, twice = (
        estimate_market_coverage(df).first()
        for df in (listings_df.coalesce(1), listings_df.union(listings_df))
    )
    assert once[2:] == twice[2:]
    assert abs(once.hotels - 150_000) < 7_500
    name_counts = dict(
        collect_sorted_tuples(
            find_frequent_names(listings_df), "hotel_name", "appearances"
        )
    )
    assert set(name_counts) == {"hot", "warm"}
    assert (
        max(abs(name_counts["hot"] - 49_500), abs(name_counts["warm"] - 1_500)) <= 300
    )


def test_hotel_coverage_is_zero_when_no_hotel_is_identified(spark):
    coverage = estimate_market_coverage(
        _make_skewed_listings(spark).filter("hotel_id = 0").replace(0, -1, "hotel_id")
    ).first()
    assert coverage[1:] == (1, 0, 1, 0, 1)


@use_query_result("frequent_listings")
def test_frequent_name_counts_are_within_tolerance(answer, data_dir):
    named_rows = [
        row
        for row in read_rows(data_dir, SNAPSHOTS)
        if row["competitor_hotel_name"] is not None
    ]
    platform_totals = Counter(row["source_platform"].lower() for row in named_rows)
    counts = Counter(
        (row["source_platform"].lower(), row["competitor_hotel_name"].strip().lower())
        for row in named_rows
    )
    for platform, name, appearances, total in answer.collect():
        count = counts.pop((platform, name))
        assert total == platform_totals[platform]
        assert count >= 0.008 * total and abs(appearances - count) <= 0.002 * total
    assert all(
        count < 0.01 * platform_totals[platform]
        for (platform, _), count in counts.items()
    )


@use_query_result("approx_known_booking_screen")
def test_booking_bloom_filter_has_no_false_negatives_and_few_false_positives(
    answer, data_dir
):
    bookings = [
        row for row in read_rows(data_dir, BOOKINGS) if row["booking_id"] is not None
    ]
    stored_ids = {
        row["booking_id"] for row in bookings if row["export_date"] < CUTOVER_DATE
    }
    batch = Counter(
        row["booking_id"] for row in bookings if row["export_date"] >= CUTOVER_DATE
    )
    assert_rows_equal(
        answer.drop("maybe_stored"),
        [{"booking_id": key, "batch_rows": count} for key, count in batch.items()],
    )
    flagged_ids = {
        key
        for (key,) in collect_sorted_tuples(answer.filter("maybe_stored"), "booking_id")
    }
    assert flagged_ids >= stored_ids & set(batch)
    assert len(flagged_ids - stored_ids) <= 0.01 * len(set(batch) - stored_ids) + 5


def test_published_bloom_filter_is_reusable_for_later_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "temporary", lambda session: warehouse)
    stored_rows = [{"booking_id": "A", "export_date": CUTOVER_DATE.replace(year=2025)}]
    approx_known_booking_screen(spark, write_dataset(tmp_path, {BOOKINGS: stored_rows}))
    flagged_df = might_contain(
        make_df(spark, BOOKINGS, zip("AB")),
        "booking_id",
        warehouse.published("booking_id_filter"),
        "hit",
    )
    assert collect_sorted_tuples(flagged_df, "booking_id", "hit") == [
        ("A", True),
        ("B", False),
    ]

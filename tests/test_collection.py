"""Tests for ingesting scraped pages into the warehouse, standalone and in the nightly job. All pages are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from stayhouse.collection.hotels import register
from stayhouse.collection.offers import extract_offers
from stayhouse.collection.snapshots import collect
from stayhouse.schema import DATES, HOTELS, PAGES, REVENUE, SNAPSHOTS
from tests.support.tables import make_df, collect_sorted_tuples

CHECKIN = date(2026, 6, 1)


def _make_card_html(name, price):
    inner_html = f'<p data-testid="title">{name}</p><p data-testid="price-and-discounted-price">{price}</p>'
    return f'<div data-testid="property-card">{inner_html}</div>'


def _make_pages_df(spark, *bodies):
    search_fields = (datetime(2026, 5, 1), "staylo", CHECKIN, date(2026, 6, 2), 0)
    return make_df(
        spark,
        PAGES,
        [(page_id, *search_fields, body) for page_id, body in enumerate(bodies)],
    )


def test_collect_inserts_new_hotels_with_defaults_and_is_idempotent(spark, warehouse):
    warehouse.append(
        HOTELS,
        make_df(spark, HOTELS, [{"hotel_id": 40, "hotel_name": "Dune Lodge"}]),
        "register",
    )
    pages_df = _make_pages_df(
        spark,
        _make_card_html("Zeta Inn", 5) + _make_card_html("DUNE LODGE", 6),
        _make_card_html("Alpha Inn", 7) + _make_card_html("zeta inn", 8),
    )
    first_run = collect(pages_df, warehouse)
    second_run = collect(pages_df, warehouse)
    assert first_run.counts == {
        "records": 4,
        "successes": 4,
        "warnings": 0,
        "new_hotels": 2,
        "inserted": 4,
    }
    assert second_run.counts == first_run.counts | {"new_hotels": 0, "inserted": 0}
    assert collect_sorted_tuples(first_run.report) == collect_sorted_tuples(
        second_run.report
    )
    assert collect_sorted_tuples(
        warehouse.read(SNAPSHOTS), "discounted_price_vnd", "hotel_id"
    ) == [(5, 41), (6, 40), (7, 42), (8, 41)]
    assert collect_sorted_tuples(
        warehouse.read(HOTELS), "hotel_id", "hotel_name", "address", "has_pool"
    )[1:] == [
        (41, "Zeta Inn", "Unknown", 0),
        (42, "Alpha Inn", "Unknown", 0),
    ]


def test_hotel_registration_is_idempotent(spark, warehouse):
    snapshots_df = make_df(
        spark, SNAPSHOTS, [{"snapshot_id": "a", "competitor_hotel_name": "Zeta Inn"}]
    )
    runs = [
        collect_sorted_tuples(register(warehouse, snapshots_df, load_id), "hotel_id")
        for load_id in ("first", "first", "second")
    ]
    assert runs == [[(1,)], [(1,)], []]
    assert collect_sorted_tuples(warehouse.read(HOTELS), "hotel_id", "hotel_name") == [
        (1, "Zeta Inn")
    ]


def test_refetch_with_same_page_id_creates_new_snapshots(spark, warehouse):
    original_df = _make_pages_df(spark, _make_card_html("Zeta Inn", 5))
    refetched_df = original_df.withColumn(
        "fetched_at", F.expr("fetched_at + INTERVAL 1 DAY")
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    collect(
                        original_df.union(refetched_df), warehouse, dry_run=True
                    ).report,
                    "snapshot_id",
                )
            )
        )
        == 2
    )


def test_extract_offers_handles_deeply_nested_and_malformed_html(spark):
    nested_html = _make_card_html("<b>" * 5_000 + "Deep" + "</b>" * 5_000, 1)
    malformed_html = (
        "</span></div> 1 < 2 "
        + _make_card_html("<i>Unclosed", 2)
        + "<div data-testid=property-card><a href='/x"
    )
    offers_df = extract_offers(_make_pages_df(spark, nested_html, malformed_html, ""))
    assert collect_sorted_tuples(offers_df, "hotel_name", "price_digits") == [
        ("Deep", "1"),
        ("Unclosed", "2"),
        ("Unknown", None),
    ]

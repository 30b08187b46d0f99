"""Test the market reports on a small synthetic dataset with hand-calculated expected values.

Hotel 1 is the group's own hotel. All searches are for the same check-in date and run on three earlier days.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stayhouse import schema
from stayhouse.market import queries
from tests.support.tables import collect_sorted_tuples, write_dataset

CHECKIN = date(2026, 6, 10)

# Snapshot ID, hotel ID, day of June, platform, nights and price. A price of None means sold out.
QUOTES = [
    ("a", 1, 1, "staylo", 1, 100),
    ("b", 1, 1, "staylo", 2, 150),
    ("c", 2, 1, "staylo", 1, 200),
    ("d", 2, 2, "staylo", 1, 200),
    ("e", 2, 3, "staylo", 1, 160),
    ("f", 2, 3, "Roamvi.example", 1, 120),
    ("g", 2, 3, "Roamvi.example", 2, 180),
    ("h", 2, 2, "Roamvi.example", 1, 2000),
    ("i", 3, 1, "staylo", 1, 80),
    ("j", 3, 2, "staylo", 1, None),
    ("k", -1, 1, "staylo", 1, 0),
]


def june_datetime(day):
    return datetime(2026, 6, day)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    search_fields = {
        "checkin_date": CHECKIN,
        "checkin_date_key": 1,
        "location_area": "Strand",
        "scrape_status": "success",
    }
    stay_fields = {
        "check_in_date": CHECKIN,
        "length_of_stay": 2,
        "gross_room_revenue": Decimal(300),
        "export_date": CHECKIN,
    }
    booking_dates = {
        "early": date(2026, 5, 31),
        "first": date(2026, 6, 1),
        "late": date(2026, 6, 9),
    }
    tables = {
        schema.SNAPSHOTS: [
            search_fields
            | {"snapshot_id": snapshot_id, "snapshot_datetime": june_datetime(day)}
            | {"hotel_id": hotel_id, "competitor_hotel_name": str(hotel_id)}
            | {"source_platform": platform, "search_los": nights}
            | (
                {"is_sold_out": "TRUE "}
                if price is None
                else {"discounted_price_vnd": Decimal(price)}
            )
            for snapshot_id, hotel_id, day, platform, nights, price in [
                *QUOTES,
                QUOTES[7],
            ]
        ],
        schema.HOTELS: [
            (1, "", "Own", "Internal", 4),
            (2, "", "Palm", "Competitor", 4),
            (3, "", "Dune", "Competitor", 4),
        ],
        schema.DATES: [(1, CHECKIN, False)],
        schema.REVENUE: [
            {"date_key": 1, "rooms_sold": 4, "gross_room_revenue": Decimal(500)}
        ],
        schema.INVENTORY: [{"date_key": 1, "sellable_rooms": 16}],
        schema.BOOKINGS: [
            stay_fields | {"booking_id": booking_id, "booking_date": day}
            for booking_id, day in booking_dates.items()
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("market"), tables)


EXPECTED = {
    queries.lead_time_price_curve: [
        ("roamvi.example", 8, 1, 2000 / 120, 0),
        ("staylo", 8, 1, 1.25, 0),
        ("staylo", 9, 1, 1.25, 0),
    ],
    queries.price_outliers: [
        ("h", 2, 1, 2000, 200, "too_high"),
        ("k", -1, 1, 0, None, "not_positive"),
    ],
    queries.like_for_like_price_index: [(CHECKIN, 4, 2, 100, 125, 125)],
    queries.closest_priced_rivals: [
        (CHECKIN, 1, 2, 120, 100, 2),
        (CHECKIN, 2, 3, 80, 100, 2),
    ],
    queries.market_sellout_pressure: [
        (CHECKIN, "Strand", 3, 1, pytest.approx(100 / 3), 25)
    ],
    queries.market_price_at_booking: [
        ("early", None, None, 150, None),
        ("first", date(2026, 6, 1), 100, 150, 150),
        ("late", date(2026, 6, 3), 120, 150, 125),
    ],
    queries.platform_rate_parity: [(2, "Palm", 2, 1, 1, 0, 1800, 57.5)],
    queries.length_of_stay_discount: [(2, 1, 1, 25)],
    queries.mix_adjusted_market_price: [
        (CHECKIN, 3, *[pytest.approx((100 * 120 * 80) ** (1 / 3))] * 2)
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(spark, market, query):
    assert collect_sorted_tuples(query(spark, market)) == EXPECTED[query]


def test_latest_snapshot_is_selected_regardless_of_stay_length_or_price(spark, market):
    assert collect_sorted_tuples(
        queries.latest_snapshots(spark, market), "snapshot_id"
    ) == list(zip("begjk"))


def test_price_history_intervals(spark, market):
    intervals_df = queries.price_history_intervals(spark, market).filter(
        "platform = 'staylo' AND hotel_id > 1"
    )
    assert collect_sorted_tuples(
        intervals_df,
        "hotel_id",
        "valid_from",
        "valid_to",
        "price_vnd",
        "observations",
        "change_vnd",
    ) == [
        (2, june_datetime(1), june_datetime(3), 200, 2, None),
        (2, june_datetime(3), None, 160, 1, -40),
        (3, june_datetime(1), june_datetime(2), 80, 1, None),
        (3, june_datetime(2), None, None, 1, None),
    ]


def test_approx_market_price_quantiles(spark, market):
    stats_by_group = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            queries.approx_market_price_quantiles(spark, market)
        )
    }
    assert stats_by_group[CHECKIN, "staylo"] == (5, 80, 160, 200)
    assert (
        stats_by_group[CHECKIN, None]
        == stats_by_group[None, None]
        == (8, 80, 160, 2000)
    )

"""Test the revenue reports on a small synthetic hotel dataset with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from stayhouse import schema
from stayhouse.loading.queries import lost_revenue_corrections
from stayhouse.quality.queries import clean_room_revenue
from stayhouse.revenue import queries
from tests.support.tables import collect_sorted_tuples, write_dataset

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
SUNDAY = date(2026, 5, 31)
MONDAY = JUNE
TUESDAY = date(2026, 6, 2)
WEDNESDAY = date(2026, 6, 3)
NIGHT = date(2026, 6, 10)
NEXT_NIGHT = date(2026, 6, 11)


def make_table_rows(table, columns, *rows):
    """Return ``{table: rows}`` with only the given columns and a default ``export_date`` populated.

    Integers in decimal columns are cast to ``Decimal``.
    """

    def cast_value(name, value):
        return (
            Decimal(value)
            if value is not None and table.columns[name].startswith("decimal")
            else value
        )

    records = [
        {name: cast_value(name, value) for name, value in zip(columns.split(), row)}
        for row in rows
    ]
    return {table: [{"export_date": NIGHT} | row for row in records]}


CALENDAR_TABLES = make_table_rows(
    schema.DATES,
    "date_key full_date is_holiday",
    (1, SUNDAY, False),
    (2, MONDAY, False),
    (3, TUESDAY, True),
)

HOTEL_TABLES = (
    CALENDAR_TABLES
    | make_table_rows(
        schema.MEMBERS,
        "member_kind member_id member_name member_group department is_fixed_cost rack_rate_vnd rate_pct",
        ("room_type", 1, "Sea", None, None, None, 200),
        ("channel", 1, "Agent", "OTA", None, None, None, 15),
        ("promotion", 1, "Early"),
        ("promotion", 2, "Unused"),
        ("cost_category", 1, "Laundry", None, "Rooms", False),
        ("cost_category", 2, "Rent", None, "Rooms", True),
    )
    | make_table_rows(
        schema.BOOKINGS,
        "booking_id room_type_id channel_id promotion_id booking_date check_in_date check_out_date lead_time_days "
        "length_of_stay status gross_room_revenue commission_amount promotion_cost export_date",
        (
            "A",
            1,
            1,
            1,
            date(2026, 5, 25),
            SUNDAY,
            TUESDAY,
            6,
            2,
            " CONFIRMED",
            400,
            40,
            20,
        ),
        (
            "B",
            1,
            1,
            1,
            MAY,
            MONDAY,
            date(2026, 6, 5),
            31,
            4,
            "Confirmed",
            800,
            None,
            -20,
        ),
        ("C", 1, 1, 1, MAY, MONDAY, TUESDAY, 31, 1, "Confirmed", 150, 15, 0),
        (
            "C",
            1,
            1,
            1,
            MAY,
            MONDAY,
            TUESDAY,
            31,
            1,
            "Cancelled",
            150,
            15,
            0,
            NEXT_NIGHT,
        ),
        ("D", None, None, None, MAY, MONDAY, TUESDAY, -1, 1, "No-show", 100),
    )
    | make_table_rows(
        schema.REVENUE,
        "date_key room_type_id channel_id rooms_sold gross_room_revenue net_room_revenue",
        (1, 1, 1, 1, 200, 180),
        (2, 1, 1, 3, 600, 450),
        (2, 1, None, 2, 300, 300),
        (99, 1, 1, 7, 700, 700),
    )
    | make_table_rows(
        schema.INVENTORY,
        "date_key room_type_id sellable_rooms",
        (1, 1, 4),
        (2, 1, 4),
        (2, 1, 4),
        (3, 1, 2),
    )
    | make_table_rows(
        schema.COSTS,
        "date_key cost_category_id cost_amount export_date",
        (1, 1, 30),
        (2, 1, 40),
        (2, 1, 60, NEXT_NIGHT),
        (2, 2, 300),
    )
    | make_table_rows(
        schema.DISTRIBUTION,
        "date_key channel_id rooms_sold_via_channel gross_revenue_via_channel "
        "commission_amount promotion_cost marketing_spend",
        (2, 1, 3, 600, 120, 10, 20),
        (3, 1, 1, 200, 40, None, 10),
        (1, None, 0, None, None, None, 5),
    )
    | make_table_rows(
        schema.REVIEWS,
        "booking_id review_date score export_date",
        ("A", TUESDAY, 5),
        ("A", TUESDAY, 2, NEXT_NIGHT),
        ("A", WEDNESDAY, 5),
        ("B", TUESDAY, 9),
        ("a", TUESDAY, 1),
    )
)

EXPECTED = {
    queries.channel_profitability: [
        (MAY, None, None, None, 0, 0, 5, -5, None, None),
        (JUNE, 1, "Agent", 15, 4, 800, 200, 600, 150, 20),
    ],
    queries.cost_structure_monthly: [
        (MAY, "Rooms", False, 30, 100, 30, None),
        (JUNE, "Rooms", False, 100, 25, 20, 70),
        (JUNE, "Rooms", True, 300, 75, 60, None),
    ],
    queries.room_type_performance: [
        (MAY, 1, "Sea", 4, 1, 180, 25, 180, 45, 90),
        (JUNE, 1, "Sea", 10, 5, 750, 50, 150, 75, 75),
    ],
    queries.overbooked_room_days: [(2, 1, 5, 4, 1)],
    queries.promotion_effectiveness: [
        (1, "Early", 3, 1, 6, 1200, 0, 1160, 1160 / 6),
        (2, "Unused", 0, 0, 0, 0, 0, 0, None),
    ],
    queries.cancellation_by_lead_time: [
        (None, "unknown", None, 1, 0, 1, 0, 0),
        (1, "0-6", "Agent", 1, 0, 0, 0, 0),
        (1, "30-89", "Agent", 2, 1, 0, 50, 150),
    ],
    queries.review_scores_by_room_type: [
        (None, None, 1, 0, 0, None),
        (1, "Sea", 3, 1, 2, 3.5),
    ],
    queries.booking_revenue_reconciliation: [
        (MONDAY, 1, 2, 5, 3),
        (TUESDAY, 1, 1, 0, -1),
    ],
    queries.room_contribution_daily: [
        (1, SUNDAY, 1, 1, None, 1, 1, 200, 20, 10, 180, 30, 140),
        (2, MONDAY, 1, 1, None, 1, 2, 400, 20, 10, 380, 60, 310),
        (3, TUESDAY, 1, 1, None, 1, 1, 200, 0, 0, 200, 0, 200),
    ],
}


@pytest.fixture(scope="module")
def hotel(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("hotel"), HOTEL_TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, hotel, query):
    assert collect_sorted_tuples(query(spark, hotel)) == EXPECTED[query]


def test_revenue_mix_subtotals(spark, hotel):
    totals = {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(queries.revenue_mix_subtotals(spark, hotel))
    }
    assert (
        totals[None, None, None, None]
        == totals[None, None, None, "Unknown"]
        == (3, 6, 1100, 930, 155)
    )
    assert (
        totals[None, "weekend", None, None]
        == totals[MAY, "weekend", "OTA", "Unknown"]
        == (1, 1, 200, 180, 180)
    )
    assert totals[None, None, "OTA", None] == (2, 4, 800, 630, 157.5)
    assert len(totals) == 36


def test_booking_pace(spark, hotel):
    monday_pace = [
        row[1:]
        for row in collect_sorted_tuples(queries.booking_pace(spark, hotel))
        if row[0] == MONDAY
    ]
    assert monday_pace == [
        (0, 2, 2, 100),
        (7, 2, 2, 100),
        (14, 1, 2, 50),
        (30, 1, 2, 50),
        (60, 0, 2, 0),
        (90, 0, 2, 0),
    ]


def test_keeps_first_valid_revenue_record_and_reports_lost_corrections(spark, tmp_path):
    revenue = make_table_rows(
        schema.REVENUE,
        "room_revenue_id date_key rooms_sold total_rooms_available net_room_revenue export_date",
        (),
        *(
            ("resent", 1, 1, 5, 100),
            ("resent", 1, 1, 5, 100),
            ("resent", 1, 1, 5, 100, NEXT_NIGHT),
        ),
        *(("oversold", 1, 9, 5, 900), ("oversold", 1, 2, 5, 200, NEXT_NIGHT)),
        *(("orphan", 99, 3, 5, 300), ("orphan", 1, 3, 5, 300, NEXT_NIGHT)),
        *(
            ("corrected", 1, 4, 5, 400),
            ("corrected", 1, 4, 5, 440, NEXT_NIGHT),
            ("corrected", 1, 9, 5, 1, NEXT_NIGHT),
        ),
        *((None, 1, 1, 5, -50), (None, 1, 1, 5, -50, NEXT_NIGHT), (None, 1, 1, 5, 60)),
    )
    dataset_dir = write_dataset(tmp_path, CALENDAR_TABLES | revenue)
    assert collect_sorted_tuples(
        clean_room_revenue(spark, dataset_dir), "room_revenue_id", "net_room_revenue"
    ) == [
        *((None, 0), (None, 60)),
        *(("corrected", 400), ("orphan", 300), ("oversold", 200), ("resent", 100)),
    ]
    lost_df = lost_revenue_corrections(spark, dataset_dir)
    assert collect_sorted_tuples(lost_df, "room_revenue_id", "net_room_revenue") == [
        ("corrected", 440)
    ]

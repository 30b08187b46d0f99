"""Test mart metrics on worked examples, view publishing and incremental refreshes."""

from datetime import date
from decimal import Decimal

from stayhouse.marts.incremental import (
    PROFIT_MART_TABLE,
    refresh_profit,
    classify_restatements,
)
from stayhouse.marts.kpi import compute_monthly_kpis
from stayhouse.marts.publish import publish_views
from stayhouse.marts.views import PROFIT
from stayhouse.schema import COSTS, DATES, INVENTORY, MONEY, REVENUE
from stayhouse.storage.revisions import VersionedTable
from tests.support.tables import make_df, collect_sorted_tuples

JUNE, JULY = date(2026, 6, 9), date(2026, 7, 9)
ROWS_BY_TABLE = {
    DATES: [(day, date(2026, 6, day), False) for day in (1, 2, 3)],
    INVENTORY: [{"date_key": 1, "sellable_rooms": 8, "export_date": JUNE}],
    REVENUE: [
        {
            "date_key": 1,
            "rooms_sold": 3,
            "net_room_revenue": Decimal(100),
            "export_date": JUNE,
        },
        {
            "date_key": 2,
            "rooms_sold": 0,
            "net_room_revenue": Decimal(0),
            "export_date": JUNE,
        },
        {"date_key": 3, "rooms_sold": 1, "export_date": JUNE},
    ],
    COSTS: [(day, 1, Decimal(101), JUNE) for day in (1, 2, 3)],
}


def test_profit_ratios_default_to_zero_and_cost_only_days_are_excluded(spark):
    mart_df = PROFIT.build(lambda table: make_df(spark, table, ROWS_BY_TABLE[table]))
    assert collect_sorted_tuples(
        mart_df,
        "stay_date",
        "net_profit",
        "profit_margin_pct",
        "profitpar",
        "revpar",
        "adr",
    ) == [
        (
            date(2026, 6, 1),
            -1,
            -1,
            Decimal("-0.13"),
            Decimal("12.50"),
            Decimal("33.33"),
        ),
        (date(2026, 6, 2), -101, 0, 0, 0, 0),
    ]


def test_monthly_occupancy_is_daily_average_and_total_is_ratio_of_sums(spark):
    schema = {"stay_date": "date", "rooms_available": "bigint", "rooms_sold": "bigint"}
    schema |= dict.fromkeys(
        ["occupancy_rate_pct", "gross_room_revenue", "profit_after_distribution"], MONEY
    )
    daily_rows = [
        (date(2026, 6, 1), 10, 10, 100, 1000, 300),
        (date(2025, 6, 2), 30, 15, 50, 1513, -360),
    ]
    assert collect_sorted_tuples(
        compute_monthly_kpis(make_df(spark, schema, daily_rows))
    ) == [
        ("6", 40, 25, 75, 101, 63, -2, 2513, -60),
        ("TOTAL", 40, 25, Decimal("62.5"), 101, 63, -2, 2513, -60),
    ]


def test_views_replace_same_named_table_and_reflect_later_loads(spark, warehouse):
    assert publish_views(warehouse, dry_run=True).counts == {"views": 4}
    assert not spark.catalog.databaseExists(warehouse.database)

    view = warehouse.qualified(PROFIT.name)
    warehouse.create_database()
    spark.range(5).write.saveAsTable(view)
    for _ in range(2):
        publish_views(warehouse)
    assert spark.table(view).count() == 0
    for table, rows in ROWS_BY_TABLE.items():
        warehouse.append(table, make_df(spark, table, rows), "later")
    assert spark.table(view).count() == 2
    (retired_table,) = spark.catalog.listTables(warehouse.database, "*retired*")
    assert spark.table(warehouse.qualified(retired_table.name)).count() == 5


def test_incremental_refresh_writes_only_changed_days(spark, warehouse):
    updated_rows = ROWS_BY_TABLE | {
        COSTS: [*ROWS_BY_TABLE[COSTS], (1, 2, Decimal(7), JULY), (2, 2, None, JULY)]
    }
    refresh_profit(warehouse, lambda table: make_df(spark, table, ROWS_BY_TABLE[table]))
    revisions = [
        refresh_profit(
            warehouse, lambda table: make_df(spark, table, updated_rows[table]), JULY
        )
        for _ in range(2)
    ]
    changes_df = classify_restatements(warehouse, revisions[0])
    assert collect_sorted_tuples(changes_df, "change", "net_profit") == [
        ("restated", -8),
        ("unchanged", -101),
    ]
    log_table = VersionedTable(warehouse, PROFIT_MART_TABLE).log
    assert [
        warehouse.read_load(log_table, load).count()
        for load in warehouse.loads(log_table)
    ] == [2, 1, 0]

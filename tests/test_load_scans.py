"""Test that loads avoid redundant scans, using synthetic exports."""

import re
from datetime import date

import pytest
from stayhouse.loading.loader import Load, as_nightly_batches, as_one_batch
from stayhouse.loading.sync import load_files
from stayhouse.marts.views import OWN_VS_MARKET, PROFIT
from stayhouse.schema import DATES, HOTELS, INVENTORY, LOAD_ORDER
from stayhouse.storage.warehouse import DryRunWarehouse
from tests.support.tables import make_df, collect_sorted_tuples

MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)


def rooms(spark, *rows):
    columns = ("date_key", "room_type_id", "sellable_rooms", "export_date")
    return make_df(spark, INVENTORY, [dict(zip(columns, row)) for row in rows])


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def reads(spark):
    return spark.sparkContext.accumulator(0)


def test_first_batch_is_read_once_and_keeps_null_and_duplicate_keys(
    spark, warehouse, reads
):
    df = rooms(spark, (1, 1, 5), (1, 1, 5), (None, 1, 6), (None, 1, 7), ())
    ledger_df = Load(warehouse).run(
        {INVENTORY: as_one_batch(INVENTORY, with_read_counter(df, reads), "first")}
    )
    assert collect_sorted_tuples(ledger_df, "inserted", "skipped", "blank_rows") == [
        (4, 0, 1)
    ]
    assert reads.value == 5

    dry_run_ledger_df = Load(DryRunWarehouse(warehouse)).run(
        {INVENTORY: as_one_batch(INVENTORY, df, "second")}
    )
    assert collect_sorted_tuples(
        dry_run_ledger_df, "inserted", "skipped", "blank_rows"
    ) == [(0, 4, 1)]


def test_initial_load_deduplicates_keys_across_batches(spark, warehouse):
    df = rooms(
        spark,
        (None, 1, 5, MONDAY),
        (None, 1, 6, MONDAY),
        (None, 1, 7, TUESDAY),
        (1, 1, 8, TUESDAY),
    )
    Load(warehouse).run({INVENTORY: as_nightly_batches(INVENTORY, df)})
    assert collect_sorted_tuples(warehouse.read(INVENTORY), "sellable_rooms") == [
        (5,),
        (6,),
        (8,),
    ]


def test_each_table_scans_only_its_own_partition(drop, warehouse, capsys):
    plans = {}

    class PlanCapturingLoad(Load):
        def run(self, incoming):
            for table, df in incoming.items():
                df.explain("formatted")
                plans[table] = capsys.readouterr().out
            return super().run(incoming)

    folder = drop(
        {
            "dim_date.csv": "date_key,holiday_name\n1,\n1,\n,keyless\n,\nsoon,\n",
            "empty/dim_date.csv": "",
            "replaced/dim_hotel.csv": "hotel_id\n1\n",
        }
    )
    files_df = folder.exports().selectExpr(
        "*", "file_path LIKE 'replaced/%' AS superseded"
    )
    ledger_df = load_files(folder, files_df, PlanCapturingLoad(warehouse))
    assert collect_sorted_tuples(
        ledger_df, "source", "status", "inserted", "blank_rows", "malformed"
    ) == [
        ("dim_date.csv", "ok", 3, 1, 1),
        ("empty/dim_date.csv", "empty", 0, 0, 0),
        ("replaced/dim_hotel.csv", "superseded", 0, 0, 0),
    ]
    assert load_files(folder, files_df.limit(0), Load(warehouse)).isEmpty()
    for table in (DATES, HOTELS):
        assert plans[table].count("Location:") == 1
        assert re.search(f"PartitionFilters: .*= {table.name}", plans[table])

"""Test load outputs (tables, quarantine, alerts and load ledger) using synthetic exports."""

import json
from dataclasses import replace
from datetime import date

import pytest

from stayhouse.loading import history, keyed, queries
from stayhouse.loading.extra_columns import read_with_extra_columns
from stayhouse.loading.loader import Load
from stayhouse.loading.sync import load_files, recover_orphans, sync_folder
from stayhouse.marts.views import PROFIT
from stayhouse.plans.gated import sync_and_publish_if_clean
from stayhouse.plans.retries import run_with_retries
from stayhouse.quality.alerts import ALERTS
from stayhouse.quality.quarantine import QUARANTINE
from stayhouse.schema import (
    BOOKINGS,
    DATES,
    HOTELS,
    INVENTORY,
    LOAD_ORDER,
    MEMBERS,
    REVIEWS,
)
from stayhouse.sources.drop_folder import DropFolder
from stayhouse.storage.warehouse import Warehouse
from tests.support.tables import make_df, collect_sorted_tuples, write_dataset

INVENTORY_HEADER = "date_key,room_type_id,sellable_rooms\n"
VALID_FILES = {
    "a/fact_room_inventory_daily.csv": INVENTORY_HEADER
    + "20260601,1,10\n20260601,1,11\n",
    "dim_date.csv": "date_key,full_date,is_holiday\n20260601,2026-06-01,0\n",
}
INVALID_FILES = {
    "b/fact_room_inventory_daily.csv": INVENTORY_HEADER
    + "20260601,1,12\n20260601,2,213\n20260699,3,5\nsoon,4,5\n,5,6\n"
}
EXPECTED_LOAD_RESULTS = [
    ("a/fact_room_inventory_daily.csv", INVENTORY.name, "ok", 2, 0, 0, 2, 0),
    ("b/fact_room_inventory_daily.csv", INVENTORY.name, "ok", 4, 1, 1, 1, 1),
    ("dim_date.csv", "dim_date", "ok", 1, 0, 0, 1, 0),
]
EXPECTED_REJECT_REASONS = [
    ("date_key is no bigint",),
    ("no parent for date_key",),
    ("over_capacity",),
]


def test_alerts_and_result_describe_validation_errors(drop, warehouse):
    lines = [
        f"20260601,{room_type_id},{300 if room_type_id % 2 else 5}"
        for room_type_id in range(1, 25)
    ]
    lines += [f"{date_key},1,5" for date_key in (7, 6, 5, 4, 3, 20, 20)]
    folder = drop(
        VALID_FILES
        | {
            "b/fact_room_inventory_daily.csv": INVENTORY_HEADER
            + "malformed\n,,\n"
            + "\n".join(lines)
        }
    )
    result = sync_folder(replace(folder, block_bytes=64), Load(warehouse))
    messages = [
        "orphan: date_key has no parent in 7 row(s), for 6 value(s): 3,4,5,6,7,...",
        "over_capacity: sellable_rooms is above the hotel's capacity in 12 row(s)",
    ]
    assert result.as_dict()["errors"] == [
        f"{INVENTORY.name} (b/{INVENTORY.file_name}): {message}" for message in messages
    ]
    [(body,)] = collect_sorted_tuples(warehouse.read(ALERTS), "body")
    assert body.splitlines()[1:] == messages + [
        f"Blocked record {record_number}: "
        f'{{"date_key":20260601,"room_type_id":{record_number},"sellable_rooms":300,"export_date":"2023-11-14"}}'
        for record_number in range(1, 20, 2)
    ]


class HotelWriteFailingWarehouse(Warehouse):
    def append_where(self, table, *args):
        if table is HOTELS:
            raise OSError("disk full")
        super().append_where(table, *args)


def test_read_and_write_failures_do_not_block_other_files(spark, drop):
    warehouse = HotelWriteFailingWarehouse.temporary(spark)
    folder = drop(
        VALID_FILES
        | {"changed/dim_date.csv": "date_key\n1\n", "dim_hotel.csv": "hotel_id\n1\n"}
    )
    files_df = folder.exports()
    missing_file_df = files_df.filter("file_path = 'dim_date.csv'").replace(
        "dim_date.csv", "vanished/dim_date.csv", "file_path"
    )
    drop({"changed/dim_date.csv": "date_key\n1\n2\n"})
    for _ in range(2):
        ledger_df = load_files(
            replace(folder, block_bytes=20),
            files_df.union(missing_file_df),
            Load(warehouse, "tonight"),
        )
    assert collect_sorted_tuples(ledger_df, "source", "status", "inserted") == [
        ("a/fact_room_inventory_daily.csv", "ok", 2),
        ("changed/dim_date.csv", "error", 0),
        ("dim_date.csv", "ok", 1),
        ("dim_hotel.csv", "error", 0),
        ("vanished/dim_date.csv", "error", 0),
    ]
    alerts = dict(collect_sorted_tuples(warehouse.read(ALERTS), "source", "body"))
    assert len(alerts) == 3 and "disk full" in alerts["dim_hotel.csv"]
    assert collect_sorted_tuples(warehouse.read(DATES), "date_key") == [(20260601,)]


def test_extra_column_types_are_inferred_and_widened_losslessly(spark, drop, warehouse):
    def sync_and_read(files):
        sync_folder(
            drop(files),
            Load(warehouse),
            file_name=DATES.file_name,
            keep_extra_columns=True,
        )
        return read_with_extra_columns(warehouse, DATES).drop(
            "full_date", "is_holiday", "holiday_name"
        )

    warehouse.append(DATES, make_df(spark, DATES, [(1,)]), "before")
    first_df = sync_and_read(
        {
            "dim_date.csv": "date_key,source,it's a `cost`,DATE_KEY\n1,5,-1\n2,7,-3,x\n3,,,\n"
        }
    )
    assert first_df.dtypes == [
        ("date_key", "bigint"),
        ("it's a `cost`", "bigint"),
        ("source", "bigint"),
    ]
    assert collect_sorted_tuples(first_df) == [
        (1, None, None),
        (2, -3, 7),
        (3, None, None),
    ]
    second_df = sync_and_read(
        {"dim_date.csv": "date_key,source,it's a `cost`\n2,late,9\n4,desk,0.5\n"}
    )
    assert collect_sorted_tuples(second_df) == [
        (1, None, None),
        (2, -3.0, "7"),
        (3, None, None),
        (4, 0.5, "desk"),
    ]
    assert collect_sorted_tuples(
        spark.table(warehouse.qualified("dim_date_extended"))
    ) == collect_sorted_tuples(read_with_extra_columns(warehouse, DATES))


def test_bookings_are_loaded_or_quarantined_before_reviews(
    spark, tmp_path, monkeypatch
):
    export_fields = {"export_date": date(2026, 6, 1)}
    bookings = [
        {"booking_id": "A", "channel_id": 1},
        {"channel_id": 1},
        {"booking_id": "B", "channel_id": 9},
        {"channel_id": 9},
        {},
    ]
    tables = {
        MEMBERS: [(1, "channel")],
        BOOKINGS: [row | export_fields for row in bookings],
        REVIEWS: [
            {"booking_id": booking_id, "review_content": "long " * 1000} | export_fields
            for booking_id in "AB"
        ],
    }
    loads = []
    monkeypatch.setattr(
        queries,
        "Load",
        lambda *args, **kwargs: loads.append(Load(*args, **kwargs)) or loads[-1],
    )
    outcomes_df = queries.load_guest_reviews(spark, write_dataset(tmp_path, tables))
    assert collect_sorted_tuples(outcomes_df, "booking_id", "outcome") == [
        ("A", "inserted"),
        ("B", "orphan"),
    ]
    warehouse = loads[0].warehouse
    assert collect_sorted_tuples(warehouse.read(BOOKINGS), "booking_id") == [
        (None,),
        ("A",),
    ]
    assert collect_sorted_tuples(warehouse.read(REVIEWS), "review_content") == [
        ("long " * 1000,)
    ]
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "table_name") == [
        (BOOKINGS.name,)
    ] * 2 + [(REVIEWS.name,)]

    null_key_dataset = write_dataset(
        tmp_path, tables | {BOOKINGS: [{"channel_id": 1} | export_fields]}
    )
    assert (
        collect_sorted_tuples(
            queries.load_guest_reviews(spark, null_key_dataset), "outcome"
        )
        == [("inserted",)] * 2
    )


def test_orphans_are_recovered_or_quarantined_after_parent_sync(spark, drop, warehouse):
    warehouse.append(DATES, make_df(spark, DATES, [(1,)]), "before")
    recover_orphans(
        drop({"dim_date.csv": "date_key\n2\n"}),
        Load(warehouse),
        INVENTORY,
        make_df(spark, INVENTORY, zip([1, 2, 3])),
    )
    assert collect_sorted_tuples(
        warehouse.read(replace(INVENTORY, name=f"{INVENTORY.name}_recovered")),
        "date_key",
    ) == [(2,)]
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "record") == [
        ('{"date_key":3}',)
    ]


def test_dry_run_creates_no_files_or_database(spark, drop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "untouched")
    result = sync_folder(drop(INVALID_FILES), Load(warehouse), dry_run=True)
    assert (result.counts["would_insert"], result.counts["rule_rejected"]) == (3, 1)
    assert not (tmp_path / "warehouse").exists()
    assert not spark.catalog.databaseExists("untouched")


@pytest.mark.parametrize(
    "name, complaint", [("fact_booking.csv", "no file"), ("notes.csv", "No table")]
)
def test_missing_or_unregistered_file_returns_error(drop, warehouse, name, complaint):
    result = sync_folder(drop({"notes.csv": "a\n1\n"}), Load(warehouse), file_name=name)
    assert result.status == "error"
    assert complaint in result.errors[0]


def test_missing_folder_returns_error(spark, warehouse, tmp_path):
    assert (
        sync_and_publish_if_clean(
            DropFolder(spark, str(tmp_path / "absent")), Load(warehouse)
        ).status
        == "error"
    )


def test_marts_are_published_only_after_clean_sync(spark, drop, warehouse):
    folder = drop(INVALID_FILES)
    view = warehouse.qualified(PROFIT.name)
    blocked_result = sync_and_publish_if_clean(folder, Load(warehouse))
    assert (
        blocked_result.counts["held_files"],
        blocked_result.counts["inserted"],
        warehouse.read(ALERTS).count(),
    ) == (1, 0, 1)
    assert not spark.catalog.tableExists(view)

    drop({f"fixed/{name}": content for name, content in VALID_FILES.items()})
    assert (
        sync_and_publish_if_clean(
            replace(folder, root=f"{folder.root}/fixed"), Load(warehouse)
        ).status
        == "ok"
    )
    assert collect_sorted_tuples(spark.table(view), "total_available_rooms") == [(21,)]


def test_backfill_respects_date_range_and_room_cap(spark, warehouse):
    export_dates = [date(2026, 6, day) for day in range(1, 6)]
    rows = [
        dict(room_type_id=1, sellable_rooms=count, export_date=day)
        for count, day in zip([1, 51, 50, 4, 5], export_dates)
    ]
    result = history.backfill(
        Load(warehouse, room_cap=50),
        INVENTORY,
        make_df(spark, INVENTORY, rows),
        *export_dates[1::2],
    )
    assert collect_sorted_tuples(warehouse.read(INVENTORY), "sellable_rooms") == [(50,)]
    assert collect_sorted_tuples(result.report, "source", "status", "skipped") == [
        ("2026-06-02", "business_rule_violation_all", 0),
        ("2026-06-03", "ok", 0),
        ("2026-06-04", "ok", 1),
    ]


def test_upsert_is_idempotent_and_handles_out_of_order_batches(spark, warehouse):
    june, july = date(2026, 6, 1), date(2026, 7, 1)
    old_batch = [
        {"booking_id": "A", "status": "Confirmed", "export_date": june},
        {"status": "Lost", "export_date": june},
    ]
    new_batch = [
        {"booking_id": "A", "export_date": july},
        {"booking_id": "B", "status": "Cancelled", "export_date": july},
    ]
    for batch in (new_batch, old_batch, old_batch):
        keyed.upsert(warehouse, BOOKINGS, make_df(spark, BOOKINGS, batch))
    merged_df = keyed.get_current_table(warehouse, BOOKINGS).read()
    assert collect_sorted_tuples(
        merged_df, "booking_id", "status", "first_export_date"
    ) == [("A", None, june), ("B", "Cancelled", july)]
    assert collect_sorted_tuples(warehouse.read(QUARANTINE), "reason") == [("no key",)]


@pytest.mark.parametrize(
    "failure, expected_attempts", [(TimeoutError, 4), (ValueError, 1)]
)
def test_job_is_retried_up_to_three_times_except_on_value_error(
    failure, expected_attempts
):
    attempts = []

    def failing_job():
        attempts.append(len(attempts))
        raise failure

    with pytest.raises(failure):
        run_with_retries(failing_job)
    assert len(attempts) == expected_attempts

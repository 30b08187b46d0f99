"""Test the warehouse guarantees: atomic, idempotent loads and a catalog that stays in sync with the files."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stayhouse.schema import Table
from stayhouse.session import run_concurrently, configured
from stayhouse.storage import paths
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.scratch import materialize, scratch_scope, get_shared_folder
from stayhouse.storage.warehouse import Warehouse
from tests.support.tables import make_df, collect_sorted_tuples

ITEMS = Table("items", {"id": "int", "name": "string"}, key=("id",))
STAYS = Table("stays", {"day": "date", "id": "int"}, partitioned_by="day")
JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


def _items(spark, *rows):
    return make_df(spark, ITEMS, rows)


def _make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "int(id)", "IF(id = 3, raise_error('disk full'), 'x') AS name"
    )


def _read_catalog_table(warehouse, name="items"):
    return collect_sorted_tuples(
        warehouse.spark.table(warehouse.qualified(name)), *ITEMS.columns
    )


def test_append_is_idempotent_and_atomic(spark, warehouse):
    warehouse.append(ITEMS, _items(spark, (1, "a")), "first")
    assert collect_sorted_tuples(
        warehouse.append(ITEMS, _items(spark, (2, "b")), "first")
    ) == [(1, "a")]
    with pytest.raises(Exception, match="disk full"):
        warehouse.append(ITEMS, _make_failing_df(spark), "second")
    assert (
        collect_sorted_tuples(warehouse.read(ITEMS))
        == _read_catalog_table(warehouse)
        == [(1, "a")]
    )


def test_append_new_skips_existing_keys_using_null_safe_equality(spark, warehouse):
    warehouse.append(ITEMS, _items(spark, (None, "a"), (1, "a")), "first")
    inserted_df = warehouse.append_new(
        ITEMS, _items(spark, (None, "b"), (1, "b"), (2, "b"), (2, "c")), "second"
    )
    assert collect_sorted_tuples(inserted_df) == [(2, "b"), (2, "c")]


def test_history_is_read_in_place_and_loads_persist_after_reopening(spark, tmp_path):
    history = {"items": str(tmp_path / "old")}
    root = tmp_path / "it's new"
    _items(spark, (1, "a")).write.parquet(history["items"])
    original = Warehouse(spark, str(root), "first_opening", history)
    assert collect_sorted_tuples(original.read(ITEMS)) == [(1, "a")]
    assert not root.exists()
    annotated_df = _items(spark, (2, "b"), (3, "c")).withColumn("note", F.upper("name"))
    original.append_where(ITEMS, annotated_df, "id = 2", ["note"], "7")

    reopened = Warehouse(spark, str(root), "second_opening", history)
    reopened.create(ITEMS)
    assert (
        collect_sorted_tuples(reopened.read(ITEMS))
        == _read_catalog_table(reopened)
        == [(1, "a"), (2, "b")]
    )
    assert collect_sorted_tuples(reopened.read_notes([ITEMS], "7", "note string")) == [
        ("B",),
        ("C",),
    ]


def test_date_filter_prunes_partitions(spark, warehouse, capsys):
    rows = [(None, 1), (JUNE, 2), (JULY, 3)]
    assert (
        collect_sorted_tuples(
            warehouse.append(STAYS, make_df(spark, STAYS, rows), "first")
        )
        == rows
    )
    warehouse.append(STAYS, make_df(spark, STAYS, []), "second")
    for stored_df in (warehouse.read(STAYS), spark.table(warehouse.qualified("stays"))):
        assert [row[:2] for row in collect_sorted_tuples(stored_df)] == rows
        stored_df.filter(F.col("day") == JULY).explain("formatted")
        assert re.search(
            r"PartitionFilters: .*day#\d+ = 2026-07-01", capsys.readouterr().out
        )


@pytest.mark.parametrize(
    "table",
    [STAYS, replace(STAYS, partitioned_by=None)],
    ids=["split-loads", "plain-loads"],
)
def test_compaction_rewrites_only_changed_partitions_and_survives_interruption(
    spark, warehouse, monkeypatch, capsys, table
):
    def append_rows(*rows):
        warehouse.append_each(
            table, make_df(spark, table, rows), F.format_string("night-%d", "id")
        )

    def raise_interrupted(*args):
        raise InterruptedError

    rows = [(None, 2), (JUNE, 1), (JUNE, 1), (JUNE, 2), (JULY, 1), (JULY, 3)]
    append_rows(*rows[:-1])
    assert warehouse.compacted(table).compact("day").counts["files_after"] == 3
    append_rows(*rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "move", raise_interrupted)
        warehouse.compacted(table).compact("day")
    assert collect_sorted_tuples(warehouse.read(table)) == rows

    result = warehouse.compacted(table).compact("day")
    assert result.counts == {"files_before": 4, "files_after": 3}
    assert collect_sorted_tuples(result.report) == [
        (None, False, 1),
        (JUNE, False, 1),
        (JULY, True, 1),
    ]
    assert (
        collect_sorted_tuples(warehouse.read(table))
        == collect_sorted_tuples(spark.table(warehouse.qualified("stays")), "day", "id")
        == rows
    )
    assert collect_sorted_tuples(warehouse.read_without(table, "night-3")) == rows[:-1]
    warehouse.read(table).filter(F.col("day") >= JULY).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2026-07-01", capsys.readouterr().out
    )


def test_compaction_splits_oversized_partition_into_multiple_files(spark, warehouse):
    warehouse.append(
        STAYS,
        make_df(spark, STAYS, [(JUNE, number) for number in range(5000)]),
        "first",
    )
    assert (
        warehouse.compacted(STAYS)
        .compact("day", target_bytes=5000)
        .counts["files_after"]
        > 3
    )
    assert warehouse.read(STAYS).distinct().count() == 5000


def test_rejects_database_name_registered_at_another_location(
    spark, warehouse, tmp_path
):
    warehouse.create(ITEMS)
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path), warehouse.database).create(ITEMS)


def test_unreadable_keys_fail_the_load_despite_ignore_corrupt_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "damaged")
    warehouse.append(ITEMS, _items(spark, (1, "a")), "first")
    # Simulate a corrupt Parquet file in an existing load.
    Path(tmp_path, "items", "load_id=first", "part-broken.parquet").write_text(
        "not Parquet at all"
    )
    with configured(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    ), pytest.raises(Exception, match="broken"):
        warehouse.append_new(ITEMS, _items(spark, (1, "a")), "second")
    assert warehouse.loads(ITEMS) == ["first"]


def test_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.append(ITEMS, _items(spark), "../elsewhere")


def test_publish_replaces_previous_version_without_breaking_existing_readers(
    spark, warehouse
):
    previous_df = warehouse.publish("items", _items(spark, (1, "a")))
    assert _read_catalog_table(warehouse) == [(1, "a")]
    warehouse.publish("items", _items(spark, (2, "b")))
    assert (
        collect_sorted_tuples(warehouse.published("items"))
        == _read_catalog_table(warehouse)
        == [(2, "b")]
    )
    assert collect_sorted_tuples(previous_df) == [(1, "a")]


def test_revisions_survive_failed_writes_and_reads_start_at_latest_full_snapshot(
    spark, warehouse
):
    items = VersionedTable(warehouse, ITEMS, full_every=2)
    items.write(_items(spark, (None, "a"), (1, "a"), (2, "a")), 0)
    items.write(_items(spark, (1, None)), 1)
    with pytest.raises(Exception, match="disk full"):
        items.write(_make_failing_df(spark), items.next_revision())
    assert (
        collect_sorted_tuples(items.read())
        == _read_catalog_table(warehouse)
        == [(None, "a"), (1, None), (2, "a")]
    )

    items.write(_items(spark, (None, "c")), items.next_revision())
    items.write(_items(spark, (3, "d")), items.next_revision())
    assert (
        collect_sorted_tuples(items.read())
        == _read_catalog_table(warehouse)
        == [(None, "c"), (1, None), (2, "a"), (3, "d")]
    )
    assert collect_sorted_tuples(items.read(before=2)) == [
        (None, "a"),
        (1, None),
        (2, "a"),
    ]
    assert [
        warehouse.read_load(items.log, load_id).count()
        for load_id in warehouse.loads(items.log)
    ] == [3, 1, 3, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_file(label):
        return Path(
            urlparse(
                materialize(spark.range(1, numPartitions=1), label).inputFiles()[0]
            ).path
        )

    unscoped_path = write_file("outside")
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(spark, write_file, ["inside"])
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

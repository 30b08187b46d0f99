"""Reports on the drop folders restored from a dataset's export archives."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayhouse.functions.text import parse_flag
from stayhouse.quality.quarantine import quarantine
from stayhouse.schema import BOOKINGS, LOAD_ORDER, SNAPSHOTS, Table
from stayhouse.sources import changes, drop_folder, profiling, records
from stayhouse.sources.dataset import restore_drop_folder, restore_versioned_folder
from stayhouse.storage.warehouse import Warehouse, new_load_id

SNAPSHOT_EXPORTS = replace(
    SNAPSHOTS, columns={**SNAPSHOTS.columns, "breakfast_included": "string"}
)


def _read_with_quarantine(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataFrame:
    folder = restore_drop_folder(spark, data_dir)
    parsed_records = records.read_records(folder, folder.exports(*tables), tables)
    quarantine(
        Warehouse.temporary(spark),
        records.get_malformed_records(parsed_records),
        new_load_id(),
    )
    return parsed_records


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the drop folder with its registered table and load order."""
    return drop_folder.build_load_plan(restore_drop_folder(spark, data_dir).files())


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, approximate row count and modification time of every CSV file."""
    return drop_folder.build_file_inventory(restore_drop_folder(spark, data_dir))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registered file's accepted, blank and malformed records, and quarantine the malformed ones."""
    return records.count_records_by_status(
        _read_with_quarantine(spark, data_dir, *LOAD_ORDER)
    )


def read_booking_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all booking files into one typed DataFrame, regardless of column order or header aliases."""
    return records.get_accepted_rows(
        _read_with_quarantine(spark, data_dir, BOOKINGS), BOOKINGS
    )


def read_snapshot_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price snapshot files into one typed DataFrame, parsing the two string flags as booleans."""
    snapshots = records.get_accepted_rows(
        _read_with_quarantine(spark, data_dir, SNAPSHOT_EXPORTS), SNAPSHOT_EXPORTS
    )
    return snapshots.withColumns(
        {name: parse_flag(name) for name in ("is_sold_out", "breakfast_included")}
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a logical type for every column of every CSV file, registered or not."""
    return profiling.infer_column_types(restore_drop_folder(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the headers of registered files differ from their table schemas."""
    return profiling.detect_header_drift(restore_drop_folder(spark, data_dir))


def export_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records that each export version added, changed or removed, and return the log without values."""
    change_log = changes.build_change_log(restore_versioned_folder(spark, data_dir))
    published_log = Warehouse.temporary(spark).publish("export_change_log", change_log)
    return published_log.drop("old_values", "new_values")

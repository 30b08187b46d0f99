"""Readers for a dataset: a directory with one `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayhouse.schema import EXPORT_FILE_VERSIONS, EXPORT_FILES, Table
from stayhouse.sources.drop_folder import DropFolder, VersionedFolder
from stayhouse.storage.warehouse import Warehouse


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.load(table_path(data_dir, table), "parquet", table.ddl)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse seeded with the given dataset tables, without copying them."""
    return Warehouse.temporary(
        spark, {table.name: table_path(data_dir, table) for table in tables}
    )


def restore_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    """Restore the drop folder archived in the dataset's `export_files` table to scratch space."""
    return DropFolder.from_archive(read_table(spark, data_dir, EXPORT_FILES))


def restore_versioned_folder(spark: SparkSession, data_dir: str) -> VersionedFolder:
    """Restore every file version archived in the dataset's `export_file_versions` table to scratch space."""
    return VersionedFolder.from_archive(
        read_table(spark, data_dir, EXPORT_FILE_VERSIONS)
    )

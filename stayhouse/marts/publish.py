"""Publish the marts as catalog views, which reflect source table changes without republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.marts.views import MART_TABLES, MARTS, Mart
from stayhouse.operators.joins import union_all
from stayhouse.results import JobResult
from stayhouse.storage.warehouse import Warehouse, new_load_id


def publish_views(warehouse: Warehouse, *, dry_run: bool = False) -> JobResult:
    """Create or replace the mart views in the warehouse database.

    The report is built by querying each published view by name. A dry run only returns the view count.
    """
    counts = {"views": len(MARTS)}
    if dry_run:
        return JobResult.finished("publish_views", counts, None)
    warehouse.create(*MART_TABLES)
    for mart in MARTS.values():
        _create_view(warehouse, mart)
    return JobResult.finished("publish_views", counts, describe_views(warehouse))


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return the row count and date range of each published mart."""
    return union_all(
        warehouse.spark.table(warehouse.qualified(mart.name)).agg(
            F.lit(mart.name).alias("view_name"),
            F.lit(publish_order).alias("publish_order"),
            F.count("*").alias("row_count"),
            F.min(mart.date_column).alias("first_date"),
            F.max(mart.date_column).alias("last_date"),
        )
        for publish_order, mart in enumerate(MARTS.values(), 1)
    )


def _create_view(warehouse: Warehouse, mart: Mart) -> None:
    """Create or replace the mart's view, first renaming any physical table of that name to avoid data loss."""
    spark = warehouse.spark
    view_name = warehouse.qualified(mart.name)
    if (
        spark.catalog.tableExists(view_name)
        and spark.catalog.getTable(view_name).tableType != "VIEW"
    ):
        backup_name = f"{mart.name}_retired_{new_load_id().replace('-', '_')}"
        spark.sql(
            f"ALTER TABLE {view_name} RENAME TO {warehouse.qualified(backup_name)}"
        )
    query = mart.query.format_map(
        {name: warehouse.qualified(name) for name in mart.inputs}
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

"""Entry points that run each end-to-end pipeline on a dataset folder in a temporary warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stayhouse.loading.loader import Load
from stayhouse.plans.drill import sync_with_injected_failure, audit_table_counts
from stayhouse.plans.gated import sync_and_publish_if_clean
from stayhouse.plans.retries import run_with_retries
from stayhouse.schema import (
    COSTS,
    DIMENSIONS,
    INVENTORY,
    LOAD_ORDER,
    PAGES,
    REVENUE,
    SNAPSHOTS,
)
from stayhouse.sources.dataset import (
    read_table,
    restore_drop_folder,
    create_temp_warehouse,
)

log = logging.getLogger(__name__)


def gated_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no data quality findings, and report whether the marts were published."""
    load = Load(create_temp_warehouse(spark, data_dir, *LOAD_ORDER))
    return sync_and_publish_if_clean(
        restore_drop_folder(spark, data_dir), load
    ).report.selectExpr(
        "source AS file_path",
        "table_name",
        "status",
        "rows_read",
        "inserted",
        "skipped",
        "marts_published",
    )


def resume_interrupted_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a full sync just after it writes room revenue, resume it, and return per-table counts."""
    load = Load(create_temp_warehouse(spark, data_dir, *LOAD_ORDER))
    sync_with_injected_failure(
        restore_drop_folder(spark, data_dir), load, stop_after=REVENUE
    )
    return audit_table_counts(load)

"""Fault injection on real files to verify that an interrupted sync neither loses nor duplicates rows."""

from __future__ import annotations

from dataclasses import replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import total
from stayhouse.loading.loader import Load
from stayhouse.loading.sync import sync_folder
from stayhouse.operators.joins import union_all
from stayhouse.plans.retries import run_with_retries
from stayhouse.results import JobResult
from stayhouse.schema import LOAD_ORDER, Table
from stayhouse.sources.drop_folder import DropFolder
from stayhouse.storage.warehouse import LOAD_ID


class InjectedFailure(RuntimeError):
    """Raised deliberately to interrupt a sync during a recovery drill."""


def sync_with_injected_failure(
    folder: DropFolder, load: Load, stop_after: Table
) -> JobResult:
    """Sync the folder, failing once when `stop_after` is written but not yet recorded, and retry."""
    failure_injected = Event()

    def fail_once(table: Table) -> None:
        if table is stop_after and not failure_injected.is_set():
            failure_injected.set()
            raise InjectedFailure(f"stopped after writing {table.name}")

    return run_with_retries(
        lambda: sync_folder(folder, replace(load, on_stored=fail_once))
    )


def audit_table_counts(load: Load) -> DataFrame:
    """Return each table's row counts before and after a load and its distinct key count, read from storage."""
    return union_all(
        load.warehouse.read(table, lineage=True)
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(LOAD_ID) != load.load_id).alias("earlier"),
        )
        .agg(
            F.lit(table.name).alias("table_name"),
            total("earlier").alias("rows_before"),
            total("rows").alias("rows_after"),
            F.count("*").alias("distinct_keys"),
        )
        for table in LOAD_ORDER
    )

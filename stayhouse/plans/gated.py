"""A strict quality gate: load only files that pass every check, and publish only if all files pass."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from stayhouse.loading.loader import Load
from stayhouse.loading.sync import sync_folder
from stayhouse.marts.publish import publish_views
from stayhouse.results import JobResult
from stayhouse.sources.drop_folder import DropFolder


def sync_and_publish_if_clean(folder: DropFolder, load: Load) -> JobResult:
    """Sync in strict mode, alerting on each held file, and publish the marts unless a file was held or failed."""
    result = sync_folder(folder, replace(load, strict=True))
    if result.report is None:
        return result
    held_count = result.report.filter(F.col("status").rlike("^(held|error)")).count()
    if not held_count:
        publish_views(load.warehouse)
    report_df = result.report.withColumn("marts_published", F.lit(not held_count))
    return replace(
        result,
        job="gated_sync",
        counts={**result.counts, "held_files": held_count},
        report=report_df,
    )

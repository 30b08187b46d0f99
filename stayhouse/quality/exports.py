"""Pre-load validation of export files against the business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import sum_columns, total
from stayhouse.operators.joins import union_all
from stayhouse.quality.rules import ROOM_CAP, apply_rules, count_findings, is_rejected
from stayhouse.results import JobResult
from stayhouse.schema import LOAD_ORDER
from stayhouse.sources.drop_folder import DropFolder, SourceError
from stayhouse.sources.records import read_records, to_typed_rows
from stayhouse.storage.scratch import materialize

REMEDIATION_MESSAGE = "Fix source CSV before upload"


def check_exports(
    folder: DropFolder, file_name: str | None = None, room_cap: int = ROOM_CAP
) -> JobResult:
    """Validate all registered files, or those whose name or relative path is `file_name`. Nothing is loaded.

    The report has one row per file, with one entry in `messages` per finding.
    """
    try:
        files = folder.find(file_name)
    except SourceError as error:
        return JobResult.failure("check_exports", str(error))
    report_df = _summarise_file_findings(read_records(folder, files), room_cap)
    counts = sum_columns(
        report_df, "rows_checked", "rows_repaired", "rows_rejected", "error_count"
    )
    return JobResult.finished(
        "check_exports", counts, report_df, counts["error_count"], REMEDIATION_MESSAGE
    )


def _summarise_file_findings(records_df: DataFrame, room_cap: int) -> DataFrame:
    file_keys = ["file_path", "table_name"]
    outcome_cols = [*file_keys, "verdict", "repaired_columns", "violations", "findings"]
    validated_df = union_all(
        apply_rules(
            to_typed_rows(records_df, table, *file_keys, "verdict"), room_cap
        ).select(*outcome_cols)
        for table in LOAD_ORDER
    )
    outcome_counts_df = materialize(
        validated_df.groupBy(*outcome_cols).count(), "findings"
    )
    row_count = F.col("count")
    file_stats_df = outcome_counts_df.groupBy(*file_keys).agg(
        total(F.when(F.col("verdict") == "accepted", row_count)).alias("rows_checked"),
        total(F.when(F.col("repaired_columns") != "", row_count)).alias(
            "rows_repaired"
        ),
        total(F.when(is_rejected(), row_count)).alias("rows_rejected"),
    )
    unreadable_df = outcome_counts_df.filter("verdict = 'error'").withColumn(
        "message", F.lit("the file could not be read")
    )
    messages_df = (
        union_all(
            [
                count_findings(outcome_counts_df, "file_path", weight=row_count),
                unreadable_df,
            ]
        )
        .groupBy("file_path")
        .agg(F.array_sort(F.collect_list("message")).alias("found"))
    )
    has_findings = F.col("found").isNotNull()
    return file_stats_df.join(messages_df, "file_path", "left").select(
        *file_keys,
        "rows_checked",
        F.when(has_findings, F.size("found"))
        .otherwise(0)
        .cast("bigint")
        .alias("error_count"),
        "rows_repaired",
        "rows_rejected",
        F.when(has_findings, "warning").otherwise("ok").alias("status"),
        F.when(has_findings, REMEDIATION_MESSAGE).alias("recommendation"),
        F.coalesce("found", F.array()).alias("messages"),
    )

"""Sync the drop folder into the warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import sum_columns
from stayhouse.loading.extra_columns import add_extra_columns, extend_table_schema
from stayhouse.loading.ledger import close_run, table_totals
from stayhouse.loading.loader import Load
from stayhouse.operators.joins import join_lookup, find_matching_keys, union_all
from stayhouse.quality.foreign_keys import resolve_parent_keys, flag_orphans
from stayhouse.quality.quarantine import to_quarantine_records, quarantine
from stayhouse.quality.rules import apply_rules
from stayhouse.results import JobResult
from stayhouse.schema import LOAD_ORDER, TABLES, Table
from stayhouse.session import run_concurrently
from stayhouse.sources.drop_folder import DropFolder, SourceError
from stayhouse.sources.records import read_records, to_typed_rows
from stayhouse.storage.scratch import materialize, materialize_partitioned
from stayhouse.storage.warehouse import LOAD_BATCH

# File manifest of each load. Join on `load_id` and `load_batch` to find a stored row's source file.
SYNCED_FILES = Table(
    "synced_files",
    {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "table_name": "string",
        "saved_as": "string",
        "version_id": "bigint",
        "superseded": "boolean",
    },
    key=("file_path",),
)

ARRIVAL_ORDER = ("modified_at", "version_id", "file_path")

# Maps each dry-run metric to the SQL condition selecting the accepted records it counts.
_DRY_RUN_COUNT_CONDITIONS = {
    "rows_read": "true",
    "rule_rejected": "violations <> ''",
    "orphan_rows": "violations = '' AND missing <> ''",
    "would_insert": "violations = '' AND is_stored IS NULL",
    "would_skip": "violations = '' AND is_stored",
}


def sync_folder(
    folder: DropFolder,
    load: Load,
    *,
    file_name: str | None = None,
    dry_run: bool = False,
    keep_extra_columns: bool = False,
) -> JobResult:
    """Load the registered files, or only those named `file_name`, into the load's warehouse.

    The report is the ledger, with one row per file. A dry run writes nothing and reports expected
    counts per table instead. A missing folder or file, or an unregistered name, returns an error
    result, while an unreadable file only gets the status 'error'. Columns not in a table's schema
    are ignored, unless `keep_extra_columns` is set, which adds them to the schema.
    """
    started_at = datetime.now(UTC)
    try:
        files_df = folder.find(file_name)
    except SourceError as error:
        return JobResult.failure("sync", str(error))
    if dry_run:
        return _dry_run_sync(folder, files_df, load)
    if file_name is None:
        run_concurrently(folder.spark, load.warehouse.create, LOAD_ORDER)
    ledger_df = load_files(
        folder, files_df, load, keep_extra_columns=keep_extra_columns
    )
    return close_run(load.warehouse, "sync", load.load_id, started_at, ledger_df)


def load_files(
    folder: DropFolder,
    files_df: DataFrame,
    load: Load,
    *,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Load registered files in `ARRIVAL_ORDER`, one batch per file, and return the ledger.

    The file manifest is written first, so a retry processes the same files even if more have
    arrived, and it reads only the files of tables that are not written yet. Files marked as
    `superseded` get a ledger entry but are not read.
    """
    defaults = {
        "saved_as": F.col("file_path"),
        "version_id": F.lit(None),
        "superseded": F.lit(False),
    }
    files_df = files_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in files_df.columns
        }
    )
    ordered_files_df = files_df.orderBy(*ARRIVAL_ORDER).withColumn(
        LOAD_BATCH, F.monotonically_increasing_id()
    )
    load.warehouse.append(SYNCED_FILES, ordered_files_df, load.load_id)
    manifest_df = load.warehouse.read_load(SYNCED_FILES, load.load_id)
    tables = _get_tables_for_files(manifest_df)
    pending_table_names = [
        table.name
        for table in tables
        if not load.warehouse.has_load(table, load.load_id)
    ]
    pending_files_df = manifest_df.filter(
        F.col("table_name").isin(pending_table_names) & ~F.col("superseded")
    )
    superseded_df = manifest_df.filter("superseded").withColumn(
        "verdict", F.lit("superseded")
    )

    def materialize_by_table(parsed_df: DataFrame, label: str) -> DataFrame:
        """Materialize the records partitioned by table, since each table is validated and written separately."""
        return materialize_partitioned(
            union_all([parsed_df, superseded_df]), label, "table_name", len(LOAD_ORDER)
        )

    records_df = read_records(
        folder,
        pending_files_df,
        with_extras=keep_extra_columns,
        store=materialize_by_table,
    )
    extra_columns_by_table = (
        add_extra_columns(load.warehouse, records_df, load.load_id)
        if keep_extra_columns
        else {}
    )
    metadata_exprs = (
        "date(modified_at) AS export_date",
        "file_path AS source",
        LOAD_BATCH,
        "place",
        "nullif(verdict, 'accepted') AS outcome",
        "reason",
        "record",
    )
    incoming = {}
    for table in tables:
        extra_columns = extra_columns_by_table.get(table.name, [])
        extra_exprs = (column.value_sql for column in extra_columns)
        incoming[extend_table_schema(table, extra_columns)] = to_typed_rows(
            records_df, table, *metadata_exprs, *extra_exprs
        )
    return load.run(incoming)


def get_added_rows(load: Load, table: Table) -> DataFrame:
    """Return the rows that a sync inserted into a table, each with its source `file_path`."""
    inserted_df = load.warehouse.read_load(table, load.load_id)
    files_df = load.warehouse.read_load(SYNCED_FILES, load.load_id).select(
        LOAD_BATCH, "file_path"
    )
    return join_lookup(inserted_df, files_df, [LOAD_BATCH]).select(
        *table.content, "file_path"
    )


def recover_orphans(
    folder: DropFolder, load: Load, table: Table, df: DataFrame
) -> DataFrame:
    """Sync the files of a table's parents and revalidate the orphan rows in `df`.

    Rows that now pass are written to `<table>_recovered` and the rest are quarantined. Returns all
    original orphans with the columns `missing_before`, `missing_after` and `recovered`.
    """
    warehouse = load.warehouse
    parent_keys = resolve_parent_keys(
        [table], partial(warehouse.read_without, load_id=load.load_id)
    )
    orphans_df = flag_orphans(table, df, parent_keys)
    orphans_df = materialize(
        orphans_df.filter("missing <> ''").withColumnRenamed(
            "missing", "missing_before"
        ),
        "orphans",
    )
    load_files(
        folder,
        folder.exports(*{TABLES[foreign_key.parent] for foreign_key in parent_keys}),
        load,
    )

    still_missing_sql = "array_join(array_intersect(split(missing_before, ','), split(missing, ',')), ',')"
    revalidated_df = materialize(
        flag_orphans(table, orphans_df, resolve_parent_keys([table], warehouse.read))
        .selectExpr(*orphans_df.columns, f"{still_missing_sql} AS missing_after")
        .withColumn("recovered", F.col("missing_after") == ""),
        "orphans",
    )
    reason = F.expr("'no parent for ' || missing_after")
    unrecovered_df = to_quarantine_records(
        revalidated_df.filter("NOT recovered"), table, reason
    )
    warehouse.append(
        replace(table, name=f"{table.name}_recovered"),
        revalidated_df.filter("recovered"),
        load.load_id,
    )
    quarantine(warehouse, unrecovered_df, f"{load.load_id}.orphans")
    return revalidated_df


def _get_tables_for_files(files_df: DataFrame) -> list[Table]:
    table_names = files_df.agg(F.collect_set("table_name")).first()[0]
    return [table for table in LOAD_ORDER if table.name in table_names]


def _dry_run_sync(folder: DropFolder, files_df: DataFrame, load: Load) -> JobResult:
    """Compare every record with the current warehouse state. Orphans are counted but not excluded."""
    records_df = read_records(folder, files_df)
    accepted_df = records_df.filter("verdict = 'accepted'")
    incoming = {
        table: to_typed_rows(accepted_df, table, "table_name")
        for table in _get_tables_for_files(files_df)
    }
    parent_keys = resolve_parent_keys(incoming, load.warehouse.read)

    def count_expected_outcomes(table: Table) -> DataFrame:
        validated_df = apply_rules(incoming[table], load.room_cap)
        stored_keys_df = find_matching_keys(
            load.warehouse.read(table), validated_df, table.key
        ).withColumn("is_stored", F.lit(True))
        flagged_df = join_lookup(
            flag_orphans(table, validated_df, parent_keys), stored_keys_df, table.key
        )
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _DRY_RUN_COUNT_CONDITIONS.items()
        )
        return materialize(
            flagged_df.groupBy("table_name").agg(*count_exprs), "forecast"
        )

    file_counts_df = files_df.selectExpr(
        "table_name",
        "1L AS files",
        *(f"0L AS {name}" for name in _DRY_RUN_COUNT_CONDITIONS),
    )
    counts_df = union_all(
        [
            file_counts_df,
            *run_concurrently(folder.spark, count_expected_outcomes, incoming),
        ]
    )
    counts = sum_columns(counts_df, "files", *_DRY_RUN_COUNT_CONDITIONS)
    report_df = table_totals(counts_df, list(counts))
    counts["unreadable_files"] = (
        records_df.filter("verdict = 'error'").select("file_path").distinct().count()
    )
    finding_count = (
        counts["rule_rejected"] + counts["orphan_rows"] + counts["unreadable_files"]
    )
    return JobResult.finished("sync_dry_run", counts, report_df, finding_count)

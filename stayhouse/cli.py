"""Command-line interface for schedulers. Each job prints one line of JSON per result."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from stayhouse.catalog import all_queries
from stayhouse.collection.snapshots import collect
from stayhouse.loading.history import backfill, load_all_tables
from stayhouse.loading.loader import Load
from stayhouse.loading.sync import sync_folder
from stayhouse.marts.publish import publish_views
from stayhouse.plans.gated import sync_and_publish_if_clean
from stayhouse.plans.nightly import refresh_market
from stayhouse.plans.retries import MAX_RETRIES, run_with_retries
from stayhouse.quality.exports import check_exports
from stayhouse.quality.rules import ROOM_CAP
from stayhouse.results import JobResult
from stayhouse.schema import LOAD_ORDER, NIGHTLY_FACTS, PAGES, SNAPSHOTS, TABLES
from stayhouse.session import build_session
from stayhouse.sources.dataset import read_table, table_path
from stayhouse.sources.drop_folder import DEBOUNCE_SECONDS, DropFolder, VersionedFolder
from stayhouse.storage import paths
from stayhouse.storage.compaction import TARGET_FILE_BYTES
from stayhouse.storage.warehouse import Warehouse, new_load_id
from stayhouse.streaming.ingest import FolderWatcher

Command = Callable[[SparkSession, Namespace], list[JobResult]]


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _create_load(spark: SparkSession, options: Namespace) -> Load:
    return Load(_create_warehouse(spark, options), options.load_id, options.room_cap)


def _sync(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Load CSV exports from a drop folder."""
    folder = DropFolder(spark, options.folder)
    load = _create_load(spark, options)
    keep_extra = options.keep_extra_columns
    return [
        sync_folder(
            folder,
            load,
            file_name=options.file,
            dry_run=options.dry_run,
            keep_extra_columns=keep_extra,
        )
    ]


def _strict_sync(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Load only exports that pass validation, and publish the marts if all of them pass."""
    return [
        sync_and_publish_if_clean(
            DropFolder(spark, options.folder), _create_load(spark, options)
        )
    ]


def _check(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Check exports against the business rules without loading them."""
    return [
        check_exports(DropFolder(spark, options.folder), options.file, options.room_cap)
    ]


def _watch(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Watch a drop folder and load new or modified exports."""
    folder = (VersionedFolder if options.versioned else DropFolder)(
        spark, options.folder
    )
    watcher = FolderWatcher(
        folder,
        _create_warehouse(spark, options),
        options.quiet_seconds,
        options.room_cap,
    )
    if options.every:
        watcher.keep_watching(options.every)
    else:
        watcher.catch_up()
    return [JobResult("watch", "ok")]


def _initial_load(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Populate a warehouse from a dataset's raw tables."""
    return [
        load_all_tables(
            _create_load(spark, options), partial(read_table, spark, options.dataset)
        )
    ]


def _backfill(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Replay a table's nightly exports."""
    table = TABLES[options.table]
    exports = read_table(spark, options.dataset, table)
    return [
        backfill(
            _create_load(spark, options), table, exports, options.first, options.last
        )
    ]


def _collect(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Parse a dataset's stored search pages into price snapshots."""
    pages = read_table(spark, options.dataset, PAGES)
    return [
        collect(
            pages,
            _create_warehouse(spark, options),
            dry_run=options.dry_run,
            load_id=options.load_id,
        )
    ]


def _compact(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Compact price snapshot loads into a few files per check-in date."""
    return [
        _create_warehouse(spark, options)
        .compacted(SNAPSHOTS)
        .compact("checkin_date", options.file_bytes)
    ]


def _publish(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Create or replace the four mart views."""
    return [publish_views(_create_warehouse(spark, options), dry_run=options.dry_run)]


def _nightly(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Load a dataset's available tables, collect price snapshots and publish the marts."""
    read = partial(read_table, spark, options.dataset)
    exports = {
        table: read(table)
        for table in LOAD_ORDER
        if paths.exists(spark, table_path(options.dataset, table))
    }
    return refresh_market(
        _create_load(spark, options), exports, read(PAGES), dry_run=options.dry_run
    )


def _query(spark: SparkSession, options: Namespace) -> list[JobResult]:
    """Run a built-in query on a dataset and show or save the result."""
    result_df = all_queries()[options.query](spark, options.dataset)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return [JobResult(options.query, "ok")]


_STORAGE_ARGS = ("warehouse", "--database", "--retries", "--retry-seconds")
_LOAD_ARGS = (*_STORAGE_ARGS, "--load-id", "--room-cap")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "sync": (
        _sync,
        ("folder", *_LOAD_ARGS, "--file", "--dry-run", "--keep-extra-columns"),
    ),
    "gated-sync": (_strict_sync, ("folder", *_LOAD_ARGS)),
    "check": (_check, ("folder", "--file", "--room-cap")),
    "watch": (
        _watch,
        (
            "folder",
            *_STORAGE_ARGS,
            "--room-cap",
            "--every",
            "--quiet-seconds",
            "--versioned",
        ),
    ),
    "initial-load": (_initial_load, ("dataset", *_LOAD_ARGS)),
    "backfill": (_backfill, ("table", "dataset", *_LOAD_ARGS, "--first", "--last")),
    "collect": (_collect, ("dataset", *_STORAGE_ARGS, "--load-id", "--dry-run")),
    "compact": (_compact, (*_STORAGE_ARGS, "--file-bytes")),
    "publish": (_publish, (*_STORAGE_ARGS, "--dry-run")),
    "nightly": (_nightly, ("dataset", *_LOAD_ARGS, "--dry-run")),
    "query": (_query, ("query", "dataset", "--output")),
}


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "folder": {"help": "the drop folder"},
        "dataset": {"help": "a folder with one <table>.parquet per table"},
        "warehouse": {"help": "the warehouse's root folder"},
        "table": {"choices": [table.name for table in NIGHTLY_FACTS]},
        "query": {
            "choices": sorted(all_queries()),
            "metavar": "query",
            "help": "one of %(choices)s",
        },
        "--database": {
            "default": "stayhouse",
            "help": "the warehouse's name in the catalog",
        },
        "--load-id": {
            "default": new_load_id(),
            "help": "give the id of a stopped run to resume it",
        },
        "--room-cap": {
            "type": int,
            "default": ROOM_CAP,
            "help": "the most sellable rooms that a row may have",
        },
        "--retries": {
            "type": int,
            "default": MAX_RETRIES,
            "help": "how often to try again after a failure",
        },
        "--retry-seconds": {
            "type": float,
            "default": 60,
            "help": "the pause before each retry",
        },
        "--file": {"help": "only the files with this name or relative path"},
        "--dry-run": {
            "action": "store_true",
            "help": "report what would happen and store nothing",
        },
        "--keep-extra-columns": {
            "action": "store_true",
            "help": "add the columns that files bring to their tables",
        },
        "--file-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "the size that merged files should have",
        },
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep watching at this interval",
        },
        "--versioned": {
            "action": "store_true",
            "help": "the folder keeps every save as <version id>/<path>",
        },
        "--quiet-seconds": {
            "type": float,
            "default": DEBOUNCE_SECONDS,
            "help": "how long a file must lie unchanged",
        },
        "--first": {"type": date.fromisoformat, "help": "the first export date"},
        "--last": {"type": date.fromisoformat, "help": "the last export date"},
        "--output": {"help": "a new folder for the result as Parquet"},
    }
    parser = ArgumentParser(prog="stayhouse", description=__doc__)
    parser.set_defaults(retries=0, retry_seconds=0, load_id=None)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any result is an error, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stayhouse").setLevel(logging.INFO)
    if options.load_id:
        print(f"load id: {options.load_id}", file=sys.stderr)
    spark = SparkSession.getActiveSession() or build_session()
    results = run_with_retries(
        lambda: options.command(spark, options), options.retries, options.retry_seconds
    )
    for result in results:
        print(json.dumps(result.as_dict()))
    return int(any(result.status == "error" for result in results))

"""A database of append-only Parquet tables.

Each table is partitioned by `load_id`, then by its date column if it declares one. A load is written
to a staging folder and committed with an atomic rename, so readers never see a partial load. Writes
are idempotent per load ID, which makes every job safe to retry. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import UTC, datetime
from functools import partial
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, find_matching_keys, union_all
from stayhouse.schema import Table
from stayhouse.session import configured, create_empty_df
from stayhouse.storage import paths
from stayhouse.storage.compaction import CompactedCopy
from stayhouse.storage.scratch import new_scratch_path

# Lineage columns: the load that wrote a row and the batch within that load.
LOAD_ID = "load_id"
LOAD_BATCH = "load_batch"
# Batch number for snapshots that were scraped from pages rather than imported.
COLLECTED = -1

_NAME_PATTERN = r"\w+"
_LOAD_NAME_PATTERN = r"[\w.-]+"
_EXCLUSIONS_PATH = "_notes/left_out"
# Spark writes this file even if its task has no rows.
_FIRST_FILE_GLOB = "part-00000-*c000.*"
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HISTORY_LINEAGE = (f"0L AS {LOAD_BATCH}", f"'' AS {LOAD_ID}")
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def new_load_id() -> str:
    """Generate a unique load ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"{name!r} does not match {pattern}")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stored_columns_sql(table: Table, rows: DataFrame) -> dict[str, str]:
    """Return the SQL expression for each stored column. `load_batch` defaults to 0 if the column is missing."""
    cast_exprs = {
        name: f"CAST(`{name}` AS {data_type})"
        for name, data_type in table.columns.items()
    }
    return cast_exprs | {
        LOAD_BATCH: f"bigint({LOAD_BATCH if LOAD_BATCH in rows.columns else 0})"
    }


def _write_table(
    table: Table, rows: DataFrame, folder: str, *outer_partition_columns: str
) -> None:
    if table.partitioned_by:
        _write_rebalanced(
            rows, folder, [*outer_partition_columns, table.partitioned_by]
        )
    else:
        rows.write.parquet(folder, "append", list(outer_partition_columns))


def _write_rebalanced(
    rows: DataFrame, folder: str, partition_columns: list[str]
) -> None:
    """Write with a rebalance hint, which avoids small files while still splitting skewed partitions across tasks."""
    with configured(rows.sparkSession, _PARALLEL_WRITE_SETTINGS):
        rows.hint("rebalance", *partition_columns).write.parquet(
            folder, "append", partition_columns
        )


def _ddl_with_lineage(table: Table) -> str:
    return f"{table.ddl}, {LOAD_BATCH} bigint, {LOAD_ID} string"


def _date_partition_columns(table: Table) -> list[str]:
    return [table.partitioned_by] if table.partitioned_by else []


class Warehouse:
    """The tables under `root`, registered in the catalog as `database`.

    `history` maps table names to the paths of their existing Parquet data, which is read in place and
    never copied or modified. Opening or reading a warehouse does not create any files or tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        history: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        self.database = _validate_name(database, _NAME_PATTERN)
        self.history = {
            name: paths.qualify_path(spark, path)
            for name, path in (history or {}).items()
        }
        self._staging = f"{self.root}/_staging"
        self._registered: set[str] = set()
        self._registering: dict[str, Lock] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, history: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Return a temporary warehouse in the shared scratch folder, for trial runs."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"stayhouse_{uuid4().hex}",
            history,
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def create_database(self) -> None:
        """Create the database if it doesn't exist. Raise if it exists with a different location."""
        self._once(self.root, self._register_database)

    def create(self, *tables: Table) -> None:
        """Create the database and any of the given tables that are missing from the catalog."""
        self.create_database()
        for table in tables:
            self._once(self._folder(table), partial(self._register_table, table))

    def loads(self, table: Table) -> list[str]:
        """Return the sorted IDs of the table's committed loads."""
        return [
            name.partition("=")[2]
            for name in paths.partitions(self.spark, self._folder(table))
        ]

    def has_load(self, table: Table, load_id: str) -> bool:
        return paths.exists(self.spark, self._load_folder(table, load_id))

    def is_new(self, table: Table) -> bool:
        """Return whether the table has neither history nor loads, without scanning any data."""
        return table.name not in self.history and not paths.has_children(
            self.spark, self._folder(table)
        )

    def read(self, table: Table, *, lineage: bool = False) -> DataFrame:
        """Read the currently stored rows, including `load_batch` and `load_id` if `lineage` is set."""
        schema, dfs = _ddl_with_lineage(table), []
        if table.name in self.history:
            dfs.append(
                self._scan(self.history[table.name], table.ddl).selectExpr(
                    "*", *_HISTORY_LINEAGE
                )
            )
        if paths.has_children(self.spark, self._folder(table)):
            dfs.append(self._scan_loads(table, schema))
        df = union_all(dfs) if dfs else create_empty_df(self.spark, schema)
        return df.select(*table.columns, *([LOAD_BATCH, LOAD_ID] if lineage else []))

    def stream_loads(self, table: Table) -> DataFrame:
        """Stream the load IDs of a table with no date partition, one per trigger, oldest first.

        Only each load's first file is matched, so a multi-file load is never split across triggers.
        """
        self.create(table)
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, recursiveFileLookup=True
        )
        files_df = reader.load(
            self._folder(table),
            "binaryFile",
            _BINARY_FILE_DDL,
            pathGlobFilter=_FIRST_FILE_GLOB,
        )
        return files_df.select(
            F.regexp_extract(
                "path", f"/{LOAD_ID}=({_LOAD_NAME_PATTERN})/[^/]+$", 1
            ).alias(LOAD_ID)
        )

    def compacted(self, table: Table) -> CompactedCopy:
        """Return the compacted, date-partitioned copy of the table's loads, which `read` uses when available."""
        folder = f"{self.root}/_compacted/{table.name}"
        return CompactedCopy(
            self.spark, self._folder(table), folder, _ddl_with_lineage(table)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows added by one load, including `load_batch`."""
        schema = f"{table.ddl}, {LOAD_BATCH} bigint"
        if not self.has_load(table, load_id):
            return create_empty_df(self.spark, schema)
        return self._scan(self._load_folder(table, load_id), schema).select(
            *table.columns, LOAD_BATCH
        )

    def read_loads(self, table: Table, load_ids: Iterable[str]) -> DataFrame:
        """Read the given committed loads with lineage columns, without listing the table's other loads."""
        folders = [self._load_folder(table, load_id) for load_id in load_ids]
        if not folders:
            return create_empty_df(self.spark, _ddl_with_lineage(table))
        return self._scan(
            folders, _ddl_with_lineage(table), basePath=self._folder(table)
        )

    def read_without(self, table: Table, load_id: str) -> DataFrame:
        """Read the table excluding one load, so that a retry doesn't see rows from an earlier attempt."""
        return (
            self.read(table, lineage=True)
            .filter(F.col(LOAD_ID) != load_id)
            .drop(LOAD_BATCH, LOAD_ID)
        )

    def append(self, table: Table, rows: DataFrame, load_id: str) -> DataFrame:
        """Append rows as one load, unless that load already exists, and return the load's stored rows."""
        select_exprs = (
            f"{expr} AS `{name}`"
            for name, expr in _stored_columns_sql(table, rows).items()
        )
        self._add_load(
            table, load_id, partial(_write_table, table, rows.selectExpr(*select_exprs))
        )
        return self._scan(self._load_folder(table, load_id), table.ddl).select(
            *table.columns
        )

    def append_each(self, table: Table, rows: DataFrame, load_id: Column) -> None:
        """Append multiple loads in one pass, split by the `load_id` expression. Each load is committed separately."""
        select_exprs = (
            F.expr(f"{expr} AS `{name}`")
            for name, expr in _stored_columns_sql(table, rows).items()
        )
        new_loads_df = rows.select(*select_exprs, load_id.alias(LOAD_ID)).filter(
            ~F.col(LOAD_ID).isin(self.loads(table))
        )
        self.create(table)
        with paths.temporary_folder(self.spark, self._staging) as staging_path:
            _write_rebalanced(
                new_loads_df, staging_path, [LOAD_ID, *_date_partition_columns(table)]
            )
            for name in paths.partitions(self.spark, staging_path):
                paths.move(
                    self.spark,
                    f"{staging_path}/{name}",
                    self._load_folder(table, name.partition("=")[2]),
                )
        self.spark.catalog.recoverPartitions(self._physical(table))

    def append_where(
        self,
        table: Table,
        rows: DataFrame,
        condition: str,
        audit_columns: Collection[str],
        load_id: str,
    ) -> None:
        """Append the rows that match a SQL condition, and store `audit_columns` for all rows.

        Both are written in one pass. Audit columns of excluded rows go to a hidden folder inside the
        load, so the same rename commits them.
        """
        column_exprs = _stored_columns_sql(table, rows)
        select_exprs = (
            f"IF(kept OR {name in audit_columns}, {expr}, NULL) AS `{name}`"
            for name, expr in column_exprs.items()
        )
        extra_columns = (name for name in audit_columns if name not in column_exprs)
        flagged_df = rows.selectExpr("*", f"({condition}) IS TRUE AS kept").selectExpr(
            *select_exprs, *extra_columns, "kept"
        )

        def write_load(folder: str) -> None:
            with paths.temporary_folder(self.spark, self._staging) as staging_path:
                _write_table(table, flagged_df, staging_path, "kept")
                for partition, target_path in (
                    ("kept=true", folder),
                    ("kept=false", f"{folder}/{_EXCLUSIONS_PATH}"),
                ):
                    paths.make_folder(self.spark, f"{staging_path}/{partition}")
                    paths.move(self.spark, f"{staging_path}/{partition}", target_path)

        self._add_load(table, load_id, write_load)

    def read_notes(self, tables: Iterable[Table], load_id: str, ddl: str) -> DataFrame:
        """Read the audit columns that `append_where` stored for a load, for both appended and excluded rows."""
        load_folders = [self._load_folder(table, load_id) for table in tables]
        return self._scan(
            [
                *load_folders,
                *(f"{folder}/{_EXCLUSIONS_PATH}" for folder in load_folders),
            ],
            ddl,
            recursiveFileLookup=True,
        )

    def append_new(self, table: Table, rows: DataFrame, load_id: str) -> DataFrame:
        """Append rows whose key isn't stored yet, using null-safe equality. `rows` itself is not deduplicated."""
        existing_keys_df = find_matching_keys(
            self.read_without(table, load_id), rows, table.key
        )
        return self.append(
            table, join_lookup(rows, existing_keys_df, table.key, "left_anti"), load_id
        )

    def announce(self, table: Table, load_id: str) -> None:
        """Register a stored load's partitions in the catalog so that SQL queries can see it."""
        self.create(table)
        partition_specs = [f"{LOAD_ID} = {_quote_sql_string(load_id)}"]
        if table.partitioned_by:
            dates = (
                name.partition("=")[2]
                for name in paths.partitions(
                    self.spark, self._load_folder(table, load_id)
                )
            )
            literals = (
                (
                    "NULL"
                    if date == paths.NULL_PARTITION
                    else _quote_sql_string(unquote(date))
                )
                for date in dates
            )
            partition_specs = [
                f"{partition_specs[0]}, {table.partitioned_by} = {literal}"
                for literal in literals
            ]
        if partition_specs:
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            self.spark.sql(
                f"ALTER TABLE {self._physical(table)} ADD IF NOT EXISTS {partition_clauses}"
            )

    def widen(self, table: Table) -> None:
        """Evolve the catalog schema by adding new columns. Existing rows aren't rewritten and read them as null."""
        self.create(table)
        history_tables = (
            [self.qualified(f"{table.name}_history")]
            if table.name in self.history
            else []
        )
        for physical_table in (self._physical(table), *history_tables):
            existing_columns = self.spark.table(physical_table).columns
            if new_columns := {
                name: data_type
                for name, data_type in table.columns.items()
                if name not in existing_columns
            }:
                self.spark.sql(
                    f"ALTER TABLE {physical_table} ADD COLUMNS ({Table(table.name, new_columns).ddl})"
                )
        self._create_view(table, "OR REPLACE VIEW")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version (edition) of a derived table and point the catalog at it.

        Earlier editions are retained so that running queries can finish.
        """
        edition_path = (
            f"{self.root}/{_validate_name(name, _NAME_PATTERN)}/edition-{new_load_id()}"
        )
        self._write_aside(edition_path, rows.write.parquet)
        self.create_database()
        self._create_external(
            self.qualified(name), Table(name, dict(rows.dtypes)).ddl, edition_path
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(edition_path)}"
        )
        return self.spark.read.schema(rows.schema).parquet(edition_path)

    def published(self, name: str) -> DataFrame:
        """Read the latest edition of a derived table."""
        editions = paths.list_children(self.spark, f"{self.root}/{name}")
        if not editions:
            raise FileNotFoundError(f"{name} has not been published in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/{editions[-1]}")

    def _add_load(
        self, table: Table, load_id: str, write_fn: Callable[[str], None]
    ) -> None:
        self.create(table)
        if not self.has_load(table, load_id):
            self._write_aside(self._load_folder(table, load_id), write_fn)
        self.announce(table, load_id)

    def _write_aside(self, target_path: str, write_fn: Callable[[str], None]) -> None:
        staging_path = f"{self._staging}/{uuid4().hex}"
        write_fn(staging_path)
        paths.move(self.spark, staging_path, target_path)

    def _scan(
        self, path: str | list[str], ddl: str, **options: bool | str
    ) -> DataFrame:
        return self.spark.read.load(
            path, "parquet", ddl, **paths.STRICT_READ_OPTIONS, **options
        )

    def _scan_loads(self, table: Table, schema: str) -> DataFrame:
        compacted = self.compacted(table)
        return (
            compacted.read()
            if compacted.editions
            else self._scan(self._folder(table), schema)
        )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _load_folder(self, table: Table, load_id: str) -> str:
        return f"{self._folder(table)}/{LOAD_ID}={_validate_name(load_id, _LOAD_NAME_PATTERN)}"

    def _physical(self, table: Table) -> str:
        needs_view = table.name in self.history or table.partitioned_by
        return self.qualified(f"{table.name}_loads" if needs_view else table.name)

    def _create_external(
        self, name: str, ddl: str, location: str, partition_clause: str = ""
    ) -> None:
        storage_clause = (
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) {storage_clause}")

    def _once(self, folder: str, register_fn: Callable[[], None]) -> None:
        with self._registering.setdefault(folder, Lock()):
            if folder not in self._registered:
                register_fn()
                self._registered.add(folder)

    def _register_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.root)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if paths.qualify_path(self.spark, location) != self.root:
            raise ValueError(
                f"The database {self.database} lies in {location}, not in {self.root}"
            )

    def _register_table(self, table: Table) -> None:
        paths.make_folder(self.spark, self._folder(table))
        physical_table = self._physical(table)
        schema = _ddl_with_lineage(table)
        partition_clause = (
            f"PARTITIONED BY ({', '.join([LOAD_ID, *_date_partition_columns(table)])})"
        )
        self._create_external(
            physical_table, schema, self._folder(table), partition_clause
        )
        if paths.has_children(self.spark, self._folder(table)):
            self.spark.catalog.recoverPartitions(physical_table)
        if table.name in self.history:
            self._create_external(
                self.qualified(f"{table.name}_history"),
                table.ddl,
                self.history[table.name],
            )
        self._create_view(table, "VIEW IF NOT EXISTS")

    def _create_view(self, table: Table, create_clause: str) -> None:
        """Create a view, if needed, that unions the table's loads and history and restores the declared column order."""
        view_name = self.qualified(table.name)
        columns = ", ".join(table.columns)
        queries = [
            f"SELECT {columns}, {LOAD_BATCH}, {LOAD_ID} FROM {self._physical(table)}"
        ]
        if table.name in self.history:
            history_table = self.qualified(f"{table.name}_history")
            queries.append(
                f"SELECT {columns}, {', '.join(_HISTORY_LINEAGE)} FROM {history_table}"
            )
        if view_name != self._physical(table):
            self.spark.sql(
                f"CREATE {create_clause} {view_name} AS {' UNION ALL '.join(queries)}"
            )


class DryRunWarehouse(Warehouse):
    """A dry-run overlay that reads from a real warehouse but writes only to scratch space."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse.spark,
            new_scratch_path(warehouse.spark, "rehearsal"),
            warehouse.database,
        )
        self._real = warehouse

    def is_new(self, table: Table) -> bool:
        return self._real.is_new(table) and super().is_new(table)

    def read(self, table: Table, *, lineage: bool = False) -> DataFrame:
        return self._real.read(table, lineage=lineage).unionByName(
            super().read(table, lineage=lineage)
        )

    def create(self, *tables: Table) -> None:
        """No-op: dry runs don't modify the catalog."""

    def announce(self, table: Table, load_id: str) -> None:
        """No-op: dry runs don't modify the catalog."""

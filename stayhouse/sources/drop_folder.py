"""List, read and restore the drop folder where CSV exports land."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.ranking import add_row_numbers
from stayhouse.schema import LOAD_ORDER, TABLES, Table, get_table_for_file
from stayhouse.session import configured, ensure_min_partitions
from stayhouse.sources import file_tasks
from stayhouse.storage import paths
from stayhouse.storage.scratch import materialize, new_scratch_path

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

BLOCK_BYTES = 16 << 20
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
LEVELS_PER_JOB = 4
DEBOUNCE_SECONDS = 30
CHUNK_BYTES = 1 << 20

# Each archive row holds a whole file, so Spark's default batches of thousands of rows are far too large.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "4",
}


class SourceError(Exception):
    """Raised when a requested folder or file is missing, or a file is not registered for any table."""


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def is_csv() -> Column:
    return F.col("file_path").endswith(".csv")


def registered_table() -> Column:
    """Return the table name if the file name exactly matches a registered `<table>.csv`, else null."""
    name = file_name()
    return F.when(
        name.isin([table.file_name for table in LOAD_ORDER]),
        F.substring_index(name, ".", 1),
    )


@dataclass(frozen=True)
class DropFolder:
    """A directory tree of export files that is accessible to executors.

    `recorded_times` maps `file_path` to `modified_at` for stores that cannot preserve a copied
    file's modification time. Files are read in blocks of about `block_bytes`.
    """

    spark: SparkSession
    root: str
    recorded_times: DataFrame | None = None
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def for_archive(cls, archive: DataFrame) -> Self:
        """Create an empty scratch folder into which `restore` can write the archive's rows."""
        spark = archive.sparkSession
        root = new_scratch_path(spark, "drop")
        paths.make_folder(spark, root)
        preserves_mtime = paths.uri(spark, root).startswith("file:")
        return cls(
            spark,
            root,
            (
                None
                if preserves_mtime
                else cls._as_files(archive).select("file_path", "modified_at")
            ),
        )

    @staticmethod
    def _as_files(archive: DataFrame) -> DataFrame:
        return archive.select("file_path", "modified_at", "content")

    @classmethod
    def from_archive(cls, archive: DataFrame) -> Self:
        """Create a scratch folder and restore all of the archive's files into it."""
        folder = cls.for_archive(archive)
        folder.restore(archive)
        return folder

    @property
    def uri(self) -> str:
        return paths.uri(self.spark, self.root)

    def restore(self, archive: DataFrame) -> None:
        """Write archived rows of `file_path`, `modified_at` and `content` to the folder as files.

        Content is streamed to Python workers a few small chunks at a time, regardless of file size or count.
        """
        offsets_sql = f"sequence(1, greatest(length(bytes), 1), {CHUNK_BYTES})"
        chunk_fields_sql = f"substring(bytes, at, {CHUNK_BYTES}) AS content, length(bytes) - at < {CHUNK_BYTES} AS last"
        # Bind the content to a lambda variable, because a binary column is copied on every reference.
        chunks_sql = f"transform(array(binary(content)), bytes -> transform({offsets_sql}, at -> struct({chunk_fields_sql})))[0]"
        chunks = ensure_min_partitions(self._as_files(archive)).selectExpr(
            "file_path", "modified_at", f"inline({chunks_sql})"
        )
        with configured(self.spark, _SMALL_BATCH_SETTINGS):
            write_counts = chunks.mapInArrow(
                partial(file_tasks.write_files, self.uri), "files bigint"
            )
            write_counts.write.format("noop").mode("append").save()

    def files(self) -> DataFrame:
        """List all current files with their relative `file_path`, `size_bytes`, `modified_at` and `table_name`.

        The tree is traversed breadth-first, with each level's folders distributed across the cores.
        """
        list_task = partial(file_tasks.list_folders, self.uri)
        is_folder = F.col("size_bytes").isNull()
        pending_folders = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path",
            "CAST(NULL AS bigint) AS size_bytes",
            "CAST(NULL AS timestamp_ntz) AS modified_at",
        )
        file_dfs = []
        while not file_dfs or pending_folders.count():
            entries = pending_folders.mapInArrow(list_task, file_tasks.FILE_ENTRY_DDL)
            for _ in range(LEVELS_PER_JOB - 1):
                entries = entries.repartition(self._cores).mapInArrow(
                    list_task, file_tasks.FILE_ENTRY_DDL
                )
            entries = materialize(entries, "files")
            file_dfs.append(entries.filter(~is_folder))
            pending_folders = entries.filter(is_folder)
        return self._described(union_all(file_dfs))

    def saves(self) -> DataFrame:
        """List the registered files with their original path (`saved_as`) and `version_id`.

        An unversioned folder holds only the latest version of each path, so `version_id` is null.
        """
        return self.exports().selectExpr(
            "*", "file_path AS saved_as", "CAST(NULL AS bigint) AS version_id"
        )

    def _described(self, files: DataFrame) -> DataFrame:
        if self.recorded_times is not None:
            recorded_times = self.recorded_times.withColumnRenamed(
                "modified_at", "recorded_at"
            )
            modified_at = F.coalesce("recorded_at", "modified_at")
            files = join_lookup(files, recorded_times, ["file_path"]).withColumn(
                "modified_at", modified_at
            )
        return files.select(
            "file_path",
            "size_bytes",
            "modified_at",
            registered_table().alias("table_name"),
        )

    def exports(self, *tables: Table) -> DataFrame:
        """List the files registered for the given tables, or for any table if none are given."""
        return self.files().filter(
            F.col("table_name").isin([table.name for table in tables or LOAD_ORDER])
        )

    def find(self, name: str | None = None) -> DataFrame:
        """Return the registered files matching a file name or relative path, or all of them if `name` is None."""
        if not paths.exists(self.spark, self.root):
            raise SourceError(f"There is no folder {self.root}")
        if name is None:
            return self.exports()
        if get_table_for_file(name) is None:
            raise SourceError(f"No table is registered for {name}")
        files = self.files().filter(F.lit(name).isin(file_name(), F.col("file_path")))
        if files.isEmpty():
            raise SourceError(f"There is no file {name} in {self.root}")
        return files

    def blocks(self, files: DataFrame) -> DataFrame:
        """Read the listed files in blocks split at record boundaries, so that large files are read in parallel.

        Every file, even an empty one, yields at least one row with the columns of `files`. `text`
        is the block without the BOM, `header` repeats the header record for blocks that follow it,
        `start` orders the blocks, and `damaged` flags invalid UTF-8. A block that can't be read, or
        whose file size has changed since it was listed, is empty and has an `error`.
        """
        total_bytes, max_file_bytes = (
            files.agg(F.sum("size_bytes"), F.max("size_bytes")).fillna(0).first()
        )
        num_partitions = max(
            min(self._cores, total_bytes // MIN_TASK_BYTES),
            total_bytes // MAX_TASK_BYTES + 1,
        )
        ranges = files.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size_bytes - 1, 0), {self.block_bytes})) AS start",
        ).selectExpr(
            "*",
            f"least(start + {self.block_bytes}, size_bytes) AS end",
            "false AS quoted",
        )
        round_robin_id = F.expr(
            f"int(pmod(hash(file_path) + start DIV {self.block_bytes}, {num_partitions}))"
        )
        if max_file_bytes > self.block_bytes:
            ranges = self._with_quote_state(
                ranges.repartitionById(num_partitions, round_robin_id)
            )
        return self._read(
            ranges.repartitionById(num_partitions, round_robin_id).sortWithinPartitions(
                "table_name"
            )
        )

    def headers(self, files: DataFrame) -> DataFrame:
        """Return one block per file with its `header` and no text, by reading the empty range at end of file."""
        ranges = files.selectExpr(
            "*", "size_bytes AS start", "size_bytes AS end", "false AS quoted"
        )
        return self._read(ranges.repartition(self._cores))

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _read(self, ranges: DataFrame) -> DataFrame:
        added_ddl = "header string, text string, damaged boolean, error string"
        return self._extend(ranges, file_tasks.read_blocks, added_ddl).drop(
            "end", "quoted"
        )

    def _with_quote_state(self, ranges: DataFrame) -> DataFrame:
        """Set `quoted` for ranges that start inside a quoted field: the quote state was toggled an odd
        number of times since it was last known to be closed, and a later quote exists to end the field.
        """
        file_window = Window.partitionBy("file_path").orderBy("start")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        scanned_ranges = self._extend(
            ranges, file_tasks.scan_quotes, "closes boolean, toggles bigint"
        )
        with_prior_toggles = scanned_ranges.withColumn(
            "before", F.coalesce(F.sum("toggles").over(preceding_window), F.lit(0))
        )
        toggles_at_last_close = F.coalesce(
            F.max(F.when(F.col("closes"), F.col("before"))).over(preceding_window),
            F.lit(0),
        )
        last_quote_range_start = F.max(
            F.expr("IF(closes OR toggles > 0, start, -1)")
        ).over(full_window)
        is_quoted = ((F.col("before") - toggles_at_last_close) % 2 == 1) & (
            last_quote_range_start >= F.col("start")
        )
        all_ranges_read = F.bool_and(F.col("toggles").isNotNull()).over(full_window)
        return with_prior_toggles.withColumn(
            "quoted", F.when(all_ranges_read, is_quoted)
        ).select(*ranges.columns)

    def _extend(self, ranges: DataFrame, task: Callable, added_ddl: str) -> DataFrame:
        """Run a file task that passes through the columns of `ranges` and appends those in `added_ddl`."""
        input_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in ranges.dtypes)
        return ranges.mapInArrow(partial(task, self.uri), f"{input_ddl}, {added_ddl}")


class VersionedFolder(DropFolder):
    """A drop folder that stores every file version as `<version_id>/<path>`.

    A deletion is also a version, marked by an empty tombstone file at `<version_id>.gone/<path>`.
    It is listed like any other version, but reading it fails.
    """

    @staticmethod
    def _as_files(archive: DataFrame) -> DataFrame:
        return archive.selectExpr(
            "concat(version_id, IF(content IS NULL, '.gone/', '/'), file_path) AS file_path",
            "modified_at",
            "coalesce(content, '') AS content",
        )

    def saves(self) -> DataFrame:
        versions = self.exports().withColumn(
            "file_path", F.regexp_replace("file_path", r"^([^/]*)\.gone/", "$1/")
        )
        return versions.selectExpr(
            "*",
            "substring(file_path, instr(file_path, '/') + 1) AS saved_as",
            "bigint(substring_index(file_path, '/', 1)) AS version_id",
        )


def mark_superseded(versions: DataFrame, debounce_seconds: float) -> DataFrame:
    """Flag a version as `superseded` if the next version of its path follows in less than `debounce_seconds`."""
    next_modified_at = F.lead("modified_at").over(
        Window.partitionBy("saved_as").orderBy("modified_at", "version_id")
    )
    is_superseded = next_modified_at < F.col("modified_at") + timedelta(
        seconds=debounce_seconds
    )
    return versions.withColumn("superseded", F.coalesce(is_superseded, F.lit(False)))


def build_load_plan(files: DataFrame) -> DataFrame:
    """Return each file's target table, that table's load order, and the file's order within the table."""
    numbered_files = add_row_numbers(
        files, ["modified_at", "file_path"], "number", within=["table_name"]
    )
    return numbered_files.select(
        "file_path",
        "table_name",
        F.array_position(F.lit(list(TABLES)), F.col("table_name"))
        .cast("int")
        .alias("load_order"),
        F.when(F.col("table_name").isNotNull(), F.col("number")).alias("file_order"),
    )


def build_file_inventory(folder: DropFolder) -> DataFrame:
    """Return each CSV file's size, modification time and approximate row count (lines minus one, ignoring quoting)."""
    line_count = F.expr(
        r"regexp_count(text, r'\r\n?|\n') + int(right(text, 1) NOT IN ('', '\r', '\n'))"
    )
    return (
        folder.blocks(folder.files().filter(is_csv()))
        .groupBy("file_path", "size_bytes", "modified_at")
        .agg(F.greatest(F.sum(line_count) - 1, F.lit(0)).alias("rows_approx"))
        .select(
            "file_path",
            file_name().alias("file_name"),
            "size_bytes",
            "rows_approx",
            "modified_at",
        )
    )

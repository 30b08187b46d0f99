"""Compact a table's many small loads into a few files, partitioned by date.

Compaction rewrites the date partitions that received rows into a new version (an edition), which also
records the loads it merged. One atomic rename commits both. Each partition is read from the latest edition
that contains it, and uncompacted loads are read directly, so readers always see every row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.results import JobResult
from stayhouse.session import create_empty_df, get_shuffle_partitions
from stayhouse.storage import paths

TARGET_FILE_BYTES = 128 << 20

_COMPACTED_LOADS_PATH = "_loads"


@dataclass(frozen=True)
class CompactedCopy:
    """The compacted editions in `folder` of the table in `loads_folder`. Listings are cached on first access."""

    spark: SparkSession
    loads_folder: str
    folder: str
    ddl: str

    @cached_property
    def editions(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in paths.partitions(self.spark, self.folder)
        ]

    @cached_property
    def _days(self) -> dict[str, str]:
        """The latest path of each date partition, keyed by partition folder name."""
        return {
            partition: f"{edition}/{partition}"
            for edition in self.editions
            for partition in paths.partitions(self.spark, edition)
        }

    @cached_property
    def _pending(self) -> list[str]:
        compacted_loads = {
            load
            for edition in self.editions
            for load in paths.list_children(
                self.spark, f"{edition}/{_COMPACTED_LOADS_PATH}"
            )
        }
        return [
            load
            for load in paths.partitions(self.spark, self.loads_folder)
            if load not in compacted_loads
        ]

    def read(self) -> DataFrame:
        """Read all rows of the table. A date filter prunes the compacted partitions."""
        return union_all(
            [self._scan(list(self._days.values()), self.folder), self._read_pending()]
        )

    def compact(
        self, date_column: str, target_bytes: int = TARGET_FILE_BYTES
    ) -> JobResult:
        """Rewrite each `date_column` partition that has pending rows into files of about `target_bytes`.

        The result has the data file counts before and after. Its report lists each date's file count
        (`files`) and whether this run rewrote it (`rewritten`). Nothing is deleted, so running queries can finish.
        """
        edition_path = f"{self.folder}/edition={len(self.editions):06d}"
        files_before = len(self.read().inputFiles())
        if self._pending:
            with paths.temporary_folder(
                self.spark, f"{self.folder}/_staging"
            ) as staging_path:
                self._write_touched_days(
                    f"{staging_path}/edition", date_column, target_bytes
                )
                for load in self._pending:
                    paths.make_folder(
                        self.spark,
                        f"{staging_path}/edition/{_COMPACTED_LOADS_PATH}/{load}",
                    )
                paths.move(self.spark, f"{staging_path}/edition", edition_path)
        compacted_df = CompactedCopy(
            self.spark, self.loads_folder, self.folder, self.ddl
        ).read()
        files_df = compacted_df.select(
            date_column, F.input_file_name().alias("file")
        ).distinct()
        is_rewritten = F.bool_or(
            F.split_part("file", F.lit("/"), F.lit(-3))
            == edition_path.rpartition("/")[2]
        )
        report_df = files_df.groupBy(date_column).agg(
            is_rewritten.alias("rewritten"), F.count("*").alias("files")
        )
        counts = {
            "files_before": files_before,
            "files_after": len(compacted_df.inputFiles()),
        }
        return JobResult.finished("compact", counts, report_df)

    def _write_touched_days(
        self, target_path: str, date_column: str, target_bytes: int
    ) -> None:
        """Write the date partitions that have pending rows, salting those too large for one file across tasks.

        The number of distinct dates is bounded, so they are safe to collect to the driver.
        """
        affected_dates = [
            row[0]
            for row in self._read_pending().select(date_column).distinct().collect()
        ]
        df = self.read().filter(
            F.col(date_column).isin(affected_dates)
            | (F.col(date_column).isNull() & F.lit(None in affected_dates))
        )
        rows_per_file = max(1, int(target_bytes / self._bytes_per_row()))
        file_counts_df = df.groupBy(date_column).agg(
            F.ceil(F.count("*") / rows_per_file).alias("_files")
        )
        salt = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
        repartitioned_df = join_lookup(
            df, F.broadcast(file_counts_df), [date_column]
        ).repartition(get_shuffle_partitions(self.spark), F.col(date_column), salt)
        repartitioned_df.drop("_files").write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(target_path, partitionBy=date_column)

    def _bytes_per_row(self) -> float:
        """Estimate the row size on disk, preferring compacted files because small files inflate the estimate."""
        df = (
            self._scan(list(self._days.values()), self.folder)
            if self._days
            else self._read_pending()
        )
        block_columns = [
            F.input_file_name(),
            F.input_file_block_start(),
            F.input_file_block_length().alias("bytes"),
        ]
        return (
            df.groupBy(*block_columns)
            .count()
            .agg(F.sum("bytes") / F.sum("count"))
            .first()[0]
            or 1.0
        )

    def _read_pending(self) -> DataFrame:
        return self._scan(
            [f"{self.loads_folder}/{load}" for load in self._pending], self.loads_folder
        )

    def _scan(self, folders: Sequence[str], base_path: str) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.ddl)
        return self.spark.read.load(
            folders,
            "parquet",
            self.ddl,
            basePath=base_path,
            **paths.STRICT_READ_OPTIONS,
        ).drop("edition")

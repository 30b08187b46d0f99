"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayhouse.session import configured
from stayhouse.storage import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 128 << 20

_application_folders: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _current_scope.get():
        return folder
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = paths.make_application_folder(
            spark, get_shared_folder(spark)
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, valid until the application or the `scratch_scope` ends."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch data on exit, so that long-running streams don't accumulate it."""
    with paths.temporary_folder(spark, _get_scratch_folder(spark)) as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to the shared folder and read it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing
    between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.load(path, "parquet", rows.schema)


def materialize_partitioned(
    rows: DataFrame, label: str, partition_column: str, num_partitions: int
) -> DataFrame:
    """Like `materialize`, but partition by a low-cardinality column to enable partition pruning.

    Each task keeps one writer open per partition instead of sorting. The writers split one row group's buffer size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    # Spark falls back to sorting as soon as it reaches this number of open files.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    ):
        rows.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // num_partitions
        ).parquet(path, partitionBy=partition_column)
    return spark.read.load(path, "parquet", rows.schema).select(*rows.columns)

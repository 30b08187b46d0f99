"""Replay historical data through a streaming job, to backfill its tables or to test it.

The history is split into a few batches by time. After each batch is written, the job starts, processes
the available data and stops, so every batch also exercises a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.operators.joins import union_all
from stayhouse.session import run_concurrently
from stayhouse.sources.drop_folder import DropFolder
from stayhouse.storage import paths
from stayhouse.storage.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3
BYTES_PER_CORE_AND_TRIGGER = 128 << 20


def replay(
    dfs: Sequence[DataFrame],
    time_col: str,
    start_query: Callable[..., StreamingQuery],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay the DataFrames in batches ordered by `time_col`. `start_query` takes one stream per DataFrame."""
    spark = dfs[0].sparkSession
    dfs_by_path = {new_scratch_path(spark, "inbox"): df for df in dfs}
    for path in dfs_by_path:
        paths.make_folder(spark, path)
    max_bytes = BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
    streams = [
        spark.readStream.load(path, "parquet", df.schema, maxBytesPerTrigger=max_bytes)
        for path, df in dfs_by_path.items()
    ]

    def write_batch(date_filter: Column) -> None:
        run_concurrently(
            spark,
            lambda path: dfs_by_path[path]
            .filter(date_filter)
            .write.mode("append")
            .parquet(path),
            dfs_by_path,
        )

    for date_filter, _ in _split_into_date_ranges(dfs, time_col, deliveries):
        write_batch(date_filter)
        start_query(*streams).awaitTermination()


def replay_files(
    archive_df: DataFrame,
    folder: DropFolder,
    catch_up: Callable[[datetime], None],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Restore archived exports to `folder` in `modified_at` order, calling `catch_up` with each batch's end time."""
    for date_filter, end_time in _split_into_date_ranges(
        [archive_df], "modified_at", deliveries
    ):
        folder.restore(archive_df.filter(date_filter))
        catch_up(end_time)


def _split_into_date_ranges(
    dfs: Sequence[DataFrame], time_col: str, num_ranges: int
) -> list[tuple[Column, datetime]]:
    """Return (filter, end time) for up to `num_ranges` consecutive date ranges with roughly equal row counts."""
    dates_df = union_all(df.selectExpr(f"date({time_col}) AS day") for df in dfs)
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    last_days = (
        dates_df.agg(F.percentile_approx("day", quantiles, 100)).first()[0] or ()
    )
    end_dates = [day + timedelta(days=1) for day in sorted(set(last_days))[:-1]]
    cutoff_filters = [
        F.lit(False),
        *(F.col(time_col) < end for end in end_dates),
        F.lit(True),
    ]
    end_times = [
        *(datetime(end.year, end.month, end.day) for end in end_dates),
        datetime.max,
    ]
    return [
        (before_end & ~before_start, end_time)
        for (before_start, before_end), end_time in zip(
            pairwise(cutoff_filters), end_times
        )
    ]

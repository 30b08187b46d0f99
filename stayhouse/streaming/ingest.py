"""Ingest export files when they arrive in the drop folder, and reload them when they are modified.

Spark's file source misses empty, hidden and overwritten files. Instead, a batch job lists the folder
and appends new file versions to a manifest, which Spark reads as a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.loading.ledger import LEDGER
from stayhouse.loading.loader import Load
from stayhouse.loading.sync import ARRIVAL_ORDER, SYNCED_FILES, load_files
from stayhouse.operators.joins import join_lookup
from stayhouse.quality.rules import ROOM_CAP
from stayhouse.sources.drop_folder import DEBOUNCE_SECONDS, DropFolder, mark_superseded
from stayhouse.storage.scratch import materialize, scratch_scope
from stayhouse.storage.warehouse import LOAD_ID, Warehouse, new_load_id
from stayhouse.streaming import runner

MANIFEST = replace(
    SYNCED_FILES, name="noticed_saves", key=("file_path", "size_bytes", "modified_at")
)

_JOB_NAME = "export_ingest"


@dataclass(frozen=True)
class FolderWatcher:
    """Load each version of a registered file once it has been unchanged for `quiet_seconds`.

    Versions are loaded in arrival order across all tables, so a fact that arrives before its parent is
    rejected even within one micro-batch, and the result does not depend on batch boundaries.
    Each version gets a ledger entry; read or write failures get the status 'error' and an alert.

    Every micro-batch scans the stored keys regardless of its size, so by default it includes all versions
    found in one folder listing. Set `files_per_trigger` for smaller commits at the cost of more scans.
    """

    folder: DropFolder
    warehouse: Warehouse
    quiet_seconds: float = DEBOUNCE_SECONDS
    room_cap: int = ROOM_CAP
    files_per_trigger: int | None = None

    def catch_up(self, now: datetime | None = None) -> None:
        """Load all file versions that are stable as of `now` (UTC, defaults to the current time), then stop."""
        self.notice(now)
        self.start().awaitTermination()

    def keep_watching(self, interval_seconds: int) -> None:
        """Poll for new file versions at the given interval until the stream is stopped or fails."""
        query = self.start(f"{interval_seconds} seconds")
        try:
            self.notice()
            while not query.awaitTermination(interval_seconds):
                self.notice()
        finally:
            query.stop()

    def notice(self, now: datetime | None = None) -> None:
        """Append new, stable file versions to the manifest, as one load per micro-batch.

        A version with a timestamp far in the future is treated as stable, since waiting wouldn't help.
        """
        now_ts = F.lit(f"{now or datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast(
            "timestamp_ntz"
        )
        is_stable = F.abs(now_ts - F.col("modified_at")) >= timedelta(
            seconds=self.quiet_seconds
        )
        with scratch_scope(self.warehouse.spark):
            versions_df = mark_superseded(
                self.folder.saves(), self.quiet_seconds
            ).filter(is_stable)
            pending_df = materialize(self._unnoticed(versions_df), "saves")
            pending_count = pending_df.count()
            while self.files_per_trigger and pending_count > self.files_per_trigger:
                oldest_df = pending_df.orderBy(*ARRIVAL_ORDER).limit(
                    self.files_per_trigger
                )
                appended_df = self.warehouse.append(MANIFEST, oldest_df, new_load_id())
                pending_df = pending_df.filter(
                    F.struct(*ARRIVAL_ORDER)
                    > appended_df.agg(F.max(F.struct(*ARRIVAL_ORDER))).scalar()
                )
                pending_count -= self.files_per_trigger
            if pending_count:
                self.warehouse.append(MANIFEST, pending_df, new_load_id())

    def start(self, every: str | None = None) -> StreamingQuery:
        """Stream the manifest, one load per micro-batch. No batch runs unless the manifest has new loads."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            versions_df = self.warehouse.read_loads(
                MANIFEST, [row[LOAD_ID] for row in batch_df.collect()]
            )
            load = Load(
                self.warehouse,
                runner.make_load_id(_JOB_NAME, batch_id),
                self.room_cap,
                in_arrival_order=True,
            )
            load_files(self.folder, versions_df.select(*MANIFEST.columns), load)

        return runner.start(
            _JOB_NAME,
            self.warehouse.stream_loads(MANIFEST),
            self.warehouse,
            process_batch,
            every,
        )

    def _unnoticed(self, versions_df: DataFrame) -> DataFrame:
        return join_lookup(
            versions_df,
            self.warehouse.read(MANIFEST).select(*MANIFEST.key),
            MANIFEST.key,
            "left_anti",
        )


def get_file_version_results(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entry for each file version, with its `version_id` and original `file_path`."""
    files_df = warehouse.read(SYNCED_FILES, lineage=True)
    versions_df = files_df.selectExpr(
        LOAD_ID, "file_path AS source", "saved_as", "version_id"
    )
    count_cols = [
        "malformed",
        "rows_read",
        "rule_rejected",
        "orphan_rejected",
        "inserted",
        "skipped",
    ]
    ledger_df = warehouse.read(LEDGER, lineage=True).join(
        versions_df, [LOAD_ID, "source"]
    )
    return ledger_df.selectExpr(
        "version_id", "saved_as AS file_path", "table_name", "status", *count_cols
    )

"""Monitor a running collection for periods with a high snapshot failure rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.dates import period_start
from stayhouse.schema import Table
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import runner

PERIOD_MINUTES = 10
FAILURE_RATE_THRESHOLD = Decimal("0.1")

_PERIOD_COLUMNS = {"period_start": "timestamp_ntz", "platform": "string"}

HEALTH = Table(
    "collection_health",
    {
        **_PERIOD_COLUMNS,
        "records": "bigint",
        "failures": "bigint",
        "unpriced": "bigint",
    },
    key=tuple(_PERIOD_COLUMNS),
)

_PROCESSED_SNAPSHOTS = Table(
    "collection_health_counted",
    {
        "snapshot_id": "string",
        "day": "date",
        **_PERIOD_COLUMNS,
        "failed": "boolean",
        "unpriced": "boolean",
    },
    key=("snapshot_id",),
)


def start_period_counts(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream per-period counts into `collection_health`. Late and duplicate snapshots are counted exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = runner.deduplicate_across_batches(
            warehouse,
            _PROCESSED_SNAPSHOTS,
            batch_df,
            "day",
            runner.make_load_id(HEALTH.name, batch_id),
        )
        counts_df = deduplicated_df.groupBy(*HEALTH.key).agg(
            F.count("*").alias("records"),
            F.count_if("failed").alias("failures"),
            F.count_if("unpriced").alias("unpriced"),
        )
        VersionedTable(warehouse, HEALTH).merge(
            counts_df, runner.sum_by_keys(HEALTH.key), batch_id
        )

    outcomes_df = snapshots.select(
        "snapshot_id",
        snapshot.collection_day().alias("day"),
        period_start("snapshot_datetime", PERIOD_MINUTES).alias("period_start"),
        snapshot.platform().alias("platform"),
        (~snapshot.is_successful()).alias("failed"),
        (snapshot.is_successful() & F.isnull("discounted_price_vnd")).alias("unpriced"),
    )
    return runner.start(HEALTH.name, outcomes_df, warehouse, process_batch, every)


def period_health(
    warehouse: Warehouse, share: Decimal = FAILURE_RATE_THRESHOLD
) -> DataFrame:
    """Return each period's counts, with an `alert` flag set when its failure rate exceeds `share`."""
    return (
        VersionedTable(warehouse, HEALTH)
        .read()
        .withColumn("alert", F.col("failures") > F.col("records") * share)
    )

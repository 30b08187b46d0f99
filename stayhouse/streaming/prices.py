"""Streaming jobs that maintain the price board and price-drop alerts from price snapshots."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.functions import snapshots as snapshot
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.series import add_previous_value
from stayhouse.schema import MONEY, Table
from stayhouse.session import configured
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import runner

PRICE_DROP_THRESHOLD = Decimal("0.1")

PRICE_BOARD = Table(
    "price_board",
    {
        "hotel_id": "bigint",
        "platform": "string",
        "checkin_date": "date",
        "search_los": "int",
        "room_type_raw": "string",
        "snapshot_id": "string",
        "snapshot_datetime": "timestamp_ntz",
        "price_vnd": MONEY,
        "lowest_price_vnd": MONEY,
        "highest_price_vnd": MONEY,
    },
    key=snapshot.PRICE_SERIES_KEY,
)

_SERIES_COLUMNS = {
    "hotel_id": "bigint",
    "platform": "string",
    "checkin_date": "date",
    "room_type_raw": "string",
}

OBSERVATIONS = Table(
    "price_observations",
    {**_SERIES_COLUMNS, "observed_at": "timestamp_ntz", "price_vnd": MONEY},
    key=(*_SERIES_COLUMNS, "observed_at"),
)

LAST_OBSERVATIONS = replace(
    OBSERVATIONS, name="last_price_observations", key=tuple(_SERIES_COLUMNS)
)

# Most series change in every micro-batch, so snapshot often to limit the number of accumulated versions.
_LAST_OBSERVATIONS_SNAPSHOT_INTERVAL = 4

# An alert retracted by late data stays in this table as a tombstone with null prices.
DROP_ALERTS = Table(
    "price_drop_alerts",
    {
        **OBSERVATIONS.columns,
        "previous_at": "timestamp_ntz",
        "previous_price_vnd": MONEY,
    },
    key=OBSERVATIONS.key,
)

# The price board keeps one state row per listing, so store the state on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_price_board(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each listing's latest price and price range in `price_board`.

    Only min and max aggregates are used, so late and duplicate rows need no special handling.
    """
    price = F.col("discounted_price_vnd")
    valid_price = F.when(snapshot.has_price(), price)
    board_df = (
        snapshots.filter(snapshot.is_successful() & snapshot.has_hotel())
        .withColumn("platform", snapshot.platform())
        .groupBy(*PRICE_BOARD.key)
        .agg(
            F.max(
                F.struct("snapshot_datetime", "snapshot_id", price.alias("price_vnd"))
            ).alias("newest"),
            F.min(valid_price).alias("lowest_price_vnd"),
            F.max(valid_price).alias("highest_price_vnd"),
        )
        .select(*PRICE_BOARD.key, "newest.*", "lowest_price_vnd", "highest_price_vnd")
    )
    board_table = VersionedTable(warehouse, PRICE_BOARD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if board_table.has(batch_id):
            # A retried batch skips the write, but Spark only commits its state if the rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        board_table.write(batch_df, batch_id)

    with configured(snapshots.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return runner.start(
            PRICE_BOARD.name, board_df, warehouse, process_batch, every, "update"
        )


def price_board(warehouse: Warehouse) -> DataFrame:
    return VersionedTable(warehouse, PRICE_BOARD).read()


def start_drop_alerts(
    snapshots: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    share: Decimal = PRICE_DROP_THRESHOLD,
) -> StreamingQuery:
    """Maintain an alert for each one-night price that drops by at least the fraction `share` from the previous one.

    New prices are compared with the last observation of their series, so cost scales with batch size.
    Only series that receive late data are recomputed, and only changed alerts are written.
    History is stored in a table because a hot series would not fit in a single task.
    """
    alerts_table = VersionedTable(warehouse, DROP_ALERTS)
    last_seen_table = VersionedTable(
        warehouse, LAST_OBSERVATIONS, _LAST_OBSERVATIONS_SNAPSHOT_INTERVAL
    )

    def recompute_alerts(keys_df: DataFrame, batch_id: int) -> DataFrame:
        history_df = warehouse.read(OBSERVATIONS).filter(
            runner.build_date_filter(keys_df, "checkin_date")
        )
        recomputed_df = _detect_price_drops(
            _deduplicate_by_min_price(
                join_lookup(history_df, keys_df, keys_df.columns, "left_semi")
            ),
            share,
        )
        return _diff_alerts(
            alerts_table.read(before=batch_id, matching=keys_df).dropna(
                subset="price_vnd"
            ),
            recomputed_df,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = warehouse.append(
            OBSERVATIONS,
            _deduplicate_by_min_price(batch_df).sortWithinPartitions("checkin_date"),
            runner.make_load_id(DROP_ALERTS.name, batch_id),
        )
        last_seen_df = last_seen_table.read(
            before=batch_id, matching=new_df.select(*_SERIES_COLUMNS)
        )
        bounds_df = materialize(_compute_series_bounds(new_df, last_seen_df), "series")
        late_df = bounds_df.filter("is_late").select(*_SERIES_COLUMNS)
        previous_df = bounds_df.filter("last IS NOT NULL").select(
            *_SERIES_COLUMNS, "last.*"
        )
        drops_df = _detect_price_drops(
            join_lookup(
                new_df.unionByName(previous_df), late_df, late_df.columns, "left_anti"
            ),
            share,
        )
        alerts_table.write(
            (
                drops_df
                if late_df.isEmpty()
                else drops_df.unionByName(recompute_alerts(late_df, batch_id))
            ),
            batch_id,
        )
        last_seen_table.write(bounds_df.select(*_SERIES_COLUMNS, "newest.*"), batch_id)

    prices_df = snapshots.filter(snapshot.is_comparable()).withColumn(
        "platform", snapshot.platform()
    )
    observations_df = prices_df.selectExpr(
        *_SERIES_COLUMNS,
        "snapshot_datetime AS observed_at",
        "discounted_price_vnd AS price_vnd",
    )
    return runner.start(
        DROP_ALERTS.name, observations_df, warehouse, process_batch, every
    )


def drop_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the price-drop alerts that have not been retracted."""
    return VersionedTable(warehouse, DROP_ALERTS).read().dropna(subset="price_vnd")


def _deduplicate_by_min_price(observations_df: DataFrame) -> DataFrame:
    return observations_df.groupBy(*OBSERVATIONS.key).agg(
        F.min("price_vnd").alias("price_vnd")
    )


def _compute_series_bounds(new_df: DataFrame, last_seen_df: DataFrame) -> DataFrame:
    """Return each series' latest observation before (`last`) and after (`newest`) this batch, and an `is_late` flag."""
    observation = F.struct("observed_at", "price_vnd")
    candidate = F.coalesce("added", "last")
    dfs = [
        new_df.select(*_SERIES_COLUMNS, observation.alias("added")),
        last_seen_df.select(*_SERIES_COLUMNS, observation.alias("last")),
    ]
    return (
        union_all(dfs)
        .groupBy(*_SERIES_COLUMNS)
        .agg(
            F.max("last").alias("last"),
            F.max_by(
                candidate, F.struct(candidate["observed_at"], -candidate["price_vnd"])
            ).alias("newest"),
            F.coalesce(
                F.min("added.observed_at") <= F.max("last.observed_at"), F.lit(False)
            ).alias("is_late"),
        )
    )


def _detect_price_drops(observations_df: DataFrame, share: Decimal) -> DataFrame:
    return (
        add_previous_value(
            observations_df, list(_SERIES_COLUMNS), "observed_at", "price_vnd"
        )
        .filter(F.col("price_vnd") <= F.col("previous.price_vnd") * (1 - share))
        .selectExpr(
            *OBSERVATIONS.columns,
            "previous.observed_at AS previous_at",
            "previous.price_vnd AS previous_price_vnd",
        )
    )


def _diff_alerts(existing_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus retracted alerts with their non-key columns set to null."""
    details = F.struct(
        *(name for name in DROP_ALERTS.columns if name not in DROP_ALERTS.key)
    )
    dfs = [
        existing_df.select(*DROP_ALERTS.key, details.alias("standing")),
        recomputed_df.select(*DROP_ALERTS.key, details.alias("due")),
    ]
    return (
        union_all(dfs)
        .groupBy(*DROP_ALERTS.key)
        .agg(F.max("standing").alias("standing"), F.max("due").alias("due"))
        .filter("NOT standing <=> due")
        .select(*DROP_ALERTS.key, "due.*")
    )

"""Incrementally aggregate daily profit from the revenue, cost and inventory streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.functions.numbers import ratio, total
from stayhouse.functions.text import row_digest
from stayhouse.operators.joins import union_all
from stayhouse.schema import COSTS, INVENTORY, MONEY, MONEY_TOTAL, REVENUE, Table
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import runner

_ROOM_COLUMNS = ("rooms_available", "rooms_sold")
_MONEY_COLUMNS = ("net_revenue", "total_cost")

LIVE_PROFIT = Table(
    "live_daily_profit",
    {"stay_date": "date"}
    | dict.fromkeys(_ROOM_COLUMNS, "bigint")
    | dict.fromkeys(_MONEY_COLUMNS, MONEY_TOTAL),
    key=("stay_date",),
)

_PROCESSED_ROWS = Table(
    "live_daily_profit_counted",
    {"digest": "binary", "stay_date": "date"}
    | dict.fromkeys(_ROOM_COLUMNS, "int")
    | dict.fromkeys(_MONEY_COLUMNS, MONEY),
    key=("digest",),
)


def start_daily_profit(
    revenue: DataFrame,
    costs: DataFrame,
    inventory: DataFrame,
    dates: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Add incoming rows to the daily totals in `live_daily_profit`. `dates` is a static DataFrame.

    Resent rows are deduplicated regardless of export date. Negative amounts are clamped to 0.
    """
    stay_dates_df = dates.selectExpr("date_key", "full_date AS stay_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = runner.make_load_id(LIVE_PROFIT.name, batch_id)
        new_df = runner.deduplicate_across_batches(
            warehouse,
            _PROCESSED_ROWS,
            batch_df.join(stay_dates_df, "date_key"),
            "stay_date",
            load_id,
        )
        totals_df = new_df.groupBy("stay_date").agg(
            *(total(name).alias(name) for name in (*_ROOM_COLUMNS, *_MONEY_COLUMNS))
        )
        VersionedTable(warehouse, LIVE_PROFIT).merge(
            totals_df, runner.sum_by_keys(LIVE_PROFIT.key), batch_id
        )

    streams = [
        _to_profit_entries(
            REVENUE,
            revenue,
            "rooms_sold",
            "greatest(net_room_revenue, 0) AS net_revenue",
        ),
        _to_profit_entries(COSTS, costs, "greatest(cost_amount, 0) AS total_cost"),
        _to_profit_entries(INVENTORY, inventory, "sellable_rooms AS rooms_available"),
    ]
    return runner.start(
        LIVE_PROFIT.name, union_all(streams), warehouse, process_batch, every
    )


def get_live_daily_profit(warehouse: Warehouse) -> DataFrame:
    """Return the current daily totals with net profit and profit per available room."""
    profit = (F.col("net_revenue") - F.col("total_cost")).cast(MONEY_TOTAL)
    totals_df = VersionedTable(warehouse, LIVE_PROFIT).read()
    return totals_df.withColumns(
        {"net_profit": profit, "profitpar": ratio(profit, "rooms_available")}
    )


def _to_profit_entries(table: Table, df: DataFrame, *measures: str) -> DataFrame:
    return df.select(
        row_digest(table.content).alias("digest"), "date_key", *map(F.expr, measures)
    )

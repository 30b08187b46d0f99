"""Incremental refresh of the materialized profit mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.marts.views import PROFIT
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.schema import COSTS, DATES, INVENTORY, MONEY_TOTAL, REVENUE, Table
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.warehouse import Warehouse

PROFIT_MART_TABLE = Table(
    "profitpar_daily",
    {
        "stay_date": "date",
        "total_available_rooms": "bigint",
        "total_rooms_sold": "bigint",
        "total_net_revenue": MONEY_TOTAL,
        "total_gross_revenue": MONEY_TOTAL,
        "total_cost": MONEY_TOTAL,
        "net_profit": MONEY_TOTAL,
        "profit_margin_pct": MONEY_TOTAL,
        "profitpar": MONEY_TOTAL,
        "revpar": MONEY_TOTAL,
        "adr": MONEY_TOTAL,
    },
    key=("stay_date",),
)


def refresh_profit(
    warehouse: Warehouse,
    table_reader: Callable[[Table], DataFrame],
    since: date | None = None,
) -> int:
    """Recompute the days affected by rows exported on or after `since`, or all days if it is None.

    Only new or changed days are written, so the refresh is idempotent.
    Returns the revision number, which can be passed to `classify_restatements`.
    """
    mart_table = VersionedTable(warehouse, PROFIT_MART_TABLE)
    date_filter = (
        F.lit(True)
        if since is None
        else F.col("date_key").isin(_get_affected_date_keys(table_reader, since))
    )
    recomputed = PROFIT.build(lambda table: table_reader(table).filter(date_filter))
    revision = mart_table.next_revision()
    mart_table.write(
        join_lookup(recomputed, mart_table.read(), recomputed.columns, "left_anti"),
        revision,
    )
    return revision


def _get_affected_date_keys(
    table_reader: Callable[[Table], DataFrame], since: date
) -> list[int]:
    """Collect the affected date keys, at most one per calendar day, for use as a literal pushdown filter."""
    exported_keys = union_all(
        table_reader(table).filter(F.col("export_date") >= since).select("date_key")
        for table in (REVENUE, COSTS, INVENTORY)
    )
    affected_dates = (
        table_reader(DATES)
        .select("date_key")
        .join(exported_keys.distinct(), "date_key", "left_semi")
    )
    return [row.date_key for row in affected_dates.collect()]


def classify_restatements(warehouse: Warehouse, revision: int) -> DataFrame:
    """Classify each stored day as 'new', 'restated' or 'unchanged' relative to its state before `revision`."""
    mart_table = VersionedTable(warehouse, PROFIT_MART_TABLE)
    row_struct = F.struct(*PROFIT_MART_TABLE.columns)
    previous = mart_table.read(before=revision).select(
        "stay_date", row_struct.alias("previous")
    )
    change_type = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous") == row_struct, "unchanged")
        .otherwise("restated")
    )
    return join_lookup(mart_table.read(), previous, ["stay_date"]).select(
        "stay_date",
        change_type.alias("change"),
        F.col("previous.net_profit").alias("previous_net_profit"),
        "net_profit",
        F.col("previous.profitpar").alias("previous_profitpar"),
        "profitpar",
    )

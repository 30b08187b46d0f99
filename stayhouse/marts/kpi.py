"""Daily and monthly KPI tables.

Rates here are based on gross revenue to match management reporting; the profit mart uses net revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import rounded_ratio
from stayhouse.operators.star import (
    get_member_dimension,
    join_date_dimension,
    sum_facts_by_key,
)
from stayhouse.schema import MONEY_TOTAL

PROFITPAR_TARGET = 765_000
OPERATING_COST_GROUPS = ("Labor", "Operating")


def compute_daily_kpis(
    dates: DataFrame,
    members: DataFrame,
    inventory: DataFrame,
    revenue: DataFrame,
    distribution: DataFrame,
    costs: DataFrame,
    target: int = PROFITPAR_TARGET,
) -> DataFrame:
    """Compute occupancy, rates, profit after distribution and the gap to `target` per day with inventory or sales."""
    operating_categories = get_member_dimension(
        members.filter(F.col("member_group").isin(*OPERATING_COST_GROUPS)),
        "cost_category",
    )
    facts = [
        inventory.selectExpr(
            "date_key", "1 AS room_rows", "sellable_rooms AS rooms_available"
        ),
        revenue.selectExpr(
            "date_key", "1 AS room_rows", "rooms_sold", "gross_room_revenue"
        ),
        distribution.select(
            "date_key", "commission_amount", "promotion_cost", "marketing_spend"
        ),
        costs.join(operating_categories, "cost_category_id", "left_semi").selectExpr(
            "date_key", "cost_amount AS total_operating_labor_cost"
        ),
    ]
    totals = sum_facts_by_key(facts, ["date_key"]).filter(F.col("room_rows") > 0)
    zero_filled = totals.selectExpr(
        "date_key", *(f"coalesce({name}, 0) AS {name}" for name in totals.columns[1:])
    )
    net_revenue = F.expr("gross_room_revenue - commission_amount")
    profit = net_revenue - F.expr(
        "promotion_cost + total_operating_labor_cost + marketing_spend"
    )
    daily = join_date_dimension(zero_filled, dates).withColumn(
        "profit_after_distribution", profit.cast(MONEY_TOTAL)
    )
    return daily.select(
        F.col("full_date").alias("stay_date"),
        "rooms_available",
        "rooms_sold",
        rounded_ratio("100 * rooms_sold", "rooms_available").alias(
            "occupancy_rate_pct"
        ),
        "gross_room_revenue",
        "commission_amount",
        "promotion_cost",
        net_revenue.cast(MONEY_TOTAL).alias("net_room_revenue"),
        "total_operating_labor_cost",
        "marketing_spend",
        "profit_after_distribution",
        rounded_ratio("gross_room_revenue", "rooms_sold").alias("adr"),
        rounded_ratio("gross_room_revenue", "rooms_available").alias("revpar"),
        rounded_ratio("profit_after_distribution", "rooms_available").alias(
            "profitpar"
        ),
    ).withColumn(
        "gap_to_target_profitpar", (target - F.col("profitpar")).cast(MONEY_TOTAL)
    )


def compute_monthly_kpis(daily_kpis: DataFrame) -> DataFrame:
    """Roll up daily KPIs by month of the year and add a 'TOTAL' row.

    Monthly occupancy is the mean of the daily percentages; total occupancy is rooms sold over rooms available.
    """
    totals = (
        daily_kpis.withColumn("month", F.month("stay_date").cast("string"))
        .rollup("month")
        .agg(
            F.sum("rooms_available").alias("room_nights_available"),
            F.sum("rooms_sold").alias("room_nights_sold"),
            F.sum("occupancy_rate_pct").alias("occupancy_sum"),
            F.count("occupancy_rate_pct").alias("occupancy_days"),
            F.sum("gross_room_revenue").cast(MONEY_TOTAL).alias("gross_room_revenue"),
            F.sum("profit_after_distribution")
            .cast(MONEY_TOTAL)
            .alias("profit_after_distribution"),
        )
    )
    occupancy = F.when(
        F.col("month").isNull(),
        rounded_ratio("100 * room_nights_sold", "room_nights_available"),
    ).otherwise(rounded_ratio("occupancy_sum", "occupancy_days"))
    return totals.select(
        F.coalesce("month", F.lit("TOTAL")).alias("month_number"),
        "room_nights_available",
        "room_nights_sold",
        occupancy.alias("avg_occupancy_rate_pct"),
        rounded_ratio("gross_room_revenue", "room_nights_sold", 0).alias("avg_adr"),
        rounded_ratio("gross_room_revenue", "room_nights_available", 0).alias(
            "avg_revpar"
        ),
        rounded_ratio("profit_after_distribution", "room_nights_available", 0).alias(
            "avg_profitpar"
        ),
        "gross_room_revenue",
        "profit_after_distribution",
    )

"""Reports on room distribution and operating costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions.numbers import percentage, ratio, total
from stayhouse.operators.joins import join_lookup
from stayhouse.operators.star import (
    get_member_dimension,
    join_date_dimension,
    sum_facts_by_key,
)
from stayhouse.schema import MONEY_TOTAL


def compute_monthly_channel_contribution(
    distribution_df: DataFrame, dates: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return each channel's monthly contribution after selling costs, with its paid and agreed commission rates."""
    selling_costs = (
        total("commission_amount") + total("promotion_cost") + total("marketing_spend")
    )
    monthly_df = (
        join_date_dimension(distribution_df, dates)
        .groupBy("month", "channel_id")
        .agg(
            total("rooms_sold_via_channel").alias("rooms_sold"),
            total("gross_revenue_via_channel").alias("gross_revenue"),
            total("commission_amount").alias("commission"),
            selling_costs.cast(MONEY_TOTAL).alias("distribution_cost"),
        )
    )
    channels_df = get_member_dimension(
        members_df,
        "channel",
        channel_name="member_name",
        agreed_commission_pct="rate_pct",
    )
    contribution = (F.col("gross_revenue") - F.col("distribution_cost")).cast(
        MONEY_TOTAL
    )
    return monthly_df.join(channels_df, "channel_id", "left").select(
        "month",
        "channel_id",
        "channel_name",
        "agreed_commission_pct",
        "rooms_sold",
        "gross_revenue",
        "distribution_cost",
        contribution.alias("contribution"),
        ratio(contribution, "rooms_sold").alias("contribution_per_room"),
        percentage("commission", "gross_revenue").alias("paid_commission_pct"),
    )


def compute_cost_structure(
    costs_df: DataFrame, revenue_df: DataFrame, dates: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return monthly fixed and variable costs per department, with share, cost per room sold and month-over-month change."""
    categories_df = get_member_dimension(
        members_df,
        "cost_category",
        department="department",
        is_fixed_cost="is_fixed_cost",
    )
    department_costs_df = (
        join_date_dimension(costs_df, dates)
        .join(categories_df, "cost_category_id")
        .groupBy("month", "department", "is_fixed_cost")
        .agg(total("cost_amount").alias("amount"))
    )
    rooms_sold_df = join_date_dimension(
        sum_facts_by_key([revenue_df.select("date_key", "rooms_sold")], ["date_key"]),
        dates,
    )
    monthly_totals_df = sum_facts_by_key(
        [
            department_costs_df.selectExpr("month", "amount AS month_amount"),
            rooms_sold_df.select("month", "rooms_sold"),
        ],
        ["month"],
    )
    window = Window.partitionBy("department", "is_fixed_cost").orderBy("month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    monthly_change = F.when(
        is_consecutive_month, F.col("amount") - F.lag("amount").over(window)
    )
    return join_lookup(department_costs_df, monthly_totals_df, ["month"]).select(
        *department_costs_df.columns,
        percentage("amount", "month_amount").alias("share_pct"),
        ratio("amount", "rooms_sold").alias("cost_per_room_sold"),
        monthly_change.cast(MONEY_TOTAL).alias("change_amount"),
    )

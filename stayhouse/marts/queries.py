"""Mart and KPI entry points that read from a dataset directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.defaults import CALENDAR_RANGE, CUTOVER_DATE, SEASON
from stayhouse.marts import views
from stayhouse.marts.calendar import calendar
from stayhouse.marts.incremental import refresh_profit, classify_restatements
from stayhouse.marts.kpi import compute_daily_kpis, compute_monthly_kpis
from stayhouse.marts.publish import publish_views
from stayhouse.marts.qa import run_qa_checks
from stayhouse.schema import (
    BOOKINGS,
    COSTS,
    DATES,
    DISTRIBUTION,
    INVENTORY,
    MEMBERS,
    REVENUE,
    REVIEWS,
    Table,
)
from stayhouse.sources.dataset import read_table, read_tables, create_temp_warehouse
from stayhouse.storage.warehouse import Warehouse


def mart_cost_analysis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost row with its date, category, department and fixed-cost flag."""
    return views.COST_ANALYSIS.build(partial(read_table, spark, data_dir))


def mart_profitpar_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rooms, revenue, cost, margin, ProfitPAR, RevPAR and ADR per day with inventory or sales."""
    return views.PROFIT.build(partial(read_table, spark, data_dir))


def mart_competitor_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current prices, sell-outs and ratings per check-in date, platform, hotel and room class."""
    return views.COMPETITOR_PRICING.build(partial(read_table, spark, data_dir))


def mart_own_vs_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group's net ADR as a percentage of the average market price, per check-in date."""
    return views.OWN_VS_MARKET.build(partial(read_table, spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four marts as views and return the row count and date range of each."""
    return publish_views(
        create_temp_warehouse(spark, data_dir, *views.MART_TABLES)
    ).report


def _build_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_kpis(
        *read_tables(
            spark, data_dir, DATES, MEMBERS, INVENTORY, REVENUE, DISTRIBUTION, COSTS
        )
    )


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily occupancy, gross rates, profit after distribution and the gap to target."""
    return Warehouse.temporary(spark).publish(
        "kpi_daily", _build_daily_kpis(spark, data_dir)
    )


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly KPIs, including a total row."""
    return Warehouse.temporary(spark).publish(
        "kpi_monthly_summary", compute_monthly_kpis(_build_daily_kpis(spark, data_dir))
    )


def qa_checks_summary(
    spark: SparkSession, data_dir: str, season: tuple[date, date] = SEASON
) -> DataFrame:
    """Write and return the eight-row QA summary covering bookings, sales, reviews and profit."""
    tables = read_tables(spark, data_dir, DATES, BOOKINGS, INVENTORY, REVENUE, REVIEWS)
    checks = run_qa_checks(*tables, _build_daily_kpis(spark, data_dir), season)
    return Warehouse.temporary(spark).publish("qa_checks_summary", checks)


def build_calendar(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    """Write and return the full calendar, using holidays from the date dimension."""
    return Warehouse.temporary(spark).publish(
        "dim_calendar", calendar(read_table(spark, data_dir, DATES), *date_range)
    )


def incremental_profit_refresh(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER_DATE
) -> DataFrame:
    """Materialize the profit mart as of `cutover`, refresh it incrementally and report which days were restated."""
    table_reader = partial(read_table, spark, data_dir)

    def read_before_cutover(table: Table) -> DataFrame:
        return (
            table_reader(table)
            if table is DATES
            else table_reader(table).filter(F.col("export_date") < cutover)
        )

    warehouse = Warehouse.temporary(spark)
    refresh_profit(warehouse, read_before_cutover)
    return classify_restatements(
        warehouse, refresh_profit(warehouse, table_reader, since=cutover)
    )

"""Revenue reports that run on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayhouse.defaults import LAST_STAY_NIGHT
from stayhouse.revenue import bookings, contribution, costs, rooms
from stayhouse.schema import (
    BOOKINGS,
    COSTS,
    DATES,
    DISTRIBUTION,
    INVENTORY,
    MEMBERS,
    REVENUE,
    REVIEWS,
)
from stayhouse.sources.dataset import read_table, read_tables
from stayhouse.storage.warehouse import Warehouse


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.get_current_bookings(read_table(spark, data_dir, BOOKINGS))


def channel_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales channel's monthly contribution after commission, promotion and marketing costs."""
    return costs.compute_monthly_channel_contribution(
        *read_tables(spark, data_dir, DISTRIBUTION, DATES, MEMBERS)
    )


def cost_structure_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fixed and variable costs per month and department, with the month-over-month change."""
    return costs.compute_cost_structure(
        *read_tables(spark, data_dir, COSTS, REVENUE, DATES, MEMBERS)
    )


def room_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly occupancy, ADR and RevPAR per room type, comparing ADR with the rack rate."""
    return rooms.compute_monthly_room_type_kpis(
        *read_tables(spark, data_dir, REVENUE, INVENTORY, DATES, MEMBERS)
    )


def revenue_mix_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report room revenue by month, day type, channel category and segment group, with subtotals for drill-down."""
    return rooms.compute_revenue_mix(
        *read_tables(spark, data_dir, REVENUE, DATES, MEMBERS)
    )


def overbooked_room_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a room type's rooms sold exceeded its sellable rooms."""
    return rooms.find_overbooked_days(*read_tables(spark, data_dir, REVENUE, INVENTORY))


def promotion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promotions by bookings, cancellations, cost and contribution per night."""
    return bookings.summarise_promotions(
        _current(spark, data_dir), read_table(spark, data_dir, MEMBERS)
    )


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations, no-shows and lost revenue by channel and booking lead time."""
    return bookings.summarise_cancellations(
        _current(spark, data_dir), read_table(spark, data_dir, MEMBERS)
    )


def review_scores_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review counts and the average review score per room type."""
    return bookings.summarise_review_scores(
        _current(spark, data_dir), *read_tables(spark, data_dir, REVIEWS, MEMBERS)
    )


def booking_revenue_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = LAST_STAY_NIGHT
) -> DataFrame:
    """Report the nights and room types for which recorded sales do not match confirmed bookings."""
    return bookings.reconcile_sales(
        _current(spark, data_dir), *read_tables(spark, data_dir, REVENUE, DATES), as_of
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each night's booking curve: rooms on the books from 90 days ahead to the stay date."""
    return bookings.compute_booking_pace(
        _current(spark, data_dir), read_table(spark, data_dir, DATES)
    )


def room_contribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return nightly room revenue derived from bookings, with the contribution after variable costs."""
    input_dfs = read_tables(spark, data_dir, COSTS, DATES, MEMBERS)
    contribution_df = contribution.compute_daily_contribution(
        _current(spark, data_dir), *input_dfs
    )
    return Warehouse.temporary(spark).publish(
        "room_contribution_daily", contribution_df
    )

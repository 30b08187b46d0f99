"""The eight-row QA summary published with the KPI tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import rounded_ratio
from stayhouse.marts.kpi import PROFITPAR_TARGET
from stayhouse.operators.joins import union_all
from stayhouse.operators.star import join_date_dimension
from stayhouse.revenue.bookings import has_status
from stayhouse.revenue.rooms import find_overbooked_days
from stayhouse.schema import MONEY_TOTAL


def run_qa_checks(
    dates: DataFrame,
    bookings: DataFrame,
    inventory: DataFrame,
    revenue: DataFrame,
    reviews: DataFrame,
    daily_kpis: DataFrame,
    season: tuple[date, date],
    target: int = PROFITPAR_TARGET,
) -> DataFrame:
    """Run five checks, each passing only with zero violations, and report three informational metrics."""
    off_season_sales = join_date_dimension(revenue, dates).filter(
        ~F.col("full_date").between(*season)
    )
    has_invalid_dates = has_status("confirmed") & (
        F.col("check_out_date") <= F.col("check_in_date")
    )
    profitpar = rounded_ratio(
        "sum(profit_after_distribution)", "sum(rooms_available)", 0
    )
    return union_all(
        [
            _aggregate_report_rows(
                find_overbooked_days(revenue, inventory),
                _build_check_row(
                    "overbooking",
                    F.count("*"),
                    "days on which a room type was oversold",
                ),
            ),
            _aggregate_report_rows(
                bookings.withColumn("cancelled", has_status("cancelled")),
                _build_check_row(
                    "booking_id_unique",
                    F.count("booking_id") - F.count_distinct("booking_id"),
                    "booking rows that repeat an id",
                ),
                _build_check_row(
                    "checkout_after_checkin",
                    F.count_if(has_invalid_dates),
                    "confirmed stays without a night",
                ),
                _build_check_row(
                    "gross_non_negative",
                    F.count_if(F.col("gross_room_revenue") < 0),
                    "bookings with negative gross revenue",
                ),
                _build_info_row(
                    "cancellation_rate",
                    rounded_ratio("100 * count_if(cancelled)", "count(*)"),
                    "percentage of booking rows that are cancelled",
                ),
            ),
            _aggregate_report_rows(
                off_season_sales,
                _build_check_row(
                    "stay_dates_in_season",
                    F.count("*"),
                    f"sales outside {season[0]} to {season[1]}",
                ),
            ),
            _aggregate_report_rows(
                reviews,
                _build_info_row(
                    "average_review_score",
                    rounded_ratio("sum(score)", "count(score)"),
                    "mean score",
                ),
            ),
            _aggregate_report_rows(
                daily_kpis,
                _build_info_row(
                    "profitpar_vs_target",
                    target - profitpar,
                    f"shortfall against {target:,} VND",
                ),
            ),
        ]
    )


def _aggregate_report_rows(df: DataFrame, *report_rows: Column) -> DataFrame:
    """Compute multiple report rows in a single aggregation over `df`."""
    return df.agg(F.array(*report_rows).alias("lines")).select(F.inline("lines"))


def _build_check_row(name: str, violation_count: Column, details: str) -> Column:
    return _build_report_row(
        name,
        F.when(violation_count == 0, "PASS").otherwise("FAIL"),
        violation_count,
        details,
    )


def _build_info_row(name: str, measure: Column, details: str) -> Column:
    return _build_report_row(name, F.lit("INFO"), measure, details)


def _build_report_row(
    name: str, status: Column, measure: Column, details: str
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        status.alias("status"),
        measure.cast(MONEY_TOTAL).alias("measure"),
        F.lit(details).alias("details"),
    )

"""Model entry points that read from a dataset directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayhouse.defaults import (
    BOOKING_HOLDOUT_START,
    FORECAST_START,
    SNAPSHOT_HOLDOUT_START,
)
from stayhouse.models import demand, prices, profiles, risks
from stayhouse.revenue.bookings import get_current_bookings
from stayhouse.schema import BOOKINGS, DATES, HOTELS, MEMBERS, REVENUE, SNAPSHOTS
from stayhouse.sources.dataset import read_table, read_tables

log = logging.getLogger(__name__)


def cancellation_model(
    spark: SparkSession, data_dir: str, holdout_start: date = BOOKING_HOLDOUT_START
) -> DataFrame:
    """Predict the cancellation probability of each holdout booking, training on earlier check-ins."""
    return risks.predict_cancellation_risk(
        get_current_bookings(read_table(spark, data_dir, BOOKINGS)), holdout_start
    )


def sellout_risk_model(
    spark: SparkSession, data_dir: str, holdout_start: date = SNAPSHOT_HOLDOUT_START
) -> DataFrame:
    """Predict the hotel's sell-out probability for each holdout snapshot, training on earlier snapshots."""
    return risks.predict_sellout_risk(
        *read_tables(spark, data_dir, SNAPSHOTS, DATES), holdout_start
    )


def competitor_price_model(
    spark: SparkSession, data_dir: str, holdout_start: date = SNAPSHOT_HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual nightly price of each holdout snapshot."""
    return prices.predict_prices(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS, DATES), holdout_start
    )


def room_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual rooms sold per room type over a two-week horizon."""
    return demand.forecast_rooms(
        *read_tables(spark, data_dir, REVENUE, DATES, MEMBERS), start_date
    )


def estimate_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the star rating of each priced hotel and log the cross-validated error."""
    estimates = profiles.estimate_stars(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS)
    )
    log.info(
        "Mean absolute error on held-out hotels: %s stars", estimates.holdout_error
    )
    return estimates.hotels


def competitive_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotels into five competitive sets by price level and sell-out frequency."""
    return profiles.cluster_competitors(read_table(spark, data_dir, SNAPSHOTS))

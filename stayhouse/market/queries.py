"""Market report entry points that read from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayhouse.market import history, levels, position
from stayhouse.schema import BOOKINGS, DATES, HOTELS, INVENTORY, REVENUE, SNAPSHOTS
from stayhouse.sources.dataset import read_table, read_tables


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each listing and check-in date."""
    return history.get_latest_snapshots(read_table(spark, data_dir, SNAPSHOTS))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse snapshots into intervals during which a listing's price was unchanged."""
    return history.build_price_intervals(read_table(spark, data_dir, SNAPSHOTS))


def lead_time_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market prices by lead time, relative to each hotel's last price."""
    return history.compute_lead_time_curve(read_table(spark, data_dir, SNAPSHOTS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collected prices that are non-positive or far from the hotel's median."""
    return history.find_price_outliers(read_table(spark, data_dir, SNAPSHOTS))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the group's gross rate with the median one-night competitor price per star class."""
    return position.compute_star_class_index(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS, REVENUE, DATES)
    )


def closest_priced_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group's price rank and the five closest-priced competitors per check-in date."""
    return position.find_nearest_competitors(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS)
    )


def market_sellout_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sold-out share per area and check-in date, alongside the group's occupancy."""
    return position.compute_sellout_pressure(
        *read_tables(spark, data_dir, SNAPSHOTS, REVENUE, INVENTORY, DATES)
    )


def market_price_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's nightly rate with the latest market price as of booking time."""
    return position.compare_booking_rates_to_market(
        *read_tables(spark, data_dir, BOOKINGS, SNAPSHOTS)
    )


def platform_rate_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and size of cross-platform price gaps for the same hotel, night and snapshot date."""
    return levels.compute_rate_parity(*read_tables(spark, data_dir, SNAPSHOTS, HOTELS))


def length_of_stay_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competitor's median per-night discount on a two-night stay."""
    return levels.compute_two_night_discounts(
        *read_tables(spark, data_dir, SNAPSHOTS, HOTELS)
    )


def mix_adjusted_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market price per check-in date, adjusted for the mix of listed hotels."""
    return levels.compute_mix_adjusted_prices(read_table(spark, data_dir, SNAPSHOTS))


def approx_market_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentile prices per check-in date and platform."""
    return levels.compute_price_quantiles(read_table(spark, data_dir, SNAPSHOTS))

"""Current prices and price history of individual listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import ratio
from stayhouse.functions.snapshots import LISTING_KEY, PRICE_SERIES_KEY
from stayhouse.operators.joins import join_lookup
from stayhouse.operators.medians import compute_exact_median
from stayhouse.operators.ranking import get_latest_per_key
from stayhouse.operators.series import collapse_constant_runs
from stayhouse.schema import MONEY_TOTAL
from stayhouse.storage.scratch import materialize

OUTLIER_FACTOR = 5


def get_latest_snapshots(
    snapshots_df: DataFrame, keys: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Return the latest snapshot of each listing, breaking ties by the highest id.

    The default key ignores length of stay; add `search_los` to `keys` to keep one snapshot per length.
    """
    return get_latest_per_key(snapshots_df, keys, ["snapshot_datetime", "snapshot_id"])


def build_price_intervals(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per interval in which a listing's price was constant; sold-out intervals have a null price."""
    observations_df = (
        snapshots_df.filter(snapshot.is_successful() & snapshot.has_hotel())
        .withColumn("platform", snapshot.platform())
        .groupBy(*PRICE_SERIES_KEY, "snapshot_datetime")
        .agg(F.min("discounted_price_vnd").alias("price_vnd"))
    )
    return collapse_constant_runs(
        observations_df, PRICE_SERIES_KEY, "snapshot_datetime", "price_vnd"
    ).select(
        *PRICE_SERIES_KEY,
        "valid_from",
        "valid_to",
        "price_vnd",
        "observations",
        (F.col("price_vnd") - F.col("previous_value"))
        .cast(MONEY_TOTAL)
        .alias("change_vnd"),
    )


def compute_lead_time_curve(snapshots_df: DataFrame) -> DataFrame:
    """Compute the median ratio of each price to the same stay's last price, per platform and days before check-in."""
    stay_key = ["platform", "hotel_id", "checkin_date"]
    daily_prices_df = (
        snapshots_df.filter(snapshot.is_comparable())
        .withColumns(
            {
                "platform": snapshot.platform(),
                "days_ahead": F.datediff("checkin_date", snapshot.collection_day()),
            }
        )
        .filter(F.col("days_ahead") >= 0)
        .groupBy(*stay_key, "days_ahead")
        .agg(F.min("discounted_price_vnd").alias("price"))
    )
    # Each stay now has one row per day, so window partition size is bounded by the number of days.
    later_days_window = (
        Window.partitionBy(*stay_key)
        .orderBy("days_ahead")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ratios_df = daily_prices_df.withColumn(
        "last_price", F.first("price").over(later_days_window)
    ).select("platform", "days_ahead", ratio("price", "last_price").alias("ratio"))
    cheaper_count = F.count_if(F.col("ratio") < 1).alias("cheaper_than_last")
    return compute_exact_median(
        ratios_df, ["platform", "days_ahead"], "ratio", cheaper_count
    ).selectExpr(
        "platform",
        "days_ahead",
        "size AS prices",
        "median AS median_ratio",
        "cheaper_than_last",
    )


def find_price_outliers(
    snapshots_df: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find prices that are non-positive or more than `factor` times above or below the median.

    Medians are computed per hotel and length of stay.
    """
    group_key = ["hotel_id", "search_los"]
    prices_df = snapshots_df.filter(
        "discounted_price_vnd IS NOT NULL AND search_los >= 1"
    ).select("snapshot_id", *group_key, "discounted_price_vnd")
    valid_prices_df = prices_df.filter(
        snapshot.has_price() & snapshot.has_hotel()
    ).distinct()
    medians_df = materialize(
        compute_exact_median(valid_prices_df, group_key, "discounted_price_vnd"),
        "medians",
    )
    price = F.col("discounted_price_vnd")
    median = F.col("median")
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * factor < median, "too_low")
    )
    flagged_df = join_lookup(prices_df, medians_df, group_key).select(
        "snapshot_id",
        *group_key,
        price.alias("price_vnd"),
        median.cast("double").alias("median_price_vnd"),
        reason.alias("reason"),
    )
    return flagged_df.filter(F.col("reason").isNotNull()).distinct()

"""Models that predict booking cancellations and competitor sellouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions import snapshots as snapshot
from stayhouse.models.features import STAY_FEATURES, add_stay_features
from stayhouse.models.fitting import fit_logistic_regression, compute_category_log_odds
from stayhouse.operators.joins import join_lookup
from stayhouse.revenue.bookings import has_status
from stayhouse.storage.scratch import materialize

PRIOR_WEIGHT = 30

_BOOKING_CATEGORIES = ("channel_id", "segment_id", "promotion_id")
_BOOKING_FEATURES = ("ln(1 + lead_days)", "lead_days IS NULL", "ln(nights)")


def predict_cancellation_risk(bookings_df: DataFrame, holdout_date: date) -> DataFrame:
    """Train on current bookings that check in before `holdout_date` and score those on or after it.

    The model uses only features known at booking time: channel, segment, promotion,
    lead time and length of stay.
    """
    features_df = bookings_df.select(
        "booking_id",
        "check_in_date",
        has_status("cancelled").alias("was_cancelled"),
        *_BOOKING_CATEGORIES,
        F.expr("IF(lead_time_days >= 0, bigint(lead_time_days), NULL) AS lead_days"),
        F.expr("greatest(length_of_stay, 1) AS nights"),
    )
    is_train = F.col("check_in_date") < holdout_date
    train_df = _aggregate_training_samples(
        features_df.filter(is_train),
        "was_cancelled",
        [*_BOOKING_CATEGORIES, "lead_days", "nights"],
    )
    scored_df = _fit_and_score(
        train_df, features_df.filter(~is_train), _BOOKING_CATEGORIES, _BOOKING_FEATURES
    )
    return scored_df.selectExpr(
        "booking_id", "was_cancelled", "probability AS cancel_probability"
    )


def predict_sellout_risk(
    snapshots_df: DataFrame, dates: DataFrame, holdout_date: date
) -> DataFrame:
    """Train on successful snapshots taken before `holdout_date` and score those on or after it.

    The model uses only the hotel, the busy-night and holiday flags, and the lead time.
    """
    searches_df = snapshots_df.filter(snapshot.is_successful()).select(
        "snapshot_id",
        "snapshot_datetime",
        "checkin_date",
        "hotel_id",
        snapshot.sold_out().alias("sold_out"),
    )
    features_df = add_stay_features(searches_df.distinct(), dates)
    is_train = snapshot.collected_before(holdout_date)
    train_df = _aggregate_training_samples(
        features_df.filter(is_train),
        "sold_out",
        ["hotel_id", "lead_days", "busy_night", "is_holiday"],
    )
    scored_df = _fit_and_score(
        train_df, features_df.filter(~is_train), ["hotel_id"], STAY_FEATURES
    )
    return scored_df.selectExpr(
        "snapshot_id", "sold_out", "probability AS sellout_probability"
    )


def _aggregate_training_samples(
    df: DataFrame, label_col: str, input_cols: Sequence[str]
) -> DataFrame:
    samples_df = df.groupBy(
        *input_cols, F.col(label_col).cast("int").alias("label")
    ).agg(F.count("*").alias("weight"))
    return materialize(samples_df, "cases")


def _fit_and_score(
    train_df: DataFrame,
    holdout_df: DataFrame,
    category_cols: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    encoded_df = train_df
    for category in category_cols:
        odds_df = compute_category_log_odds(train_df, category, PRIOR_WEIGHT)
        encoded_df = join_lookup(encoded_df, odds_df, [category])
        holdout_df = join_lookup(holdout_df, odds_df, [category])
    probability = fit_logistic_regression(
        encoded_df, [*features, *(f"{category}_odds" for category in category_cols)]
    )
    return holdout_df.withColumn("probability", probability)

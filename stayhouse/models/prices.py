"""Predict the expected nightly price of a listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.collection.offers import ROOM_KEYWORDS, room_class
from stayhouse.collection.platforms import STAYLO
from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import ratio
from stayhouse.models.features import STAY_FEATURES, add_stay_features
from stayhouse.models.fitting import COEFFICIENT_DIGITS, fit_linear_regression
from stayhouse.operators.joins import join_lookup
from stayhouse.storage.scratch import materialize

MAX_DEVIATION = 0.7

_FEATURES = (
    *STAY_FEATURES,
    "search_los > 1",
    "on_cards",
    *(f"room_class = '{code}'" for code in ROOM_KEYWORDS.values()),
    *(f"month(checkin_date) = {month}" for month in range(1, 13)),
)


def predict_prices(
    snapshots: DataFrame,
    hotels: DataFrame,
    dates: DataFrame,
    holdout_start: date,
    max_deviation: float = MAX_DEVIATION,
) -> DataFrame:
    """Predict nightly prices for priced snapshots taken on or after `holdout_start`, training on earlier ones.

    Log price is modeled as a per-hotel intercept plus room, stay date and lead time effects shared by
    all hotels. The effects are fitted on deviations from each hotel's mean, and the intercepts on
    the residuals. An unseen hotel falls back to the mean intercept of its star class, then of the market.

    A training price more than `max_deviation` from its hotel's mean on the log scale is likely a
    collection error and is clipped to that bound. The default allows about half to double the
    mean; infinity disables clipping.
    """
    priced_snapshots = snapshots.filter(
        snapshot.has_price() & (F.col("search_los") > 0)
    ).select(
        *("snapshot_id", "snapshot_datetime", "checkin_date", "hotel_id", "search_los"),
        STAYLO.matches().alias("on_cards"),
        room_class("room_type_raw").alias("room_class"),
        ratio("discounted_price_vnd", "search_los").alias("nightly_price_vnd"),
    )
    features_df = add_stay_features(priced_snapshots.distinct(), dates)
    history = materialize(
        features_df.filter(snapshot.collected_before(holdout_start)).drop(
            "snapshot_id"
        ),
        "prices",
    )

    hotel_means = history.groupBy("hotel_id").agg(
        F.avg(F.log("nightly_price_vnd")).alias("mean")
    )
    clipped_deviation = F.least(
        F.greatest(F.expr("ln(nightly_price_vnd) - mean"), F.lit(-max_deviation)),
        F.lit(max_deviation),
    )
    train_df = join_lookup(history, hotel_means, ["hotel_id"]).withColumn(
        "label", clipped_deviation
    )
    shared_effects = fit_linear_regression(train_df, _FEATURES)

    star_ratings = hotels.select("hotel_id", "star_rating")
    intercepts = train_df.groupBy("hotel_id").agg(
        F.avg(F.expr("mean + label") - shared_effects).alias("level")
    )
    intercepts = materialize(
        intercepts.join(star_ratings, "hotel_id", "full"), "levels"
    )
    star_class_intercepts = intercepts.groupBy("star_rating").agg(
        F.avg("level").alias("class_level")
    )
    holdout_df = join_lookup(
        features_df.filter(~snapshot.collected_before(holdout_start)),
        intercepts,
        ["hotel_id"],
    )
    log_price = (
        F.coalesce("level", "class_level", intercepts.agg(F.avg("level")).scalar())
        + shared_effects
    )
    return join_lookup(holdout_df, star_class_intercepts, ["star_rating"]).select(
        "snapshot_id",
        "nightly_price_vnd",
        F.exp(F.round(F.coalesce(log_price, F.lit(0.0)), COEFFICIENT_DIGITS)).alias(
            "predicted_price_vnd"
        ),
    )

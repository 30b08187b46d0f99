"""Estimate star ratings and cluster hotels into competitive sets from their listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import ratio
from stayhouse.models.fitting import COEFFICIENT_DIGITS, fit_linear_regression
from stayhouse.operators.medians import compute_exact_median
from stayhouse.session import run_concurrently
from stayhouse.storage.scratch import materialize

# Number of cross-validation folds used to measure the star rating model's error.
NUM_FOLDS = 4

NUM_CLUSTERS = 5
KMEANS_SEEDS = (1, 2, 3)
HOTELS_PER_TASK = 100_000

_STAR_FEATURES = ("ln(median_price_vnd)", "rating", "rating IS NULL")


@dataclass(frozen=True)
class StarEstimates:
    """Star rating estimates and their cross-validated mean absolute error (None if there are too few hotels)."""

    hotels: DataFrame
    holdout_error: float | None


def _build_hotel_profiles(snapshots: DataFrame, measure: Column) -> DataFrame:
    """Compute each priced hotel's median one-night price and mean `measure` over deduplicated snapshots."""
    price = F.when(snapshot.has_price(), F.col("discounted_price_vnd"))
    listings = snapshots.filter(snapshot.is_one_night() & snapshot.has_hotel()).select(
        "snapshot_id", "hotel_id", price.alias("price"), measure.alias("measure")
    )
    listings = materialize(listings.distinct().drop("snapshot_id"), "listings")
    means = listings.groupBy("hotel_id").agg(
        ratio(F.sum("measure"), F.count("measure")).alias("mean")
    )
    medians = compute_exact_median(listings, ["hotel_id"], "price").selectExpr(
        "hotel_id", "double(median) AS median_price_vnd"
    )
    return materialize(medians.join(means, "hotel_id"), "profiles")


def estimate_stars(snapshots: DataFrame, hotels: DataFrame) -> StarEstimates:
    """Estimate each priced hotel's star rating using only its median price and mean guest rating."""
    valid_star_rating = F.when(F.col("star_rating").between(1, 5), F.col("star_rating"))
    profiles = (
        _build_hotel_profiles(snapshots, snapshot.guest_rating())
        .withColumnRenamed("mean", "rating")
        .join(hotels.select("hotel_id", valid_star_rating.alias("label")), "hotel_id")
    )
    labelled_df = profiles.dropna(subset="label")
    fold = F.pmod(F.hash("hotel_id"), F.lit(NUM_FOLDS))
    training_sets = [
        labelled_df,
        *(
            labelled_df.filter(fold != holdout_fold)
            for holdout_fold in range(NUM_FOLDS)
        ),
    ]
    prediction, *fold_predictions = run_concurrently(
        hotels.sparkSession, _fit_star_model, training_sets
    )
    mae = labelled_df.agg(
        F.avg(F.abs(F.array(*fold_predictions)[fold] - F.col("label")))
    ).first()[0]
    estimates = profiles.select(
        "hotel_id",
        F.col("label").alias("known_stars"),
        prediction.alias("estimated_stars"),
    )
    return StarEstimates(estimates, mae)


def _fit_star_model(train_df: DataFrame) -> Column:
    prediction = fit_linear_regression(train_df, _STAR_FEATURES)
    return F.when(prediction < 1, 1.0).when(prediction > 5, 5.0).otherwise(prediction)


def cluster_competitors(
    snapshots: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each priced hotel to one of `num_clusters` clusters by k-means on log median price and sold-out share.

    Both features are standardised first. Clusters are numbered in ascending order of price.
    """
    profiles = _build_hotel_profiles(
        snapshots.filter(snapshot.is_successful()), snapshot.sold_out().cast("int")
    )
    profiles = profiles.withColumnRenamed("mean", "sold_out_share")
    features = _standardise_features(
        profiles, [F.log("median_price_vnd"), F.col("sold_out_share")]
    )
    squared_distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
            for centre in _fit_cluster_centres(profiles, features, num_clusters)
        )
    )
    return profiles.withColumn(
        "set_id",
        F.array_position(squared_distances, F.array_min(squared_distances)).cast("int"),
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    )
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats.first())
    ]


def _fit_cluster_centres(
    df: DataFrame, features: list[Column], num_clusters: int
) -> list[list[float]]:
    """Return the centres of the lowest-cost k-means run. Fixed partitioning and sorting make each seed reproducible."""
    hotel_count = df.count()
    if not hotel_count:
        return [[0.0] * len(features)]
    partitioned_df = df.repartition(
        hotel_count // HOTELS_PER_TASK + 1, "hotel_id"
    ).sortWithinPartitions("hotel_id")
    train_df = partitioned_df.select(
        array_to_vector(F.array(*features)).alias("features")
    )
    models = run_concurrently(
        df.sparkSession,
        lambda seed: KMeans(k=num_clusters, seed=seed).fit(train_df),
        KMEANS_SEEDS,
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost, COEFFICIENT_DIGITS)
    )
    return sorted(
        centre.round(COEFFICIENT_DIGITS).tolist()
        for centre in best_model.clusterCenters()
    )

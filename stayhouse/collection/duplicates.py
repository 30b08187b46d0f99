"""Detect duplicate hotels created by automatic registration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.snapshots import has_hotel
from stayhouse.functions.text import fold_name, name_key
from stayhouse.operators.components import find_connected_components
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.similarity import find_similar_id_pairs
from stayhouse.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Shorter names are often two edits apart by chance.
MIN_NAME_LENGTH = 8


def find_similar_names(
    hotels: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
    min_length: int = MIN_NAME_LENGTH,
) -> DataFrame:
    """Return hotel pairs whose names are at most `max_edits` edits apart, ignoring case, accents and punctuation."""
    names = hotels.filter(has_hotel()).select(
        "hotel_id", fold_name("hotel_name").alias("name")
    )
    pairs = find_similar_id_pairs(
        names.filter(F.length("name") >= min_length), max_edits
    )
    return pairs.toDF("hotel_id_a", "hotel_id_b", "distance")


def build_identity_clusters(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cluster hotel ids by shared links and names, returning each id's master (lowest) id and cluster size."""
    mentions = union_all(
        [
            snapshots.selectExpr(
                "hotel_id", "competitor_hotel_name AS hotel_name", "hotel_link"
            ),
            hotels.select("hotel_id", "hotel_name"),
        ]
    )
    mentions = materialize(mentions.filter(has_hotel()).distinct(), "mentions")
    match_keys = (
        mentions.withColumn("hotel_name", name_key("hotel_name"))
        .unpivot("hotel_id", ["hotel_name", "hotel_link"], "kind", "mark")
        .filter("mark <> '' AND NOT (kind = 'hotel_name' AND mark = 'unknown')")
    )
    # Link each hotel to the lowest id with the same match key to connect the group without generating all pairs.
    min_ids = match_keys.groupBy("kind", "mark").agg(F.min("hotel_id").alias("least"))
    roots = find_connected_components(
        join_lookup(match_keys, min_ids, ["kind", "mark"]).select("hotel_id", "least")
    )
    cluster_sizes = roots.groupBy(F.col("root").alias("master_hotel_id")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    master_ids = join_lookup(
        mentions.select("hotel_id").distinct(),
        roots.toDF("hotel_id", "root"),
        ["hotel_id"],
    ).selectExpr("hotel_id", "coalesce(root, hotel_id) AS master_hotel_id")
    return join_lookup(master_ids, cluster_sizes, ["master_hotel_id"]).fillna(
        {"cluster_size": 1}
    )

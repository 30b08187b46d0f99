"""An exact edit-distance self-join that avoids comparing all pairs.

Two texts are at most k edits apart only if deleting at most k characters from each makes them equal
(Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Enumerating all
deletion variants of a long text is expensive, so they are generated segment by segment, and texts are
bucketed by variant length and prefix. Single-text buckets are dropped, small buckets are verified by
comparing their full texts, and only oversized buckets are split further on the next segment.
A bucket that is still oversized once its variant is complete is compared in tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.session import get_shuffle_partitions
from stayhouse.storage.scratch import materialize

FIRST_SEGMENT_LENGTH = 12
MAX_BUCKET_SIZE = 32
TILE_SIZE = 1_000

_TILE_JOIN_KEYS = ["size", "bucket", "part_a", "part_b"]


def find_similar_texts(
    texts: DataFrame,
    max_edits: int,
    *,
    crowd: int = MAX_BUCKET_SIZE,
    first_piece: int = FIRST_SEGMENT_LENGTH,
) -> DataFrame:
    """Return all pairs `text_a < text_b` of a single-column DataFrame with Levenshtein `distance` <= `max_edits`.

    `crowd` (the maximum bucket size) and `first_piece` (the first segment's length) affect only performance.
    """
    entries = (
        texts.toDF("text")
        .dropna()
        .distinct()
        .selectExpr(
            "text",
            f"explode(sequence(0, least({max_edits}, length(text)))) AS deletions",
        )
        .selectExpr("*", "length(text) - deletions AS size", "0L AS bucket")
    )
    candidate_dfs = []
    prefix_length = 0
    segment_length = first_piece
    while True:
        extended_df = materialize(
            _extend(entries, max_edits, prefix_length, segment_length), "variants"
        )
        bucket_sizes_df = (
            extended_df.groupBy("size", "bucket")
            .agg(F.count("*").alias("texts"))
            .filter("texts > 1")
        )
        collisions_df = materialize(
            join_lookup(extended_df, bucket_sizes_df, ["size", "bucket"], "inner"),
            "variants",
        )
        prefix_length = prefix_length + segment_length
        segment_length = 2 * segment_length
        needs_split = F.expr(f"texts > {crowd} AND size > {prefix_length}")
        candidate_dfs.append(
            collisions_df.filter(~needs_split).select("size", "bucket", "text", "texts")
        )
        entries = collisions_df.filter(needs_split)
        if entries.isEmpty():
            return _verify_candidate_pairs(union_all(candidate_dfs), max_edits, crowd)


def _extend(
    entries: DataFrame, max_edits: int, prefix_length: int, segment_length: int
) -> DataFrame:
    """Extend each variant's prefix by `segment_length` characters in every way its remaining `deletions` allow."""
    no_deletion_pos = segment_length + 1
    lookahead_sql = f"substring(text, {prefix_length} + length(text) - size - deletions + 1, {segment_length} + deletions)"
    variants_df = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "text", "size"
    ).selectExpr(
        "text", "size", "bucket", "deletions", f"{lookahead_sql} AS ahead", "1 AS place"
    )
    for _ in range(max_edits):
        deletion_positions = F.expr(
            f"explode(sequence(IF(deletions > 0, place, {no_deletion_pos}), {no_deletion_pos}))"
        )
        variants_df = (
            variants_df.withColumn("place", deletion_positions)
            .filter(f"place = {no_deletion_pos} OR place <= length(ahead)")
            .withColumns(
                {
                    "ahead": F.expr("overlay(ahead, '', place, 1)"),
                    "deletions": F.expr(f"deletions - int(place < {no_deletion_pos})"),
                }
            )
        )
    bucket = F.expr(f"xxhash64(bucket, left(ahead, {segment_length})) AS bucket")
    return variants_df.groupBy("text", "size", bucket).agg(
        F.max("deletions").alias("deletions")
    )


def _tiled(entries: DataFrame, crowd: int, side: str, other: str) -> DataFrame:
    """Build one side of the self-join. Buckets are salted into parts of about `crowd` texts, one tile per pair of parts."""
    num_parts_sql = f"ceil(texts / {crowd})"
    salted_df = entries.selectExpr(
        "size",
        "bucket",
        f"text AS text_{side}",
        f"pmod(xxhash64(text), {num_parts_sql}) AS part_{side}",
        f"explode(sequence(0L, {num_parts_sql} - 1)) AS part_{other}",
    )
    return salted_df.repartition(
        get_shuffle_partitions(entries.sparkSession), *_TILE_JOIN_KEYS
    )


def _verify_candidate_pairs(
    entries: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    return (
        _tiled(entries, crowd, "a", "b")
        .join(_tiled(entries, crowd, "b", "a"), _TILE_JOIN_KEYS)
        .filter("text_a < text_b")
        .select(
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def find_similar_id_pairs(
    df: DataFrame, max_edits: int, *, tile: int = TILE_SIZE
) -> DataFrame:
    """Given (unique id, text) rows, return all pairs `id_a < id_b` whose texts are within `max_edits`.

    Texts are deduplicated before the search. Each text's ids are salted into tiles of about `tile` ids,
    so the many pairs of a frequent text are spread across tasks.
    """
    df = df.toDF("id", "text")
    texts_df = materialize(
        df.groupBy("text").agg(F.expr(f"ceil(count(*) / {tile}) AS tiles")), "texts"
    )
    salted_ids_df = join_lookup(df, texts_df, ["text"]).selectExpr(
        "id", "text", "pmod(xxhash64(id), tiles) AS tile"
    )
    tiles_df = texts_df.selectExpr("text", "explode(sequence(0, tiles - 1)) AS tile")
    exact_matches_df = texts_df.selectExpr(
        "text AS text_a", "text AS text_b", "0 AS distance"
    )

    def suffix_columns(input_df: DataFrame, suffix: str) -> DataFrame:
        return input_df.toDF(*(f"{name}_{suffix}" for name in input_df.columns))

    return (
        union_all(
            [find_similar_texts(texts_df.select("text"), max_edits), exact_matches_df]
        )
        .join(suffix_columns(tiles_df, "a"), "text_a")
        .join(suffix_columns(tiles_df, "b"), "text_b")
        .repartition(get_shuffle_partitions(df.sparkSession), "text_a", "tile_a")
        .join(suffix_columns(salted_ids_df, "a"), ["text_a", "tile_a"])
        .join(suffix_columns(salted_ids_df, "b"), ["text_b", "tile_b"])
        .filter("distance > 0 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "distance"
        )
    )

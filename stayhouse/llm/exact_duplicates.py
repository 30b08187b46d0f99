"""Exact deduplication by progressive candidate filtering, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.llm.corpus import (
    normalize_documents,
    prefilter_by_ids,
    restore_null_id,
    store,
)
from stayhouse.llm.groups import in_shared_groups

ASCII_WHITESPACE = "\t\n\v\f\r "
PREFIX_BYTES = 256


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, the `keep_id` and `group_size` of its duplicate group, and a `kept` flag.

    Reads `doc_id` and `text`. Texts are duplicates if they are identical after `normalize`. Each group
    keeps the longest original text, with ties broken by the lowest ID. One scan computes each text's
    length and prefix hash. Documents with a unique length are ruled out first, then those with a unique
    prefix. Only the remaining candidates are hashed in full, map-side, so texts are never shuffled.

    Null texts are treated as empty, and all empty texts are duplicates. Rows with the same ID are
    deduplicated by keeping the maximum text; a null ID sorts last. Empty input gives an empty result.
    """
    texts = normalize_documents(docs)
    normalized_text = normalize(F.col("text")).cast("binary").alias("normal")
    fingerprints = store(
        texts.select(
            "doc_id", F.length("text").alias("characters"), normalized_text
        ).select(
            "doc_id",
            "characters",
            F.length("normal").alias("length"),
            F.xxhash64(F.substring("normal", 1, prefix_bytes)).alias("prefix"),
        ),
        "outlines",
    )
    same_length = store(
        in_shared_groups(fingerprints, ["length"]).drop("group_size"), "same-length"
    )
    same_prefix = in_shared_groups(same_length, ["length", "prefix"])
    same_prefix = store(same_prefix.select("doc_id", "characters"), "same-prefix")

    digests = prefilter_by_ids(texts, same_prefix).select(
        "doc_id", F.unhex(F.sha2(normalized_text, 256)).alias("digest")
    )
    candidates = store(digests.join(same_prefix, "doc_id"), "digests")
    keep_id = F.min_by("doc_id", F.struct(-F.col("characters"), "doc_id")).alias(
        "keep_id"
    )
    duplicates = in_shared_groups(candidates, ["digest"], keep_id)
    return (
        fingerprints.select("doc_id")
        .join(duplicates, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .select(
            restore_null_id(),
            restore_null_id("keep_id"),
            "group_size",
            F.expr("doc_id = keep_id AS kept"),
        )
    )

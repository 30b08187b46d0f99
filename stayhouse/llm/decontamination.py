"""Detect benchmark contamination: documents that contain exact or near-exact copies of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayhouse.llm.batches import rebatch_by_bytes
from stayhouse.llm.cgk import ItemIndex
from stayhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    normalize_documents,
    restore_null_id,
    store,
    text_or_empty,
)
from stayhouse.llm.words import WordSplitter
from stayhouse.operators.joins import union_all
from stayhouse.session import create_empty_df

EDIT_RATE = 0.1
TARGET_RECALL = 0.95
BLOCK_CHARACTERS = 2**21

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, distance bigint"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and their minimum `distance` per document.

    Reads `doc_id` and `text` from `docs`, and `item_id` and `text` from `benchmark`. A document matches an
    item of n words if one of its spans is within a word-level edit distance of n * `edit_rate`, ignoring
    case and punctuation. Every window of every document is embedded and looked up in an index (see `cgk`),
    and every candidate is verified exactly, so there are no false positives. Exact copies are always
    found, and copies at the maximum edit distance are found with a recall of `target_recall`.

    The benchmark is indexed in blocks of `block_characters` to bound the data sent to each task.
    Each block requires one scan of the corpus. Texts are never shuffled.

    Texts with no words, including nulls, never match on either side. Duplicate items are listed once,
    and a null item ID is listed last, as null. Rows with the same document ID, including null, are
    deduplicated by keeping the maximum text. If the benchmark is empty, no document is contaminated.
    """
    if not (0 <= edit_rate < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "edit_rate must be from 0 to below 0.5, and target_recall between 0 and 1"
        )
    texts = normalize_documents(docs)
    block_matches = [
        store(_find_matches(texts, block, edit_rate, target_recall), "leaks")
        for block in _iter_benchmark_blocks(benchmark, block_characters)
    ]
    matches_by_doc = (
        union_all([create_empty_df(docs.sparkSession, _MATCH_SCHEMA), *block_matches])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("distance"),
        )
    )
    item_ids = F.transform(
        F.coalesce("item_ids", F.array()),
        lambda item_id: F.when(item_id != NULL_ID_SENTINEL, item_id),
    )
    return (
        texts.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            restore_null_id(),
            F.expr("distance IS NOT NULL AS contaminated"),
            item_ids.alias("item_ids"),
            "distance",
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    """Yield blocks of benchmark items in sorted order, so results don't depend on the input partitioning."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "item_id"
        ),
        text_or_empty(),
    )
    block, block_size = [], 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        if block and block_size + len(item.text) > block_characters:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += len(item.text) + 1
    if block:
        yield block


def _find_matches(
    texts: DataFrame, items: list[Row], edit_rate: float, target_recall: float
) -> DataFrame:
    splitter = WordSplitter(fold_case=True, punctuation="drop")
    index = ItemIndex(splitter([item.text for item in items]), edit_rate, target_recall)
    item_ids = np.array([item.item_id for item in items], np.int64)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            matches = list(index.matches(splitter(batch["text"].to_pylist())))
            row_indices, item_indices, distances = (
                np.array(matches, np.int64).reshape(-1, 3).T
            )
            doc_ids = batch["doc_id"].take(row_indices)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "item_id": item_ids[item_indices],
                    "distance": distances,
                }
            )

    return texts.mapInArrow(match_batches, _MATCH_SCHEMA)

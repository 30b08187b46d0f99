"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing `labels`
and `benchmark`. Filtering stages return the retained rows unchanged and preserve all input columns,
regardless of their names. All stages treat null text as empty and return no rows for empty input.
Rows with the same id (including null) are deduplicated, keeping the one whose text sorts last.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayhouse.llm import queries
from stayhouse.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    store,
    store_and_drop_intermediates,
    exclude_by_ids,
)
from stayhouse.llm.decontamination import find_contamination
from stayhouse.llm.exact_duplicates import find_exact_duplicates
from stayhouse.llm.near_duplicates import find_near_duplicates
from stayhouse.llm.quality import classify_quality
from stayhouse.session import build_session


def _exclude_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Filter out rejected documents, persisting only their ids and avoiding a shuffle of the retained text."""
    rejected_ids = store_and_drop_intermediates(
        docs.sparkSession, lambda: find_rejected().select("doc_id"), "rejected"
    )
    return exclude_by_ids(deduplicate_by_id(docs), rejected_ids)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds the threshold for their language."""
    return _exclude_rejected(
        docs,
        lambda: classify_quality(docs, queries.trusted_ids(spark, sf_dir)).filter(
            "NOT keep"
        ),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return _exclude_rejected(
        docs, lambda: find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return _exclude_rejected(
        docs, lambda: find_near_duplicates(docs).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        docs, lambda: find_contamination(docs, benchmark).filter("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return queries.encoded_with_digests(deduplicate_by_id(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a dataset's documents into token ids for training."
    )
    parser.add_argument(
        "dataset",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)


if __name__ == "__main__":
    main()

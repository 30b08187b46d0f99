"""Queries that run the corpus operators on a dataset's tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayhouse.llm import bpe, personal_data
from stayhouse.llm.boilerplate import (
    drop_boilerplate_lines,
    extract_host,
    extract_visible_text,
)
from stayhouse.llm.corpus import (
    normalize_documents,
    read_corpus_table,
    restore_null_id,
    text_or_empty,
)
from stayhouse.llm.decontamination import find_contamination
from stayhouse.llm.exact_duplicates import find_exact_duplicates, without_white_space
from stayhouse.llm.near_duplicates import find_near_duplicates
from stayhouse.llm.quality import classify_quality
from stayhouse.llm.sharding import assign_shards
from stayhouse.llm.token_counts import count_tokens
from stayhouse.llm.vocabularies import get_tokenizer_path
from stayhouse.operators.joins import join_lookup
from stayhouse.session import ensure_min_partitions

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
RANK_FILE = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard (out of 40) and a slot, and include a checksum of its text.

    `law` is the balancing strategy: shards are of near-equal size in bytes. Adding a shard would move
    every shard boundary, so `grown_shard` is always null.
    """
    docs = documents(spark, data_dir).withColumn("text_crc32", F.crc32(text_or_empty()))
    assignments = assign_shards(
        docs, SHARD_DIMENSIONS, shards=NUM_SHARDS, carry=["text_crc32"]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace, and their shared digest."""
    docs = documents(spark, data_dir)
    digest = F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")
    digests = normalize_documents(docs).select(restore_null_id(), digest)
    return join_lookup(find_exact_duplicates(docs), digests, ["doc_id"], "inner")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on the trusted documents, and whether to keep it."""
    return classify_quality(documents(spark, data_dir), trusted_ids(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP address, card and phone spans."""
    kinds = [recognizer.kind for recognizer in personal_data.CONTEXT_FREE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return personal_data.find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def encoded_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return bpe.encode(
        docs, get_tokenizer_path(RANK_FILE, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded bytes."""
    return encoded_with_digests(ensure_min_partitions(documents(spark, data_dir))).drop(
        "token_ids"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, dropping lines that appear on more than 10% of its host's pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate_lines(pages).withColumnRenamed("doc_id", "page_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        ensure_min_partitions(documents(spark, data_dir)),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, allowing up to one word edit per ten words."""
    return find_contamination(
        documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )

"""Check the built-in corpus queries against reference implementations on a realistic dataset."""

import hashlib
import re
import struct
import zlib
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

from stayhouse.llm import queries
from stayhouse.llm.vocabularies import get_tokenizer_path
from tests.llm.support import collect_by_id
from tests.llm.test_near_duplicates import brute_force_clusters, compute_shingle_weights
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_sharding import group_rows_by_shard
from tests.llm.test_tokens import build_tiktoken_encoding
from tests.support.tables import get_sample_dataset_dir, collect_sorted_tuples


@pytest.fixture(scope="module")
def corpus_dir():
    return get_sample_dataset_dir("sf0.01")


def read_column_by_id(corpus_dir, table_name, column):
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {
        doc_id: text or ""
        for doc_id, text in sorted(
            read_column_by_id(corpus_dir, "documents", "text").items()
        )
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_document_shards(spark, corpus_dir, texts):
    shards = group_rows_by_shard(queries.document_shards(spark, corpus_dir))
    actual = sorted(
        (row.doc_id, row["size"], row.text_crc32)
        for rows in shards.values()
        for row in rows
    )
    assert actual == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    shard_sizes = [sum(row["size"] for row in shards[shard]) for shard in range(40)]
    assert max(abs(size - sum(shard_sizes) / 40) for size in shard_sizes) <= max(
        size for _, size, _ in actual
    )


def test_near_duplicate_classes(spark, corpus_dir, texts):
    doc_ids = list(texts)
    shingle_sets = [
        set(map(hash, compute_shingle_weights(text))) for text in texts.values()
    ]
    clusters = brute_force_clusters(
        list(texts.values()),
        lambda i, j: 4 * len(shingle_sets[i] & shingle_sets[j]) > len(shingle_sets[i]),
    )
    assert collect_sorted_tuples(queries.near_duplicate_classes(spark, corpus_dir)) == [
        (doc_ids[index], doc_ids[min_index], index == min_index)
        for index, min_index in clusters.items()
    ]


def test_exact_duplicate_groups(spark, corpus_dir):
    reference_sql = (
        files("stayhouse.llm") / "sql" / "exact_duplicate_groups.sql"
    ).read_text()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        assert collect_sorted_tuples(
            queries.exact_duplicate_groups(spark, corpus_dir)
        ) == sorted(conn.sql(reference_sql).fetchall())


def test_perplexity_verdicts(spark, corpus_dir):
    results = collect_by_id(queries.perplexity_verdicts(spark, corpus_dir))
    labels = read_column_by_id(corpus_dir, "labels", "quality")
    bad_keep_flags, good_keep_flags = (
        [
            results[doc_id].keep
            for doc_id, label in labels.items()
            if label == target_label
        ]
        for target_label in (0, 1)
    )
    assert sum(good_keep_flags) >= 0.98 * len(good_keep_flags) and sum(
        bad_keep_flags
    ) <= 0.3 * len(bad_keep_flags)


def test_personal_data_spans(spark, corpus_dir, texts):
    results = collect_by_id(queries.personal_data_spans(spark, corpus_dir))
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert tuple(results[doc_id]) == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()),
            serialized_spans,
        )


def test_bpe_round_trip(spark, corpus_dir, texts):
    encoded = build_tiktoken_encoding().encode_ordinary_batch(list(texts.values()))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text.encode()),
        )
        for (doc_id, text), token_ids in zip(texts.items(), encoded)
    ]


def test_pages_without_boilerplate(spark, corpus_dir):
    pages = queries.pages_without_boilerplate(spark, corpus_dir).collect()
    assert sorted(page.page_id for page in pages) == sorted(
        read_column_by_id(corpus_dir, "pages", "url")
    )
    assert all(
        len(page.text.split("\n")) == page.n_lines - page.n_dropped
        for page in pages
        if page.text
    )
    assert not any("</" in page.text for page in pages)


def test_document_token_counts(spark, corpus_dir, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    assert collect_sorted_tuples(queries.document_token_counts(spark, corpus_dir)) == [
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 4096)
        for (doc_id, text), token_ids in zip(
            texts.items(), tokenizer.encode(list(texts.values()))
        )
    ]


def test_benchmark_contamination(spark, corpus_dir, texts):
    def normalize_text(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.lower())))

    items = {
        item_id: normalize_text(text)
        for item_id, text in sorted(
            read_column_by_id(corpus_dir, "benchmark", "text").items()
        )
    }
    expected_item_ids = {
        doc_id: [item_id for item_id in items if items[item_id] in normalized_text]
        for doc_id, normalized_text in zip(texts, map(normalize_text, texts.values()))
    }
    assert any(expected_item_ids.values())
    results = collect_by_id(queries.benchmark_contamination(spark, corpus_dir))
    assert {
        doc_id: row.item_ids for doc_id, row in results.items()
    } == expected_item_ids

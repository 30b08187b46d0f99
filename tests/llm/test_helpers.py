import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayhouse.llm import corpus
from stayhouse.llm.batches import ROW_OVERHEAD_BYTES, rebatch_by_bytes
from stayhouse.llm.groups import in_shared_groups
from stayhouse.llm.words import WordSplitter
from stayhouse.operators import joins
from stayhouse.session import configured
from stayhouse.storage import paths
from tests.llm.support import documents, generate_text
from tests.support.tables import collect_sorted_tuples

SPLITTERS = {
    r"中|[^\s中]+": WordSplitter(fold_case=True, punctuation="attach"),
    r"中|[^\W中]+|[,!—]+": WordSplitter(fold_case=True, punctuation="separate"),
    r"中|[^\W中]+": WordSplitter(fold_case=True, punctuation="drop"),
}


@pytest.mark.parametrize("pattern", SPLITTERS, ids=["attach", "separate", "drop"])
@given(texts=st.lists(st.text("abÉé1,!—中 \n\xa0", max_size=30), max_size=6))
def test_hashes_map_one_to_one_to_words(pattern, texts):
    words = SPLITTERS[pattern](texts)
    expected = [re.findall(pattern, text.lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_splitting_long_text_matches_splitting_its_parts():
    parts = [generate_text(seed, 20_000) for seed in range(3)] + ["x" * 200_000, "end"]
    splitter = WordSplitter(fold_case=False, punctuation="attach")
    assert splitter([" ".join(parts)]).hashes.tolist() == [
        word_hash for part in parts for word_hash in splitter([part]).hashes
    ]


@given(st.lists(st.integers(0, 3000), max_size=20))
def test_rebatching_preserves_rows_and_respects_byte_limit(sizes):
    texts = ["x" * size for size in sizes]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": pa.array(texts, "string")})], 2000
        )
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) == 1 or sum(len(text) + ROW_OVERHEAD_BYTES for text in batch) <= 2000
        for batch in batches
    )


@pytest.mark.parametrize(
    "sieve_words", [1, joins.SIEVE_WORDS], ids=["saturated", "sparse"]
)
def test_filtering_and_excluding_by_id_are_exact(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    docs = documents(
        spark, [(None, "none"), *((doc_id, "text") for doc_id in range(300))]
    )
    selected_ids = [None, *range(0, 300, 3)]
    ids_df = documents(spark, [(doc_id, None) for doc_id in [*selected_ids, 3, 999]])
    assert collect_sorted_tuples(corpus.filter_by_ids(docs, ids_df), "doc_id") == [
        (doc_id,) for doc_id in selected_ids
    ]
    assert collect_sorted_tuples(corpus.exclude_by_ids(docs, ids_df), "doc_id") == [
        (doc_id,) for doc_id in range(300) if doc_id % 3
    ]
    assert (
        corpus.filter_by_ids(docs, ids_df).dtypes
        == corpus.exclude_by_ids(docs, ids_df).dtypes
        == docs.dtypes
    )


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, "b"), (1, None), (None, "c"), (None, "d"), (2, None)],
    )
    deduplicated_df = corpus.deduplicate_by_id(
        docs.withColumn("tags", F.create_map(F.lit("key"), "text"))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "tags.key") == [
        (None, "d", "d"),
        (1, "b", "b"),
        (2, None, None),
    ]


def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id < 8000, NULL, id) AS key"
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        shared_key_df = in_shared_groups(skewed_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = shared_key_df.groupBy("task", "group_size").count().collect()
    assert {row.group_size for row in partition_counts} == {8000}
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 2400


def test_temporary_files_are_deleted_but_derived_data_persists(spark):
    with corpus.stored_briefly(spark.range(3), "numbers") as numbers_df:
        files = numbers_df.inputFiles()
        doubled_df = corpus.store(numbers_df.selectExpr("2 * id AS id"), "doubled")
    assert files and not any(paths.exists(spark, file) for file in files)
    assert collect_sorted_tuples(doubled_df) == [(0,), (2,), (4,)]

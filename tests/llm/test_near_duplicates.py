import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayhouse.llm import near_duplicates, probminhash
from stayhouse.llm.near_duplicates import NearDuplicateSettings, find_near_duplicates
from stayhouse.llm.words import WordSplitter
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

SPLITTER = WordSplitter(fold_case=True, punctuation="attach")


def compute_shingle_weights(text, width=5):
    words = text.casefold().split()
    counts = Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    """Compute probability Jaccard similarity from its definition, grouping elements with equal weight pairs."""
    weight_pair_counts = Counter(
        (x.get(element, 0), y.get(element, 0)) for element in x.keys() | y.keys()
    )
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pair_counts.items()
        )
        for (x_i, y_i), count_i in weight_pair_counts.items()
        if x_i and y_i
    )


def brute_force_clusters(texts, is_candidate_pair=lambda i, j: True):
    shingle_sets, labels = [compute_shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            is_candidate_pair(i, j)
            and probability_jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8 - 1e-9
        ):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return dict(enumerate(labels))


@given(
    st.lists(
        st.lists(st.sampled_from("abc"), max_size=25).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    shingle_sets = probminhash.build_weighted_shingles(SPLITTER(texts), 2)
    bounds = probminhash.similarity_upper_bounds(shingle_sets)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            compute_shingle_weights(texts[i], 2), compute_shingle_weights(texts[j], 2)
        )
        assert probminhash.similarity(shingle_sets, i, j) == pytest.approx(expected)
        assert bounds[i, j] >= expected - 1e-5


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 500 + "b c", "a b c"),
        ("a", "a b"),
        (generate_text(1, 3000), apply_random_edits(generate_text(1, 3000), 2, 900)),
    ],
    ids=["same-words-other-weights", "tiny", "long"],
)
def test_signature_match_rate_approximates_similarity(texts):
    left, right = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(SPLITTER(texts), 1), 8192
    )
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard(*(compute_shingle_weights(text, 1) for text in texts)),
        abs=0.02,
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", generate_text(1, 40), generate_text(2, 5000)]
    batch_signatures = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(SPLITTER(texts), 5), 64
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            probminhash.compute_signatures(
                probminhash.build_weighted_shingles(SPLITTER([text]), 5), 64
            )
            == signature
        ).all()


def test_clusters_match_brute_force_comparison(spark):
    texts = [
        apply_random_edits(generate_text(base, 150), 10 * base + copy, copy)
        for base in range(8)
        for copy in range(7)
    ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], step, 2))
    threshold_text = " ".join(f"w{i}" for i in range(14))
    texts += [
        texts[3],
        texts[3].upper(),
        threshold_text,
        threshold_text.rsplit(" ", 2)[0],
        "two words",
        "Two\nwords",
        "two",
    ]
    texts += [
        generate_text(99, 60_000),
        apply_random_edits(generate_text(99, 60_000), 1, 300),
        "",
        " \n",
    ]
    expected = brute_force_clusters(texts) | {None: 0, 500: texts.index("")}
    assert (
        expected[67] == expected[56]
        and probability_jaccard(
            compute_shingle_weights(texts[67]), compute_shingle_weights(texts[56])
        )
        < 0.5
    )

    results = collect_by_id(
        find_near_duplicates(
            documents(
                spark, [*enumerate(texts), (0, texts[0]), (None, texts[0]), (500, None)]
            )
        )
    )
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        expected.values()
    )


def test_oversized_bucket_preserves_edges_across_chunks(spark):
    base_text = generate_text(5, 200)
    dissimilar_texts = [apply_random_edits(base_text, seed, 7) for seed in range(20)]
    texts = [
        *dissimilar_texts,
        *(apply_random_edits(text, 50, 1) for text in dissimilar_texts),
        *(apply_random_edits(base_text, seed, 1) for seed in range(60, 90)),
    ]
    settings = NearDuplicateSettings(bands=1, band_size=1, chunk_documents=4)
    bucket_keys = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(SPLITTER(texts), 5), 1
    )[:, 0].tolist()
    assert max(Counter(bucket_keys).values()) > 10 * settings.chunk_documents

    results = collect_by_id(
        find_near_duplicates(documents(spark, enumerate(texts)), settings)
    )
    expected = brute_force_clusters(
        texts, lambda i, j: bucket_keys[i] == bucket_keys[j]
    )
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected


def capture_step_inputs(monkeypatch, step_name):
    """Spy on a `near_duplicates` function and return a list that collects each call's first DataFrame argument."""
    input_dfs = []
    original_step = getattr(near_duplicates, step_name)
    monkeypatch.setattr(
        near_duplicates,
        step_name,
        lambda df, *args: input_dfs.append(df) or original_step(df, *args),
    )
    return input_dfs


def test_group_sizes_are_computed_only_for_duplicate_band_keys(spark, monkeypatch):
    grouping_inputs = capture_step_inputs(monkeypatch, "in_shared_groups")
    texts = [generate_text(seed, 200) for seed in range(20)]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, apply_random_edits(texts[0], 1, 1)),
        (20, None),
        (21, ""),
    ]
    results = collect_by_id(find_near_duplicates(documents(spark, rows)))
    assert {
        doc_id: row.class_id for doc_id, row in results.items() if not row.kept
    } == {None: 0, 21: 20}
    assert len(results) == 23
    assert set(Counter(row.key for row in grouping_inputs[-1].collect()).values()) == {
        2
    }


@pytest.mark.parametrize("room", [512, 6])
def test_packing_buckets_into_tiles_respects_capacity_and_adds_no_edges(
    spark, monkeypatch, room
):
    verification_inputs = capture_step_inputs(monkeypatch, "_verified_links")
    texts = [
        apply_random_edits(generate_text(base, 150), 10 * base + copy, 1 + copy % 3)
        for base in range(8)
        for copy in range(9)
    ]
    signatures = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(SPLITTER(texts), 5), 32
    )
    band_keys = [
        set(row) for row in probminhash.compute_band_keys(signatures, 4).tolist()
    ]

    settings = NearDuplicateSettings(bands=4, chunk_documents=room)
    results = collect_by_id(
        find_near_duplicates(documents(spark, enumerate(texts)), settings)
    )
    expected = brute_force_clusters(texts, lambda i, j: band_keys[i] & band_keys[j])
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected
    rows = verification_inputs[0].collect()
    tile_sizes = Counter(row.tile for row in rows)
    multi_bucket_tiles = {row.tile for row in rows if len(row.buckets) > 1}
    assert multi_bucket_tiles and all(
        tile_sizes[tile] <= room for tile in multi_bucket_tiles
    )


def test_duplicates_in_same_tile_are_linked_only_if_they_share_a_bucket(spark):
    rows = [(0, 1, [10, 11], 1), (0, 2, [12], 2), (0, 3, [11], 3)]
    tiles_df = spark.createDataFrame(
        rows, "tile bigint, doc_id bigint, buckets array<bigint>, known_class bigint"
    )
    docs = documents(spark, [(doc_id, generate_text(1, 50)) for doc_id in (1, 2, 3)])
    edges = near_duplicates._verified_links(
        tiles_df, docs, NearDuplicateSettings()
    ).collect()
    assert [sorted(edge) for edge in edges] == [[1, 3]]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []

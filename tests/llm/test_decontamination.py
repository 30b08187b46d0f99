import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayhouse.llm.cgk import ItemIndex, substring_edit_distance
from stayhouse.llm.decontamination import find_contamination
from stayhouse.llm.words import WordSplitter
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

SPLITTER = WordSplitter(fold_case=True, punctuation="drop")


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_finds_exact_matches_of_any_length_at_any_offset():
    items = [
        " ".join(f"w{length}x{i}" for i in range(length))
        for length in [*range(1, 70), 500]
    ]
    texts = [
        f"{generate_text(offset, offset)} {item}"
        for item in items
        for offset in range(13)
    ]
    matches = set(ItemIndex(SPLITTER(items), 0.1, 0.95).matches(SPLITTER(texts)))
    assert matches == {(i, i // 13, 0) for i in range(len(texts))}


@pytest.mark.parametrize("edit_rate, target_recall", [(0.1, 0.95), (0.2, 0.9)])
def test_meets_target_recall_without_false_positives(edit_rate, target_recall):
    items = [generate_text(seed, 14 + seed) for seed in range(60)]
    max_edits = [int(len(item.split()) * edit_rate + 1e-9) for item in items]
    texts = [
        f"{generate_text(-seed, seed % 17)} {apply_random_edits(items[seed % 60], seed, max_edits[seed % 60] + 4 * (seed >= 900))} kaka"
        for seed in range(1020)
    ]
    index = ItemIndex(SPLITTER(items), edit_rate, target_recall)
    matches = {
        (text_idx, item_idx): distance
        for text_idx, item_idx, distance in index.matches(SPLITTER(texts))
    }
    for (text_idx, item_idx), distance in matches.items():
        assert (
            distance
            == reference_edit_distance(items[item_idx].split(), texts[text_idx].split())
            <= max_edits[item_idx]
        )
    assert sum((i, i % 60) in matches for i in range(900)) >= target_recall * 900


def test_edge_case_documents_with_benchmark_split_into_blocks(spark):
    item_a = generate_text(1, 30)
    item_b = generate_text(2, 45)
    item_c = generate_text(3, 20)
    benchmark_df = make_items_df(
        spark,
        [(7, item_a), (7, item_a), (8, item_b), (None, item_c), (9, None), (10, "?!")],
    )
    midpoint = len(item_a) // 2
    rows = [
        (1, f"{generate_text(4, 200_000)}\n{item_a}"),
        (2, re.sub(" ", ",\n", f"{item_b} {item_a}".upper())),
        *[(3, " ".join([*item_b.split()[:-1], "changed"]))] * 2,
        *(
            (4, item_a[:midpoint]),
            (5, item_a[midpoint:]),
            (6, None),
            (7, ""),
            (8, generate_text(5, 300)),
        ),
        (None, f"{item_c} {item_b}"),
    ]
    actual = collect_by_id(
        find_contamination(documents(spark, rows), benchmark_df, block_characters=400)
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        1: (True, [7], 0),
        2: (True, [7, 8], 0),
        3: (True, [8], 1),
        None: (True, [8, None], 0),
        **dict.fromkeys(range(4, 9), (False, [], None)),
    }


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_items_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    [row] = find_contamination(
        documents(spark, [(1, "a b")]), make_items_df(spark, [])
    ).collect()
    assert not row.contaminated

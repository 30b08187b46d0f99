from pyspark.sql import functions as F

from stayhouse.llm import exact_duplicates
from stayhouse.llm.exact_duplicates import find_exact_duplicates
from tests.llm.support import documents
from tests.support.tables import collect_sorted_tuples


def test_groups_duplicates_and_keeps_one_row_per_group(spark):
    long_text = "word " * 300_000
    docs = documents(
        spark,
        [
            *(
                (1, "a b"),
                (2, " a\t\r\n\v\fb"),
                (3, "ab      "),
                (3, "ab      "),
                (None, "a      b"),
            ),
            *((4, "a\xa0b"), (5, "A b"), (6, None), (7, ""), (8, " ")),
            *((9, long_text + "x"), (10, long_text + "y"), (11, long_text + " y")),
        ],
    )
    assert collect_sorted_tuples(find_exact_duplicates(docs)) == [
        *((None, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False)),
        *(
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
        ),
        *((9, 9, 1, True), (10, 11, 2, False), (11, 11, 2, True)),
    ]


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark, monkeypatch):
    stored_dfs = {}
    original_store = exact_duplicates.store
    monkeypatch.setattr(
        exact_duplicates,
        "store",
        lambda df, label: stored_dfs.setdefault(label, original_store(df, label)),
    )
    docs = documents(spark, enumerate(["alone", "AAxx", "aaxx", "aayy", "bbxx"]))
    groups_df = find_exact_duplicates(docs, normalize=F.lower, prefix_bytes=2)
    assert collect_sorted_tuples(stored_dfs["same-length"], "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(stored_dfs["digests"], "doc_id") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(groups_df.filter("NOT kept"), "doc_id", "keep_id") == [
        (2, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

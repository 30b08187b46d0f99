import base64
import random
import struct

import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stayhouse.llm import bpe
from stayhouse.llm.token_counts import count_tokens
from stayhouse.llm.vocabularies import get_tokenizer_path
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support.tables import collect_sorted_tuples

RANK_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [
    "the",
    "it's",
    "'ll",
    "42",
    "<s>",
    "<|endoftext|>",
    "  ",
    *" \n\t\r\x1c\x85\xa0.,'!é中。😀▁\0²",
]


def build_tiktoken_encoding():
    entries = map(bytes.split, get_tokenizer_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def whole():
    return build_tiktoken_encoding()


@pytest.fixture(scope="module")
def piecewise():
    """Return a tokenizer that splits its input at every boundary it considers safe."""
    return bpe.BpeTokenizer(
        get_tokenizer_path(RANK_FILE).read_bytes(), piece_characters=1
    )


@settings(max_examples=500, deadline=None)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)
)
def test_chunked_encoding_matches_tiktoken(whole, piecewise, text):
    ids = piecewise.encode(text)
    assert ids.tolist() == whole.encode_ordinary(text)
    assert piecewise.decode(ids) == text.encode()


def test_encodes_long_whitespace_runs(whole, piecewise):
    for text in (
        "a" + "\n" * 3001 + "b",
        "\n" * 3000,
        "a" + "\n\n " * 1000 + "b c",
        " " * 1025 + "b" * 1025,
    ):
        assert piecewise.encode(text).tolist() == whole.encode_ordinary(text)
    too_long_for_tiktoken = "\n" * 1_200_001 + "x"
    assert piecewise.encode(too_long_for_tiktoken).tolist() == (
        whole.encode_ordinary("\n\n") * 600_000 + whole.encode_ordinary("\nx")
    )


def test_edge_case_rows_round_trip(spark, whole):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|> 😀"),
        (3, "<|endoftext|> 😀"),
        (4, generate_text(1, 200_000)),
    ]
    round_trip_df = bpe.encode(
        documents(spark, rows), get_tokenizer_path(RANK_FILE), round_trip=True
    )
    expected = [
        (doc_id, whole.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(round_trip_df) == [
        (doc_id, len(ids), ids, struct.pack(f"<{len(ids)}I", *ids), raw)
        for doc_id, ids, raw in expected
    ]
    encoded_df = bpe.encode(documents(spark, rows), get_tokenizer_path(RANK_FILE))
    assert collect_sorted_tuples(
        bpe.decode(encoded_df, get_tokenizer_path(RANK_FILE))
    ) == [(doc_id, raw) for doc_id, _, raw in expected]


def test_decode_returns_raw_bytes_or_null(spark, whole):
    partial_char_ids = whole.encode_ordinary("😀")[:1]
    rows = list(enumerate([partial_char_ids, [], None, [1, None], [99_999], [-1]]))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"),
        get_tokenizer_path(RANK_FILE),
    )
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([b"\xf0\x9f\x98", b"", None, None, None, None])
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(9)
    path = get_tokenizer_path(name)
    texts = [
        "".join(
            rng.choices([*EDGE_CASE_FRAGMENTS, " ", " ", " of"], k=rng.randrange(30))
        )
        for _ in range(2000)
    ]
    texts += [generate_text(2, 30_000), "x" * 5000]
    if path.suffix == ".model":
        expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
            texts
        )
    else:
        expected = tokenizers.Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    actual = collect_by_id(
        count_tokens(
            documents(spark, enumerate(texts)),
            path,
            batch_bytes=500,
            piece_characters=1,
        )
    )
    assert [tuple(actual[doc_id])[1:] for doc_id in range(len(texts))] == [
        (len(text.encode()), len(tokens)) for text, tokens in zip(texts, expected)
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    docs_df = documents(spark, [(None, "a"), (1, None), (2, ""), (3, "é"), (3, "é")])
    counts_df = count_tokens(docs_df, get_tokenizer_path("piece_bpe_32k.model"))
    assert collect_sorted_tuples(counts_df) == [
        (None, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 1),
        (3, 2, 1),
    ]
    with pytest.raises(ValueError):
        count_tokens(docs_df, get_tokenizer_path(RANK_FILE))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    ranks_path = get_tokenizer_path(RANK_FILE)
    assert bpe.decode(bpe.encode(empty_df, ranks_path), ranks_path).collect() == []
    assert (
        count_tokens(empty_df, get_tokenizer_path("piece_bpe_32k.model")).collect()
        == []
    )

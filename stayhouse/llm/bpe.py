"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import WHITESPACE
from stayhouse.llm.batches import (
    rebatch_by_bytes,
    sizes_to_offsets,
    split_at_boundaries,
)
from stayhouse.llm.corpus import text_or_empty

# GPT-2 pre-tokenizer pattern. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 2**14

# A pre-tokenizer match always ends where whitespace begins and where punctuation follows a letter or digit.
_SAFE_BOUNDARY = re.compile(
    f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])|(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])(?=[!-/:-@\u3001\u3002\uff0c])"
)
_LONG_WHITESPACE_LENGTH = 1024
_LONG_WHITESPACE_PATTERN = re.compile(
    f"([{WHITESPACE}]{{{_LONG_WHITESPACE_LENGTH},}}(?![^{WHITESPACE}]))"
)


class BpeTokenizer:
    """Tokenizer for individual texts, built from the contents of a rank file."""

    def __init__(self, rank_data: bytes, piece_characters: int = CHUNK_CHARACTERS):
        entries = (line.split() for line in rank_data.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._piece_characters = piece_characters

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def encode(self, text: str) -> np.ndarray:
        encoded_parts = (
            self._encoding(pattern).encode_ordinary(part)
            for part, pattern in self._parts(text)
        )
        return np.concatenate([np.array(ids, "<i4") for ids in encoded_parts])

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes. A partial token sequence may not be valid UTF-8."""
        chunk_size = self._piece_characters
        return b"".join(
            self._encoding().decode_bytes(ids[i : i + chunk_size].tolist())
            for i in range(0, len(ids), chunk_size)
        )

    def _parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield segments that can be encoded independently, each with its pre-tokenizer pattern.

        A very long whitespace run would overflow the stack in tiktoken's regex lookahead, so it is
        split out and matched with a pattern that has no lookahead.
        """
        for chunk in split_at_boundaries(text, _SAFE_BOUNDARY, self._piece_characters):
            is_oversized = len(chunk) > self._piece_characters + _LONG_WHITESPACE_LENGTH
            for index, part in enumerate(
                _LONG_WHITESPACE_PATTERN.split(chunk) if is_oversized else [chunk]
            ):
                yield part, r"\s+" if index % 2 else SPLIT_PATTERN


def encode(
    docs: DataFrame, rank_file: str | Path, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `token_ids`, exactly matching tiktoken on the full text.

    Reads `doc_id` and `text`. No special tokens are used. With `round_trip`, the same pass also returns
    `packed_ids` (the ids as little-endian 32-bit integers) and `decoded` (the bytes they decode to).
    The rank file is read on the driver and shipped in the task closure. No shuffle is required.

    Long texts are encoded in chunks, split only at guaranteed token boundaries. Null and empty texts
    produce no tokens. Rows are encoded independently, regardless of id. Empty input returns an empty result.
    """
    rank_data = Path(rank_file).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(rank_data)
        for batch in rebatch_by_bytes(batches):
            encoded = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
            offsets = sizes_to_offsets([len(ids) for ids in encoded])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(encoded)),
            }
            if round_trip:
                columns["packed_ids"] = pa.array(
                    [ids.tobytes() for ids in encoded], pa.binary()
                )
                columns["decoded"] = pa.array(
                    [tokenizer.decode(ids) for ids in encoded], pa.binary()
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    input_df = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return input_df.mapInArrow(
        encode_batches,
        f"{schema}, packed_ids binary, decoded binary" if round_trip else schema,
    )


def decode(tokens: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the raw `decoded` bytes.

    `decoded` is null if the array is null, contains a null, or contains an id missing from the rank file.
    An empty array decodes to empty bytes. Rows are decoded independently. Empty input returns an empty result.
    """
    rank_data = Path(rank_file).read_bytes()

    def try_decode(tokenizer: BpeTokenizer, ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return tokenizer.decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(rank_data)
        for batch in batches:
            decoded = pa.array(
                [try_decode(tokenizer, ids) for ids in batch["token_ids"]], pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    input_df = tokens.select(
        F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<bigint>")
    )
    return input_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")

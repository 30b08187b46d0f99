"""Count tokens without returning token ids to Spark."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import WHITESPACE
from stayhouse.llm.batches import rebatch_by_bytes, split_at_boundaries
from stayhouse.llm.corpus import text_or_empty

BATCH_BYTES = 2**18
CHUNK_CHARACTERS = 1024

_NEVER_MATCH = re.compile(r"(?!)")


class _SentencePieceCounter:
    def __init__(self, model_bytes: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def safe_boundary(self) -> re.Pattern:
        """Match a single space between words, if the model adds a prefix space and no piece spans words."""
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        adds_prefix_space = self._processor.encode("a", out_type=str)[0].startswith("▁")
        if not adds_prefix_space or any(re.search("[^▁]▁", piece) for piece in pieces):
            return _NEVER_MATCH
        return re.compile(f"(?<=[^{WHITESPACE}▁]) (?=[^{WHITESPACE}▁])")


class _JsonCounter:
    def __init__(self, model_bytes: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def safe_boundary(self) -> re.Pattern:
        """Match before a space between letters, if the pre-tokenizer splits there and no added token has a space."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = json.loads(self._tokenizer.to_str())["added_tokens"]
        splits_on_spaces = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b")) == 2
        )
        if not splits_on_spaces or any(
            " " in token["content"] for token in added_tokens
        ):
            return _NEVER_MATCH
        return re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")


_COUNTERS_BY_SUFFIX = {".model": _SentencePieceCounter, ".json": _JsonCounter}


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    *,
    batch_bytes: int = BATCH_BYTES,
    piece_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes` and `n_tokens`, the token count of its full text.

    Reads `doc_id` and `text`. `tokenizer_path` is a sentencepiece `.model` or a tokenizers `.json` file;
    it is read on the driver and serialized with the tasks. No special tokens, truncation or padding are
    applied. Long texts are split into chunks at boundaries that no token in the vocabulary can span,
    or left whole if there are none. Chunks are encoded in batches of about `batch_bytes`.

    Null and empty texts have zero tokens. Rows are counted independently, regardless of their id, and
    empty input gives an empty result. No shuffle is needed.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTERS_BY_SUFFIX:
        raise ValueError(
            f"Expected a tokenizer file ending in {' or '.join(_COUNTERS_BY_SUFFIX)}, not {path.name}"
        )
    counter_cls = _COUNTERS_BY_SUFFIX[path.suffix]
    model_bytes = path.read_bytes()
    boundary = counter_cls(model_bytes).safe_boundary()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = counter_cls(model_bytes)
        for batch in rebatch_by_bytes(batches):
            texts = enumerate(batch["text"].to_pylist())
            chunks = (
                (row_index, chunk)
                for row_index, text in texts
                for chunk in split_at_boundaries(text, boundary, piece_characters)
            )
            counts = np.zeros(len(batch), np.int64)
            for row_indices, chunk_batch in _batch_chunks(chunks, batch_bytes):
                np.add.at(counts, row_indices, counter.lengths(chunk_batch))
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), text_or_empty())
    sized_df = texts_df.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    return sized_df.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _batch_chunks(
    chunks: Iterable[tuple[int, str]], batch_bytes: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield row indices and their chunks in batches, flushing each batch once it reaches `batch_bytes`."""
    row_indices, chunk_batch, num_bytes = [], [], 0
    for row_index, chunk in chunks:
        row_indices.append(row_index)
        chunk_batch.append(chunk)
        num_bytes += len(chunk.encode())
        if num_bytes >= batch_bytes:
            yield row_indices, chunk_batch
            row_indices, chunk_batch, num_bytes = [], [], 0
    if row_indices:
        yield row_indices, chunk_batch

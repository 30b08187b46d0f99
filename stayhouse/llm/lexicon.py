"""Build a language model's vocabulary table and encode texts as word IDs.

Tasks hold only the frequent words in memory, since those would skew a join. All other words are looked up
by joining on their 64-bit hash, once per block of documents. A word gets the same ID either way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.llm import ngrams
from stayhouse.llm.batches import rebatch_by_bytes, sizes_to_offsets, ranges
from stayhouse.llm.corpus import store_and_drop_intermediates, stored_briefly
from stayhouse.llm.words import WordSplitter
from stayhouse.operators.ranking import add_row_numbers
from stayhouse.session import configured

UNKNOWN, BOUNDARY = 0, 1
MAX_FREQUENT_WORDS = 2**16 - 2

_BLOCK_DOCUMENTS = 2**15
_WORD_COUNT_BYTES = 2**22
_TOKENIZED_TEXTS_SCHEMA = "doc_ids binary, lengths binary, tokens binary"
# Each block is a row of several megabytes, and by default Spark reads thousands of rows per batch.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}


def _create_splitter() -> WordSplitter:
    return WordSplitter(fold_case=False, punctuation="separate")


class Vocabulary:
    """The in-memory part of a vocabulary of `size` words: the frequent words and the shard layout.

    Each shard covers about `shard_tokens` training tokens. `counts` has the training counts of the unknown
    token, the document boundary and each frequent word in `hashes`. Words with IDs from `first_rare` up
    account for `rare_tokens` tokens in total. All counts needed to predict the word after (u, v) are in one
    of v's shards. A frequent word is partitioned by u across as many shards as it fills, starting at its
    home shard. Rare words are assigned round-robin to the last shards.
    """

    def __init__(
        self,
        size: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        rare_tokens: int,
        shard_tokens: int,
    ):
        self.hashes = hashes
        self.unknown_tokens = counts[UNKNOWN]
        self.documents = counts[BOUNDARY]
        self.homes = (sizes_to_offsets(counts)[:-1] // shard_tokens).astype(np.int32)
        self.spreads = np.maximum(1, counts // shard_tokens).astype(np.int32)
        self.first_rare = len(counts)
        self._size = size
        self._rare_shards = rare_tokens // shard_tokens + 1
        self.shards = int((self.homes + self.spreads).max()) + self._rare_shards

    def __len__(self) -> int:
        return self._size

    def shards_of(
        self, word_ids: np.ndarray, previous_ids: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the shard of each (previous word, word) context, or the home shard if `previous_ids` is omitted."""
        frequent_shards = self.homes.take(
            word_ids, mode="clip"
        ) + previous_ids % self.spreads.take(word_ids, mode="clip")
        return np.where(
            word_ids < self.first_rare,
            frequent_shards,
            self.shards - 1 - word_ids % self._rare_shards,
        )


class TokenBlock:
    """A decoded row of `numbered_blocks`. One trigram ends at each word and at each document's end boundary.

    Trigrams are identified by their position in the block. `sizes` has the trigram count for each of `doc_ids`.
    """

    def __init__(self, row: dict):
        self.doc_ids = ngrams.unpack_integers(row["doc_ids"])
        lengths = ngrams.unpack_integers(row["lengths"])
        self.sizes = lengths + 1
        doc_offsets = sizes_to_offsets(lengths + 2)
        self._tokens = np.full(doc_offsets[-1] + 2, BOUNDARY)
        self._tokens[ranges(doc_offsets[:-1] + 2, lengths)] = ngrams.unpack_integers(
            row["tokens"]
        )
        self._starts = ranges(doc_offsets[:-1], self.sizes)
        self._rare_counts = ngrams.unpack_integers(row["rare_counts"])

    def shards(self, vocabulary: Vocabulary) -> np.ndarray:
        return vocabulary.shards_of(
            self._tokens[1:][self._starts], self._tokens[self._starts]
        )

    def trigrams(self, positions: np.ndarray) -> np.ndarray:
        return self._tokens[self._starts[positions] + np.array([[1], [0], [2]])]

    def rare_endings(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the trigrams that end in a rare word, and each such word's count `n`."""
        return (
            np.flatnonzero((self._tokens[2:] >= vocabulary.first_rare)[self._starts]),
            self._rare_counts,
        )


def build_vocabulary(
    texts: DataFrame, frequent_words: int, shard_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and a DataFrame of the words that occur more than once.

    Each row has the word's hash (`word`), ID (`number`) and count (`n`). IDs start at 2, in descending frequency.
    """
    splitter = _create_splitter()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _WORD_COUNT_BYTES):
            words, counts = ngrams.sum_by_key(
                splitter(batch["text"].to_pylist()).hashes.view(np.int64)
            )
            yield pa.record_batch({"word": words, "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, n bigint"
    )
    with stored_briefly(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    ) as word_counts:
        unknown_tokens = word_counts.where("n = 1").count()

        def assign_word_ids() -> DataFrame:
            ranked = add_row_numbers(
                word_counts.where("n > 1").withColumn("rarity", -F.col("n")),
                ["rarity", "word"],
                "rank",
            )
            return ranked.selectExpr(
                "word", f"bigint(rank) + {BOUNDARY} AS number", "n"
            )

        words = store_and_drop_intermediates(
            texts.sparkSession, assign_word_ids, "words"
        )
    num_words, num_tokens = words.agg(F.count("*"), F.sum("n")).fillna(0).first()
    # A word that fills a shard must be spread across shards, so treat it as frequent regardless of rank.
    frequent_table = (
        words.where(f"number < {frequent_words + 2} OR n >= {shard_tokens}")
        .toArrow()
        .sort_by("number")
    )
    hashes, counts = (frequent_table[name].to_numpy() for name in ("word", "n"))
    all_counts = np.append([unknown_tokens, texts.count()], counts)
    rare_tokens = num_tokens - int(counts.sum())
    return (
        Vocabulary(num_words + 2, hashes, all_counts, rare_tokens, shard_tokens),
        words,
    )


@contextmanager
def numbered_blocks(
    texts: DataFrame, vocabulary: Vocabulary, words: DataFrame
) -> Iterator[DataFrame]:
    """Encode documents (`doc_id`, `text`) as blocks of word IDs, valid only inside the `with` block.

    Use `blocks` to decode the rows. `words` must have the hash (`word`), ID (`number`) and a count (`n`) of
    every rare word. Words that are neither frequent nor in `words` map to `UNKNOWN`.
    """

    def resolve_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            positions, *ids_and_counts = (
                column.to_numpy() for column in row["known"].flatten().flatten()
            )
            lookup = np.full((2, row["strangers"][0].as_py()), UNKNOWN)
            lookup[:, positions] = ids_and_counts
            tokens = ngrams.unpack_integers(row["tokens"][0].as_py())
            is_unresolved = tokens >= vocabulary.first_rare
            word_ids, counts = lookup[:, tokens[is_unresolved] - vocabulary.first_rare]
            tokens[is_unresolved] = word_ids
            resolved_columns = {
                "tokens": [ngrams.pack_integers(tokens)],
                "rare_counts": [ngrams.pack_integers(counts[word_ids != UNKNOWN])],
            }
            yield pa.record_batch(
                {
                    "doc_ids": row["doc_ids"],
                    "lengths": row["lengths"],
                    **resolved_columns,
                }
            )

    with configured(texts.sparkSession, _SMALL_READ_BATCH_CONF), ExitStack() as stack:
        with stored_briefly(
            _build_unresolved_blocks(texts, vocabulary), "draft-blocks"
        ) as unresolved_blocks:
            matched_words = (
                unresolved_blocks.select(
                    "block", F.posexplode("strangers").alias("place", "word")
                )
                .join(words.hint("merge"), "word")
                .repartition("block")
                .groupBy("block")
                .agg(F.collect_list(F.struct("place", "number", "n")).alias("known"))
            )
            joined_blocks = unresolved_blocks.withColumn(
                "strangers", F.size("strangers")
            ).join(matched_words.hint("merge"), "block", "left")
            resolved_blocks = joined_blocks.mapInArrow(
                resolve_rare_words, f"{_TOKENIZED_TEXTS_SCHEMA}, rare_counts binary"
            )
            stored_blocks = stack.enter_context(
                stored_briefly(resolved_blocks, "blocks")
            )
        yield stored_blocks


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    return map(TokenBlock, ngrams.iter_rows(batches))


def _build_unresolved_blocks(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize texts into blocks of about `BLOCK_TOKENS` tokens, resolving only the frequent words.

    Any other word is encoded as `first_rare` plus its index in the block's list of unresolved hashes (`strangers`).
    """
    splitter = _create_splitter()

    def build_block(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_ids, lengths, tokens, hashes = map(np.concatenate, zip(*buffer))
        hash_indices, unresolved_hashes = pd.factorize(hashes)
        tokens[tokens == UNKNOWN] = vocabulary.first_rare + hash_indices
        packed_columns = [
            [ngrams.pack_integers(values)] for values in (doc_ids, lengths, tokens)
        ]
        unresolved_column = pa.ListArray.from_arrays(
            [0, len(unresolved_hashes)], unresolved_hashes
        )
        return pa.record_batch(
            [*packed_columns, unresolved_column],
            ["doc_ids", "lengths", "tokens", "strangers"],
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(vocabulary.hashes)
        buffer, num_tokens, num_docs = [], 0, 0
        for batch in rebatch_by_bytes(batches):
            words = splitter(batch["text"].to_pylist())
            hashes = words.hashes.view(np.int64)
            ranks = frequent_index.get_indexer(hashes)
            word_ids = np.where(ranks < 0, UNKNOWN, ranks + 2)
            buffer.append(
                (
                    batch["doc_id"].to_numpy().copy(),
                    np.diff(words.offsets),
                    word_ids,
                    hashes[ranks < 0],
                )
            )
            num_tokens = num_tokens + len(word_ids) + len(batch)
            num_docs = num_docs + len(batch)
            if num_tokens >= ngrams.BLOCK_TOKENS or num_docs >= _BLOCK_DOCUMENTS:
                yield build_block(buffer)
                buffer, num_tokens, num_docs = [], 0, 0
        if buffer:
            yield build_block(buffer)

    unresolved_blocks = texts.select("doc_id", "text").mapInArrow(
        tokenize_partition, f"{_TOKENIZED_TEXTS_SCHEMA}, strangers array<bigint>"
    )
    return unresolved_blocks.withColumn("block", F.monotonically_increasing_id())

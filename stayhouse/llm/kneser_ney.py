"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.llm import lexicon, ngrams
from stayhouse.llm.batches import sizes_to_offsets, run_offsets
from stayhouse.llm.corpus import store, stored_briefly
from stayhouse.llm.lexicon import UNKNOWN, Vocabulary
from stayhouse.llm.ngrams import PACKET_SCHEMA
from stayhouse.llm.words import mix64
from stayhouse.operators.joins import union_all

SHARD_TOKENS = 2**20
SCORING_PASSES = 2

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_REQUESTS_PER_SHARD_TOKEN = 4
_DOCUMENTS_PER_TASK = 2**18
# Log probabilities are summed as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2**24
_BIGRAMS, _TRIGRAMS, _REQUESTS = 2, 3, 4


@dataclass(frozen=True)
class UnigramModel:
    """The lowest-order model: continuation counts of the `frequent` words, and the `total` over all words.

    The probability mass removed by `discounts` is redistributed uniformly, adding `even_share` to each word.
    """

    frequent: np.ndarray
    total: int
    discounts: np.ndarray
    even_share: float

    def probabilities(
        self, word_ids: np.ndarray, rare_counts: np.ndarray
    ) -> np.ndarray:
        """Return each word's probability. `rare_counts` has the continuation counts of the rare words, in order."""
        counts = self.frequent.take(word_ids, mode="clip")
        counts[word_ids >= len(self.frequent)] = rare_counts
        return (counts - self.discounts.take(counts, mode="clip")) / max(
            1, self.total
        ) + self.even_share


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, with its n-gram counts stored in DataFrames.

    `trigrams` has one packet of counts per shard, and `bigrams` one packet of continuation counts per home shard.
    `rare_words` has one row per rare in-vocabulary word: its hash (`word`), ID (`number`) and continuation
    count (`n`). The remaining state is small: the frequent words and the `discounts` for each n-gram order.
    """

    vocabulary: Vocabulary
    trigrams: DataFrame
    bigrams: DataFrame
    rare_words: DataFrame
    unigrams: UnigramModel
    discounts: dict[int, np.ndarray]
    shard_tokens: int


def train(
    texts: DataFrame,
    *,
    frequent_words: int = lexicon.MAX_FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> KneserNeyModel:
    """Train a model on all trigrams in a DataFrame with non-null `doc_id` and `text` columns.

    The vocabulary includes every word that occurs at least twice, with no size limit. Singletons map to the
    unknown token, which models out-of-vocabulary words. Tasks hold the top `frequent_words` words in memory
    and look up the rest with a join, so this setting does not affect scores.
    """
    vocabulary, words = lexicon.build_vocabulary(texts, frequent_words, shard_tokens)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in lexicon.blocks(batches):
            for shard, positions in ngrams.group_by_shard(block.shards(vocabulary)):
                yield ngrams.packet(
                    shard, *ngrams.sum_by_key(block.trigrams(positions))
                )

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in ngrams.opened(batches):
            keys, counts = ngrams.sum_by_key(ngrams.trigrams_to_bigrams(row["keys"]))
            for home_shard, indices in ngrams.group_by_shard(
                vocabulary.shards_of(keys[0])
            ):
                yield ngrams.packet(home_shard, keys[:, indices], counts[indices])

    with lexicon.numbered_blocks(texts, vocabulary, words) as blocks:
        trigrams = store(
            _sum_per_shard(blocks.mapInArrow(count_trigrams, PACKET_SCHEMA)), "trigrams"
        )
    bigrams = store(
        _sum_per_shard(trigrams.mapInArrow(count_continuations, PACKET_SCHEMA)),
        "bigrams",
    )

    packets = _with_kind(trigrams, _TRIGRAMS).union(_with_kind(bigrams, _BIGRAMS))
    partial_stats = packets.mapInArrow(
        _compute_count_statistics, "order bigint, key bigint, n bigint"
    )
    with stored_briefly(
        partial_stats.groupBy("order", "key").agg(F.sum("n").alias("n")), "statistics"
    ) as statistics:
        counts_of_counts = {
            (order, key): n
            for order, key, n in statistics.filter(F.col("order") > 1).collect()
        }
        continuations = statistics.filter(F.col("order") == 1).selectExpr(
            "key AS number", "n"
        )
        unigrams = _build_unigram_model(continuations, vocabulary)
        rare_continuations = continuations.filter(
            F.col("number") >= vocabulary.first_rare
        )
        rare_words = store(
            words.drop("n").join(rare_continuations.hint("merge"), "number"),
            "rare-words",
        )
    discounts = {
        order: estimate_discounts(
            [counts_of_counts.get((order, count), 0) for count in range(1, 5)]
        )
        for order in (_BIGRAMS, _TRIGRAMS)
    }
    return KneserNeyModel(
        vocabulary, trigrams, bigrams, rare_words, unigrams, discounts, shard_tokens
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [0, *counts_of_counts]
    if all(counts_of_counts):
        scale = n[1] / (n[1] + 2 * n[2])
        discounts = [
            count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


def compute_log_perplexities(
    texts: DataFrame, model: KneserNeyModel, passes: int = SCORING_PASSES
) -> DataFrame:
    """Return `n_tokens` (including the end boundary) and `log_perplexity` for each distinct `doc_id` and its `text`.

    Each document's trigrams are joined with the counts in their shard, and the partial sums are then
    aggregated per document. Hot shards are replicated across several tasks. The corpus is split into
    `passes` subsets that are scored sequentially, which reduces the join's peak disk usage.
    An unknown word gets the unknown token's probability divided by that token's training count.
    """
    docs_per_pass = texts.count() / passes
    replica_counts = _replicas_per_shard(
        model, docs_per_pass / max(1, model.vocabulary.documents)
    )
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(docs_per_pass / _DOCUMENTS_PER_TASK),
    )

    def score_pass(pass_index: int) -> DataFrame:
        pass_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
        )
        with lexicon.numbered_blocks(
            pass_texts, model.vocabulary, model.rare_words
        ) as blocks:
            return store(
                _aggregate_per_document(
                    _compute_partial_sums(blocks, model, replica_counts, num_buckets)
                ),
                "scores",
            )

    return union_all(map(score_pass, range(passes)))


def _with_kind(packets: DataFrame, kind: int) -> DataFrame:
    return packets.withColumn("kind", F.lit(kind))


def _sum_per_shard(
    packets: DataFrame,
    build_batch: Callable = ngrams.packet,
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Sum values by key within each shard and emit `build_batch(shard, keys, sums)`.

    Packets are merged incrementally so that duplicate keys don't accumulate in task memory.
    """

    def merge_buffer(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        return ngrams.sum_by_key(*map(np.hstack, zip(*buffer)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(ngrams.opened(batches), itemgetter("shard")):
            buffer, num_unmerged = [], 0
            for row in rows:
                buffer.append((row["keys"], row["values"]))
                num_unmerged += len(row["values"])
                if num_unmerged > ngrams.BLOCK_TOKENS:
                    buffer, num_unmerged = [merge_buffer(buffer)], 0
            yield build_batch(shard, *merge_buffer(buffer))

    return (
        packets.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(sum_partition, schema)
    )


def _compute_count_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield counts of counts (capped at 5) for orders 2 and 3, and per-word continuation counts for order 1."""
    for row in ngrams.opened(batches):
        values_by_order = {row["kind"]: np.minimum(row["values"], 5)}
        if row["kind"] == _BIGRAMS:
            values_by_order[1] = row["keys"][-1]
        for order, values in values_by_order.items():
            keys, counts = ngrams.sum_by_key(values)
            yield pa.record_batch(
                {"order": np.full(len(keys), order), "key": keys, "n": counts}
            )


def _build_unigram_model(
    continuations: DataFrame, vocabulary: Vocabulary
) -> UnigramModel:
    """Build the unigram model, interpolated with the uniform distribution, from the count `n` per word ID (`number`)."""
    count_exprs = (F.count_if(F.least("n", F.lit(5)) == count) for count in range(1, 6))
    total, *counts_of_counts = continuations.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *count_exprs
    ).first()
    discounts = estimate_discounts(counts_of_counts[:4])
    backoff_weight = (
        discounts.take(range(1, 6), mode="clip") @ counts_of_counts / total
        if total
        else 1
    )
    frequent_table = continuations.filter(
        F.col("number") < vocabulary.first_rare
    ).toArrow()
    frequent_counts = np.zeros(vocabulary.first_rare, np.int64)
    frequent_counts[frequent_table["number"].to_numpy()] = frequent_table[
        "n"
    ].to_numpy()
    return UnigramModel(
        frequent_counts, total, discounts, backoff_weight / len(vocabulary)
    )


class _NgramTrie:
    """A trie of sorted n-grams of a single order. The input must include all n-grams of each context it contains.

    Each level is a sorted array of nodes, encoded as `parent_index * vocab_size + word_id`.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        vocab_size: int,
    ):
        self._words = vocab_size
        self._levels = []
        nodes = np.zeros(len(counts), np.int64)
        for word_ids in keys[:-1]:
            node_keys = np.ravel_multi_index(
                (nodes, word_ids), (len(counts), vocab_size)
            )
            offsets = run_offsets(node_keys)
            self._levels.append(node_keys[offsets[:-1]])
            nodes = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._levels.append(nodes * vocab_size + keys[-1])
        context_totals = np.add.reduceat(counts, offsets[:-1])
        ngram_discounts = discounts.take(counts, mode="clip")
        # Append sentinel entries for index -1, which marks an unseen context or n-gram.
        self._left_over = np.append(
            np.add.reduceat(ngram_discounts, offsets[:-1]) / context_totals, 1.0
        )
        self._discounted = np.append(
            np.subtract(counts, ngram_discounts, out=ngram_discounts), 0.0
        )
        self._discounted[:-1] /= context_totals[nodes]

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word. Unseen contexts back off fully to the lower order."""
        contexts = nodes = 0
        for level, word_ids in zip(self._levels, keys):
            contexts = nodes
            nodes = _find_key_indices(level, nodes * self._words + word_ids)
        return self._discounted[nodes] + self._left_over[contexts] * lower_order_probs


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, indices, -1)


def _replicas_per_shard(model: KneserNeyModel, scoring_ratio: float) -> np.ndarray:
    """Return the number of tasks to serve each shard, given `scoring_ratio` documents to score per training document."""

    def count_shard_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in ngrams.opened(batches):
            yield pa.record_batch(
                {"shard": [row["shard"]], "tokens": [row["values"].sum()]}
            )

    token_counts = np.full(model.vocabulary.shards, 1)
    for shard, num_tokens in model.trigrams.mapInArrow(
        count_shard_tokens, "shard bigint, tokens bigint"
    ).collect():
        token_counts[shard] = num_tokens
    expected_requests = np.maximum(token_counts, token_counts.mean()) * scoring_ratio
    return np.maximum(
        1, np.ceil(expected_requests / (_REQUESTS_PER_SHARD_TOKEN * model.shard_tokens))
    ).astype(np.int64)


def _replicate_model_packets(
    model: KneserNeyModel, replica_counts: np.ndarray
) -> DataFrame:
    """Replicate each model packet to every task whose shard needs it."""
    vocabulary = model.vocabulary
    task_offsets = sizes_to_offsets(replica_counts)
    max_spreads = np.ones(len(replica_counts), np.int64)
    np.maximum.at(max_spreads, vocabulary.homes, vocabulary.spreads)
    shards = np.arange(len(replica_counts))
    routes = {
        "shard": shards,
        "first": task_offsets[:-1],
        "after_own": task_offsets[1:],
        "after_spread": task_offsets[shards + max_spreads],
    }
    packets = _with_kind(model.trigrams, _TRIGRAMS).union(
        _with_kind(model.bigrams, _BIGRAMS)
    )
    # The routing table has only four integers per shard, so it is safe to broadcast.
    routed_packets = packets.join(
        F.broadcast(packets.sparkSession.createDataFrame(pa.table(routes))), "shard"
    )
    task_id = F.explode(
        F.expr(
            f"sequence(int(first), int(IF(kind = {_BIGRAMS}, after_spread, after_own)) - 1)"
        )
    )
    return routed_packets.select(
        task_id.alias("shard"), "width", "keys", "values", "kind"
    )


def _build_scoring_requests(
    blocks: DataFrame, vocabulary: Vocabulary, replica_counts: np.ndarray
) -> DataFrame:
    """Build packets of trigrams to score. Each key is a trigram plus its document's index in the packet's `doc_ids`.

    The values are the continuation counts of the trigrams' last words, for rare words only. The shard replica
    is chosen from the document ID, so routing is deterministic across task retries.
    """
    task_offsets = sizes_to_offsets(replica_counts)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in lexicon.blocks(batches):
            doc_ids = block.doc_ids
            salts = _salts(block.doc_ids)
            doc_indices = np.repeat(
                np.arange(len(doc_ids), dtype=np.uint16), block.sizes
            )
            rare_positions, rare_counts = block.rare_endings(vocabulary)
            for shard, shard_positions in ngrams.group_by_shard(
                block.shards(vocabulary)
            ):
                for replica, indices in ngrams.group_by_shard(
                    (salts % replica_counts[shard])[doc_indices[shard_positions]]
                ):
                    positions = shard_positions[indices]
                    trigrams = block.trigrams(positions)
                    sort_order = ngrams.argsort_keys(trigrams)
                    positions = positions[sort_order]
                    trigrams = trigrams[:, sort_order]
                    doc_mask = (
                        np.bincount(doc_indices[positions], minlength=len(doc_ids)) > 0
                    )
                    keys = np.vstack(
                        [trigrams, (doc_mask.cumsum() - 1)[doc_indices[positions]]]
                    )
                    counts = rare_counts[
                        rare_positions.searchsorted(
                            positions[trigrams[-1] >= vocabulary.first_rare]
                        )
                    ]
                    yield ngrams.packet(
                        task_offsets[shard] + replica,
                        keys,
                        counts,
                        doc_ids=doc_ids[doc_mask],
                    )

    return blocks.mapInArrow(build_requests, f"{PACKET_SCHEMA}, doc_ids binary")


def _salts(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each document ID to a salt. Nearby IDs share a salt, which keeps packets few and their IDs compact."""
    return (mix64(doc_ids.view(np.uint64) >> 8) >> 1).view(np.int64)


def _compute_partial_sums(
    blocks: DataFrame,
    model: KneserNeyModel,
    replica_counts: np.ndarray,
    num_buckets: int,
) -> DataFrame:
    """Return packets of partial sums keyed by document ID.

    For bucket b, shard 2b holds the token counts and shard 2b + 1 the costs (fixed-point negative log probabilities).
    """
    unigrams = model.unigrams
    discounts = model.discounts
    vocab_size = len(model.vocabulary)
    unknown_cost = math.log(max(1, model.vocabulary.unknown_tokens))

    def score_requests(rows: Iterable[dict]) -> Iterator[np.ndarray]:
        """Yield (doc ID, token count, cost) rows per request. A shard's counts must precede its streamed requests."""
        for _, packets in groupby(rows, itemgetter("shard")):
            tries = {}
            for row in packets:
                if row["kind"] != _REQUESTS:
                    tries[row["kind"]] = _NgramTrie(
                        row["keys"], row["values"], discounts[row["kind"]], vocab_size
                    )
                    continue
                keys = row["keys"][:-1]
                doc_indices = row["keys"][-1]
                probs = unigrams.probabilities(keys[-1], row["values"])
                for kind, trie in tries.items():
                    probs = trie.interpolate(
                        ngrams.trigrams_to_bigrams(keys) if kind == _BIGRAMS else keys,
                        probs,
                    )
                costs = np.rint(
                    (unknown_cost * (keys[-1] == UNKNOWN) - np.log(probs))
                    * _FIXED_POINT_SCALE
                )
                doc_ids = ngrams.unpack_integers(row["doc_ids"])
                yield np.column_stack(
                    [
                        doc_ids,
                        np.bincount(doc_indices),
                        np.bincount(doc_indices, costs).astype(np.int64),
                    ]
                )

    def build_packets(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(buffer)
        doc_ids, sums = ngrams.sum_by_key(rows[:, 0], rows[:, 1:])
        for bucket, indices in ngrams.group_by_shard(_salts(doc_ids) % num_buckets):
            for metric_index in (0, 1):
                yield ngrams.packet(
                    2 * bucket + metric_index,
                    doc_ids[indices],
                    sums[indices, metric_index],
                )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for rows in score_requests(ngrams.opened(batches)):
            buffer.append(rows)
            if (num_buffered := num_buffered + len(rows)) >= _DOCUMENTS_PER_TASK:
                yield from build_packets(buffer)
                buffer, num_buffered = [], 0
        if buffer:
            yield from build_packets(buffer)

    join_inputs = [
        _with_kind(
            _build_scoring_requests(blocks, model.vocabulary, replica_counts), _REQUESTS
        ),
        _replicate_model_packets(model, replica_counts),
    ]
    return (
        union_all(join_inputs)
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(score_partition, PACKET_SCHEMA)
    )


def _aggregate_per_document(partial_sums: DataFrame) -> DataFrame:
    def build_batch(
        shard: int, doc_ids: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "tokens": sums * (shard % 2 == 0),
                "cost": sums * (shard % 2 == 1),
            }
        )

    return (
        _sum_per_shard(
            partial_sums, build_batch, "doc_id bigint, tokens bigint, cost bigint"
        )
        .groupBy("doc_id")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            (F.sum("cost") / _FIXED_POINT_SCALE / F.sum("tokens")).alias(
                "log_perplexity"
            ),
        )
    )

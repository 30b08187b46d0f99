import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayhouse.llm import kneser_ney, lexicon, ngrams
from stayhouse.llm.quality import QualitySettings, classify_quality
from tests.llm.support import collect_by_id, documents, generate_text

EDGE, UNKNOWN = "<edge>", "<unknown>"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in self.words(text))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown_tokens = len(word_counts) - len(self.known)
        counts = {3: Counter(ngram for text in texts for ngram in self.trigrams(text))}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.discounts = {
            order: self.discounts_of(Counter(counts[order].values()))
            for order in counts
        }
        self.followers = defaultdict(dict)
        for ngram, count in (counts[1] + counts[2] + counts[3]).items():
            self.followers[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def words(text):
        return re.findall(r"\w+|[^\w\s]+", text)

    @staticmethod
    def discounts_of(n):
        y = n[1] / (n[1] + 2 * n[2])
        return [
            0,
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]

    def trigrams(self, text):
        tokens = [
            EDGE,
            EDGE,
            *(word if word in self.known else UNKNOWN for word in self.words(text)),
            EDGE,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, discount_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def log_perplexity(self, text):
        trigram_counts = Counter(self.trigrams(text))
        oov_divisors = {
            ngram: self.unknown_tokens if ngram[-1] == UNKNOWN else 1
            for ngram in trigram_counts
        }
        return (
            -sum(
                n * math.log(self.probability(ngram) / oov_divisors[ngram])
                for ngram, n in trigram_counts.items()
            )
            / trigram_counts.total()
        )


@pytest.mark.parametrize("frequent_words", [lexicon.MAX_FREQUENT_WORDS, 0])
def test_sharded_scores_match_reference_model(spark, frequent_words):
    training_texts = [
        f"{generate_text(seed, 60)}, {generate_text(-seed, 30)}."
        for seed in range(1, 60)
    ]
    reference = ReferenceKneserNeyModel(training_texts)
    assert sum(
        reference.probability(("kaka", "loka", word))
        for word in [*reference.known, EDGE, UNKNOWN]
    ) == pytest.approx(1)

    texts = [
        *training_texts[:5],
        *(generate_text(seed, 25) for seed in range(100, 700)),
        "",
        "!!! Never seen",
        "kaka loka " * 150_000,
    ]
    trusted_df = documents(spark, enumerate(training_texts)).select("doc_id", "text")
    model = kneser_ney.train(
        trusted_df, frequent_words=frequent_words, shard_tokens=150
    )
    assert model.vocabulary.spreads.max() > 2
    results = collect_by_id(
        kneser_ney.compute_log_perplexities(documents(spark, enumerate(texts)), model)
    )
    assert [results[doc_id].n_tokens for doc_id in range(len(texts))] == [
        len(reference.trigrams(text)) for text in texts
    ]
    expected = [reference.log_perplexity(text) for text in texts]
    assert [
        results[doc_id].log_perplexity for doc_id in range(len(texts))
    ] == pytest.approx(expected, abs=1e-6)


def test_distinguishes_rare_words_in_large_vocabulary(spark):
    training_texts = [
        " ".join(f"w{start + offset}" for offset in range(100))
        for start in range(0, 150_000, 100)
    ]
    model = kneser_ney.train(
        documents(spark, enumerate(training_texts * 2)).select("doc_id", "text")
    )
    assert (len(model.vocabulary), model.vocabulary.unknown_tokens) == (150_002, 0)

    reversed_texts = [" ".join(reversed(text.split())) for text in training_texts]
    results = collect_by_id(
        kneser_ney.compute_log_perplexities(
            documents(spark, enumerate(training_texts + reversed_texts)),
            model,
            passes=1,
        )
    )
    scores = [results[doc_id].log_perplexity for doc_id in range(3000)]
    assert len(set(scores[:1500])) == len(set(scores[1500:])) == 1
    assert scores[0] < 1 and scores[-1] > math.log(150_000)


def test_vocabulary_includes_millions_of_words_seen_twice(spark):
    words_expr = (
        "transform(sequence(0, 999), place -> concat('w', id DIV 2 * 1000 + place))"
    )
    training_df = spark.range(4400).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    model = kneser_ney.train(training_df)
    assert (len(model.vocabulary), model.vocabulary.unknown_tokens) == (2_200_002, 0)
    assert len(model.vocabulary.hashes) < 100_000

    scores_df = kneser_ney.compute_log_perplexities(
        training_df.filter("doc_id % 100 = 0"), model, passes=1
    )
    [score] = {row.log_perplexity for row in scores_df.collect()}
    assert score < 1


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3)))
def test_trigram_counts_round_trip_through_serialization_for_any_word_ids(trigrams):
    [row] = ngrams.opened(
        [
            ngrams.packet(
                0, *ngrams.sum_by_key(np.array(trigrams, np.int64).reshape(-1, 3).T)
            )
        ]
    )
    assert list(zip(map(tuple, row["keys"].T.tolist()), row["values"])) == sorted(
        Counter(trigrams).items()
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2**23)))
def test_sorted_keys_round_trip_through_serialization(numbers):
    keys = np.array(sorted(numbers), np.int64)
    [row] = ngrams.opened([ngrams.packet(0, keys, keys[::-1])])
    assert row["keys"].tolist() == row["values"][::-1].tolist() == sorted(numbers)


def test_sparse_counts_use_fallback_discounts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    for counts_of_counts in ([5, 0, 1, 1], [100, 1, 100, 1]):
        assert (
            tuple(kneser_ney.estimate_discounts(counts_of_counts))
            == kneser_ney.FALLBACK_DISCOUNTS
        )


def test_keeps_unseen_clean_text_and_rejects_junk(spark):
    def generate_small_vocabulary_text(seed):
        return " ".join(word[:2].upper() for word in generate_text(seed, 120).split())

    rows = [
        (
            (seed, generate_text(seed, 120), "aa")
            if seed % 2
            else (seed, generate_small_vocabulary_text(seed), None)
        )
        for seed in range(900)
    ]
    # Synthetic junk: clean text with symbols appended to every word.
    rows += [
        (
            seed,
            generate_text(seed, 120).replace(" ", "### "),
            "aa" if seed % 2 else None,
        )
        for seed in range(900, 1000)
    ]
    rows += [
        (1000, "%%% $$$", "zz"),
        (1001, None, "zz"),
        (1002, "", "zz"),
        (None, rows[1][1], "aa"),
        rows[1],
    ]
    trusted_df = documents(spark, [(doc_id, None) for doc_id in [*range(600), 1, 5000]])
    results = collect_by_id(
        classify_quality(documents(spark, rows, lang=pa.string()), trusted_df)
    )

    assert sum(results[doc_id].keep for doc_id in range(600, 900)) >= 0.95 * 300
    assert not any(results[doc_id].keep for doc_id in range(900, 1000))
    assert (
        results[0].threshold
        < min(results[doc_id].perplexity for doc_id in range(601, 900, 2))
        < results[1].threshold
    )
    assert [
        (results[doc_id].keep, results[doc_id].threshold)
        for doc_id in (1000, 1001, 1002)
    ] == [(True, None)] * 3
    assert (
        results[1001].n_tokens == 1
        and results[1001].perplexity == results[1002].perplexity
    )
    assert results[None].perplexity == results[1].perplexity


def test_rejects_junk_regardless_of_its_share_of_a_language(spark):
    rows = [
        (seed, generate_text(seed, 60), "ample" if seed < 700 else "scant")
        for seed in range(760)
    ]
    # Synthetic junk: many distinct texts in one language, and many duplicates of one text in the other.
    junk_texts = [
        generate_text(seed, 60).replace(" ", "### ") for seed in range(1000, 1700)
    ]
    rows += [(doc_id, text, "ample") for doc_id, text in enumerate(junk_texts, 1000)]
    rows += [(doc_id, junk_texts[0], "scant") for doc_id in range(1700, 1760)]
    trusted_df = documents(spark, [(doc_id, None) for doc_id in range(760)])
    settings = QualitySettings(scoring_passes=1)
    results = collect_by_id(
        classify_quality(documents(spark, rows, lang=pa.string()), trusted_df, settings)
    )

    assert {
        results[doc_id].lang for doc_id in range(1000, 1760) if results[doc_id].keep
    } == set()
    assert sum(results[doc_id].keep for doc_id in range(700)) >= 0.99 * 700
    assert all(results[doc_id].keep for doc_id in range(700, 760))


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words", "aa")]], ids=["empty", "nothing-trusted"]
)
def test_keeps_all_documents_when_none_are_trusted(spark, rows):
    docs = documents(spark, rows, lang=pa.string())
    settings = QualitySettings(scoring_passes=1)
    assert [
        row.keep
        for row in classify_quality(docs, documents(spark, []), settings).collect()
    ] == [True] * len(rows)

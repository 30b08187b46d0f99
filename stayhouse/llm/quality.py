"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.llm import kneser_ney
from stayhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    filter_by_ids,
    normalize_documents,
    restore_null_id,
    store,
    stored_briefly,
)
from stayhouse.llm.groups import aggregate_with_salts, salted_join_totals
from stayhouse.operators.joins import join_lookup

# Quantiles are computed exactly over log-perplexity bins, spaced 0.1% apart in perplexity.
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the per-language perplexity threshold.

    The threshold is the `trusted_quantile` of the perplexities of the language's held-out trusted texts,
    i.e. the fraction of clean text to keep. One in `hold_out_every` trusted texts is held out of training.
    Fewer than 1 / (1 - `trusted_quantile`) texts are too few to estimate that quantile, and even their maximum
    would reject too much. Only in that case is the threshold raised to the `corpus_quantile` of all the
    language's texts, if that is higher. Duplicate texts count once in both quantiles.
    """

    trusted_quantile: float = 0.99
    corpus_quantile: float = 0.8
    hold_out_every: int = 5
    shard_tokens: int = kneser_ney.SHARD_TOKENS
    scoring_passes: int = kneser_ney.SCORING_PASSES


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `n_tokens`, `perplexity`, language `threshold` and `keep` flag.

    Reads `doc_id`, `text` and `lang` from `docs`, and `doc_id` from `trusted_ids`. All trusted documents
    are used: most train a single Kneser-Ney trigram model, and the rest are held out to measure the
    perplexity of unseen clean text. The split is by text hash, so duplicates can't leak across it. Tokens
    are case-sensitive words, runs of punctuation, and an end-of-text token. Documents at or below the
    threshold are kept. Perplexity doesn't detect low-quality text that merely repeats common words.

    A language with no held-out trusted text gets a null threshold, and all its documents are kept. A null
    language is treated as a separate language. A null text is treated as empty and scored on the end-of-text
    token alone. Rows with the same id, including null, are deduplicated, keeping the maximum text. Trusted
    ids may be duplicated or missing from `docs`. Empty input produces an empty result.
    """
    documents = normalize_documents(docs, "lang")
    texts = documents.drop("lang")
    normalized_ids = trusted_ids.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc_id"
        )
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(settings.hold_out_every)) == 0
    with stored_briefly(
        filter_by_ids(texts, normalized_ids).withColumn("held_out", is_held_out),
        "trusted",
    ) as trusted_texts:
        training_texts = trusted_texts.filter("NOT held_out").drop("held_out")
        model = kneser_ney.train(training_texts, shard_tokens=settings.shard_tokens)
        held_out_flags = store(trusted_texts.drop("text"), "trusted-ids")

    scored = store(
        kneser_ney.compute_log_perplexities(texts, model, settings.scoring_passes)
        .join(
            documents.select("doc_id", "lang", F.xxhash64("text").alias("text_hash")),
            "doc_id",
        )
        .join(held_out_flags, "doc_id", "left")
        .withColumn("step", F.ceil(F.col("log_perplexity") * _BINS_PER_NAT)),
        "perplexities",
    )
    deduplicated = scored.groupBy("lang", "text_hash", "step").agg(
        F.bool_or("held_out").alias("held_out")
    )
    thresholds = join_lookup(
        aggregate_with_salts(scored, ["lang"]),
        deduplicated.groupBy("lang").agg(_threshold_bin(settings)),
        ["lang"],
    )
    return salted_join_totals(scored, thresholds, ["lang"]).select(
        restore_null_id(),
        "lang",
        "n_tokens",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(F.col("last_step") / _BINS_PER_NAT).alias("threshold"),
        F.expr("coalesce(step <= last_step, true) AS keep"),
    )


def _threshold_bin(settings: QualitySettings) -> Column:
    """Build the aggregate for the highest bin (`step`) to keep. Spark holds a count per distinct bin, and there are few."""
    corpus_bin, trusted_bin = (
        F.expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step) FILTER (WHERE {predicate})"
        )
        for quantile, predicate in (
            (settings.corpus_quantile, "true"),
            (settings.trusted_quantile, "held_out"),
        )
    )
    has_enough_samples = (
        F.round(F.count_if("held_out") * (1 - settings.trusted_quantile), 9) >= 1
    )
    return (
        F.when(has_enough_samples, trusted_bin)
        .when(trusted_bin.isNotNull(), F.greatest(corpus_bin, trusted_bin))
        .alias("last_step")
    )

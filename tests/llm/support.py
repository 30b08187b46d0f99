"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "ße", "ñu", "an", "el"]
WORDS = [a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "listed",
        "word",
        "bits",
        "count",
        "size",
        "shard",
        "slot",
        "point",
        "length",
        "prefix",
        "digest",
    ),
    *(
        "kept",
        "keep",
        "class_id",
        "node",
        "bytes",
        "keys",
        "lines",
        "dropped",
        "spans",
        "n_tokens",
        "distance",
    ),
    *("held_out", "step", "_salt", "_lookup_doc_id"),
)


def generate_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Apply `num_edits` random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = [rng.choice(WORDS)] * num_added
    return " ".join(words)


def documents(spark, rows, **extra_fields):
    """Build a DataFrame from (doc_id, text, ...) tuples, adding columns that test for name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_fields})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

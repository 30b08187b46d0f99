"""The skew-tolerant join used for all key lookups, and related join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 2**20

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` with few rows per key, using null-safe equality.

    Spark broadcasts `table` if it is small enough, and otherwise splits the skewed partitions
    of `df`. Skew join optimisation requires both sides to come directly from a shuffle, which is not
    the case for a plain join to an aggregate on the same keys. The null-safe condition gives each
    side its own shuffle.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    joined_df = df.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def flag_candidate_keys(
    df: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the flag `_listed`, which is false only for keys absent from `wanted`, without shuffling `df`.

    The key columns must have the same types on both sides. Keys are hashed into a Bloom filter of at most
    `SIEVE_WORDS` 64-bit words, which bounds the broadcast size. Beyond roughly ten million keys the
    false positive rate rises.
    """

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(
            {
                "_hash": F.xxhash64(*key),
                "_word": F.pmod(F.xxhash64(*key), F.lit(SIEVE_WORDS)),
            }
        )

    bloom_df = (
        add_hash_columns(wanted)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    is_candidate = F.expr(f"_bits & ({_BLOOM_MASK_SQL}) <=> ({_BLOOM_MASK_SQL})")
    flagged_df = (
        add_hash_columns(df)
        .join(F.broadcast(bloom_df), "_word", "left")
        .withColumn("_listed", is_candidate)
    )
    return flagged_df.drop("_hash", "_word", "_bits")


def find_matching_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `stored_df` that also occur in `batch_df`.

    Putting the batch on the right of the semi join lets a small one be broadcast. Spark then filters
    before it deduplicates, so a large table's key columns are scanned but not shuffled.
    """
    return join_lookup(
        stored_df.select(*key).distinct(),
        batch_df.select(*key).distinct(),
        key,
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup

_SALT_SQL = "int(xxhash64(doc_id) & 63)"


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, adding the `_salts` column that `salted_join_totals` requires.

    Each row's `doc_id` hashes to one of 64 salts, and `_salts` is a bitmask of the salts used by the group.
    """
    return df.groupBy(*keys).agg(
        F.expr(f"bit_or(shiftleft(1L, {_SALT_SQL})) AS _salts"), *aggregates
    )


def salted_join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join each row to its group's aggregates in `totals`, using a salted join key.

    A hot key is spread over 64 salts, and adaptive query execution may split it further. Aggregates are
    replicated only for the salts in use, so a small group never gets more copies than it has rows.
    """
    salts = F.explode(
        F.expr("filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)")
    )
    salted_totals = totals.withColumn("_salt", salts).drop("_salts")
    return join_lookup(
        df.withColumn("_salt", F.expr(_SALT_SQL)),
        salted_totals,
        [*keys, "_salt"],
        "inner",
    ).drop("_salt")


def in_shared_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with duplicate `keys`, adding `group_size` and any other `aggregates`."""
    totals = aggregate_with_salts(
        df, keys, F.count("*").alias("group_size"), *aggregates
    )
    return salted_join_totals(df, totals.filter("group_size > 1"), keys)

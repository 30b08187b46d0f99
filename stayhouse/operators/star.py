"""Star schema helpers for joining facts to the date dimension and the shared member dimension."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import union_all


def get_member_dimension(
    members_df: DataFrame, kind: str, **attributes: str
) -> DataFrame:
    """Return one member kind as a dimension with `<kind>_id` and the attributes given as `alias=column`."""
    return members_df.filter(F.col("member_kind") == kind).select(
        F.col("member_id").alias(f"{kind}_id"),
        *(F.col(column).alias(alias) for alias, column in attributes.items()),
    )


def join_date_dimension(fact_df: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join the date dimension on `date_key`, adding `full_date`, `month` and `is_holiday`."""
    date_dim_df = dates.select(
        "date_key",
        "full_date",
        F.trunc("full_date", "month").alias("month"),
        "is_holiday",
    )
    return fact_df.join(date_dim_df, "date_key")


def sum_facts_by_key(fact_dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns of several fact tables per key; a sum with no values is null.

    A union needs one shuffle instead of a join per fact table, and avoids join fan-out
    between the facts.
    """
    combined_df = union_all(fact_dfs)
    measure_cols = [name for name in combined_df.columns if name not in keys]
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )

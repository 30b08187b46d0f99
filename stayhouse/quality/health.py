"""Completeness, uniqueness and freshness metrics for the fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.descriptions import get_column_description
from stayhouse.functions.numbers import total
from stayhouse.functions.snapshots import collection_day
from stayhouse.operators.joins import union_all
from stayhouse.quality.rules import ROOM_CAP, apply_rules, count_findings
from stayhouse.schema import FACTS, LOAD_ORDER, Table


def compute_table_health(
    reader: Callable[[Table], DataFrame], as_of: date, tables: Sequence[Table] = FACTS
) -> DataFrame:
    """Return each table's row count, null and duplicate key counts, and days from its last delivery to `as_of`."""
    health_df = union_all(
        _compute_health_metrics(table, reader(table)) for table in tables
    )
    return health_df.withColumn(
        "days_behind", F.datediff(F.lit(as_of), "last_delivery")
    )


def _compute_health_metrics(table: Table, df: DataFrame) -> DataFrame:
    delivery_date = (
        F.col("export_date") if "export_date" in table.columns else collection_day()
    )
    key_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in table.key))
    per_key_df = df.groupBy(*table.key).agg(
        F.count("*").alias("rows"), F.max(delivery_date).alias("delivery")
    )
    return per_key_df.agg(
        F.lit(table.name).alias("table_name"),
        total("rows").alias("row_count"),
        total(F.when(~key_not_null, F.col("rows"))).alias("null_key_rows"),
        F.count_if(key_not_null).alias("distinct_keys"),
        F.count_if(key_not_null & (F.col("rows") > 1)).alias("repeated_keys"),
        F.max("delivery").alias("last_delivery"),
    )


def summarise_rule_findings(
    reader: Callable[[Table], DataFrame],
    tables: Sequence[Table] = FACTS,
    room_cap: int = ROOM_CAP,
) -> DataFrame:
    """Count the rows affected by each business-rule finding, per table."""
    checked_df = union_all(
        apply_rules(reader(table), room_cap).selectExpr(
            f"'{table.name}' AS table_name", "findings"
        )
        for table in tables
    )
    return count_findings(checked_df, "table_name")


def describe_columns(
    reader: Callable[[Table], DataFrame], tables: Sequence[Table] = LOAD_ORDER
) -> DataFrame:
    """Profile each column's description, type, key role, null count and non-string min/max in one scan per table."""
    return union_all(_describe_table_columns(table, reader(table)) for table in tables)


def _describe_table_columns(table: Table, df: DataFrame) -> DataFrame:
    parent_tables = {
        key.column: f"'{key.parent}'"
        for key in (*table.foreign_keys, *table.advisory_keys)
    }
    column_structs = []
    for name, dtype in table.columns.items():
        min_sql, max_sql = (
            ("NULL", "NULL") if dtype == "string" else (f"min({name})", f"max({name})")
        )
        column_structs.append(
            f"""struct('{name}' AS column_name, {get_column_description(table, name)!r} AS description,
                       '{dtype}' AS data_type, {name in table.key} AS is_key,
                       string({parent_tables.get(name, "NULL")}) AS parent_table,
                       count(*) AS row_count, count(*) - count({name}) AS null_rows,
                       string({min_sql}) AS least_value, string({max_sql}) AS greatest_value)"""
        )
    profile_df = df.selectExpr(f"array({', '.join(column_structs)}) AS lines")
    return profile_df.selectExpr(f"'{table.name}' AS table_name", "inline(lines)")

"""Business rules: negative amounts are repaired, and rows with invalid room counts are rejected.

A rule applies to any DataFrame that has its columns, and nulls never violate a rule. All rules are
checked in one projection, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayhouse.functions.text import concat_matching_labels

ROOM_CAP = 212

# A numeric column is treated as a money column if its name contains one of these keywords.
MONEY_KEYWORDS = ("revenue", "cost", "price", "amount", "profit")
ROOM_REVENUE_COLUMNS = ("gross_room_revenue", "listed_room_revenue", "net_room_revenue")

_RULE_MESSAGES = {
    "negative": "was negative and is now 0",
    "zero_sold": "is above 0 although no room was sold",
    "over_capacity": "is above the hotel's capacity",
    "oversold": "is above the rooms available",
}


def find_money_columns(
    df: DataFrame, keywords: Sequence[str] = MONEY_KEYWORDS
) -> list[str]:
    """Return the numeric columns whose name contains a money keyword; this also matches `cost_category_id`."""
    return [
        column.name
        for column in df.schema
        if isinstance(column.dataType, NumericType)
        and any(keyword in column.name.lower() for keyword in keywords)
    ]


def apply_rules(
    df: DataFrame, room_cap: int = ROOM_CAP, money: Sequence[str] | None = None
) -> DataFrame:
    """Clamp negative values in the `money` columns to 0, then evaluate the rejection rules on the result.

    No rows are dropped. Three comma-separated columns are added, each '' if empty: `repaired_columns`,
    `violations` (the failed rejection rules) and `findings` (every repair and rejection as 'rule:column').
    """
    negative_conditions = {
        name: f"`{name}` < 0"
        for name in (find_money_columns(df) if money is None else money)
    }
    repaired_df = df.withColumns(
        {
            **{
                name: F.expr(f"IF({condition}, 0, `{name}`)")
                for name, condition in negative_conditions.items()
            },
            "repaired_columns": concat_matching_labels(negative_conditions),
        }
    )
    rejection_conditions = _build_rejection_conditions(df.columns, room_cap)
    findings = {
        f"negative:{name}": f"find_in_set('{name}', repaired_columns) > 0"
        for name in negative_conditions
    }
    for rule, conditions in rejection_conditions.items():
        findings |= {
            f"{rule}:{name}": condition for name, condition in conditions.items()
        }
    violations = {
        rule: " OR ".join(conditions.values())
        for rule, conditions in rejection_conditions.items()
    }
    return repaired_df.withColumns(
        {
            "violations": concat_matching_labels(violations),
            "findings": concat_matching_labels(findings),
        }
    )


def _build_rejection_conditions(
    columns: Sequence[str], room_cap: int
) -> dict[str, dict[str, str]]:
    """Return the SQL conditions of the applicable rejection rules, keyed by rule and then by reported column."""
    rules = [
        *(
            ("zero_sold", (name, "rooms_sold"), f"rooms_sold = 0 AND {name} > 0")
            for name in ROOM_REVENUE_COLUMNS
        ),
        ("over_capacity", ("sellable_rooms",), f"sellable_rooms > {room_cap:d}"),
        (
            "oversold",
            ("rooms_sold", "total_rooms_available"),
            "rooms_sold > total_rooms_available",
        ),
    ]
    applicable_rules: dict[str, dict[str, str]] = {}
    for rule, required_columns, condition in rules:
        if set(required_columns) <= set(columns):
            applicable_rules.setdefault(rule, {})[required_columns[0]] = condition
    return applicable_rules


def is_rejected() -> Column:
    return F.col("violations") != ""


def count_findings(
    checked_df: DataFrame, *keys: str, weight: Column | int = 1
) -> DataFrame:
    """Aggregate findings by key, rule and column, with their `severity`, `row_count` and a readable `message`.

    `weight` is the number of source rows that each row of `checked_df` represents.
    """
    rule = F.substring_index("finding", ":", 1).alias("rule")
    column = F.substring_index("finding", ":", -1).alias("column_name")
    rule_message = F.create_map(
        *(F.lit(text) for entry in _RULE_MESSAGES.items() for text in entry)
    )[F.col("rule")]
    return (
        checked_df.groupBy(*keys, "findings")
        .agg(F.sum(F.lit(weight)).alias("rows"))
        .withColumn(
            "finding", F.explode(F.regexp_extract_all("findings", F.lit("([^,]+)")))
        )
        .groupBy(*keys, rule, column)
        .agg(F.sum("rows").alias("row_count"))
        .select(
            *keys,
            "rule",
            "column_name",
            F.when(F.col("rule") == "negative", "repair")
            .otherwise("reject")
            .alias("severity"),
            "row_count",
            F.format_string(
                "%s %s in %d row(s)", "column_name", rule_message, "row_count"
            ).alias("message"),
        )
    )


def count_distinct_findings(findings_col: str = "findings") -> Column:
    """Return an aggregate that counts a group's distinct findings. The number of rules bounds the `collect_set` size."""
    labels_sql = (
        f"regexp_extract_all(array_join(collect_set({findings_col}), ','), '([^,]+)')"
    )
    return F.expr(f"bigint(size(array_distinct({labels_sql})))")

"""Data quality findings for each batch of a load, in enough detail for a desk to correct the data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.ranking import get_top_n_per_key
from stayhouse.quality.alerts import ALERT_SAMPLE_SIZE
from stayhouse.quality.foreign_keys import summarise_orphans
from stayhouse.quality.rules import count_findings
from stayhouse.schema import Table

# One row per batch, rule and column. `blocked_rows` is batch-level and is repeated in all findings of the batch.
FINDINGS = Table(
    "load_findings",
    dict.fromkeys(["table_name", "source", "rule", "column_name", "severity"], "string")
    | {
        "row_count": "bigint",
        "orphan_values": "bigint",
        "examples": "string",
        "has_more": "boolean",
    }
    | {
        "message": "string",
        "blocked_rows": "array<struct<position:bigint,record:string>>",
    },
)

_BATCH_KEY = ["table_name", "source"]
_ACCEPTED_SQL = "outcome IN ('rule_rejected', 'orphan', 'held', 'inserted', 'skipped')"


@dataclass(frozen=True)
class FindingMessages:
    """An iterable of one message per stored finding, fetched lazily because their number grows with the load."""

    findings: DataFrame

    def __iter__(self) -> Iterator[str]:
        lines_df = self.findings.select(
            F.format_string("%s (%s): %s", "table_name", "source", "message").alias(
                "line"
            )
        )
        return (row.line for row in lines_df.orderBy("line").toLocalIterator())


def count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Count rows per batch and outcome details. All ledger and finding totals are derived from this `count`."""
    failure = F.expr("IF(outcome = 'error', reason, NULL)").alias("failure")
    group_cols = [
        "outcome",
        "repaired_columns",
        "findings",
        "missing",
        "number",
        "text",
        failure,
    ]
    return outcomes_df.groupBy(*_BATCH_KEY, *group_cols).count()


def build_findings(outcomes_df: DataFrame, outcome_counts_df: DataFrame) -> DataFrame:
    """Build the `FINDINGS` rows from a load's row outcomes and their `count_outcomes` result.

    Each rule counts all rows that violate it. Foreign keys are checked in order on the remaining rows,
    so an orphan is counted under the first one it violates. A failed batch gets an 'error' finding.
    """
    first_missing_fk = F.substring_index("missing", ",", 1).alias("column_name")
    orphan_groups = outcome_counts_df.filter("outcome = 'orphan'").groupBy(
        *_BATCH_KEY, first_missing_fk, "number", "text"
    )
    orphan_counts_df = orphan_groups.agg(F.sum("count").alias("count"))
    orphan_findings_df = summarise_orphans(
        orphan_counts_df, [*_BATCH_KEY, "column_name"]
    ).selectExpr(
        "* EXCEPT (orphan_rows)",
        "'orphan' AS rule",
        "'reject' AS severity",
        "orphan_rows AS row_count",
        """format_string('%s has no parent in %d row(s), for %d value(s): %s%s',
                         column_name, orphan_rows, orphan_values, examples, IF(has_more, ',...', '')) AS message""",
    )
    failures_df = (
        outcome_counts_df.filter("outcome = 'error'")
        .groupBy(*_BATCH_KEY)
        .agg(F.max("failure").alias("message"))
    )
    failures_df = failures_df.selectExpr("*", "'error' AS rule", "'reject' AS severity")
    findings_df = union_all(
        [
            count_findings(outcome_counts_df, *_BATCH_KEY, weight=F.col("count")),
            orphan_findings_df,
            failures_df,
        ]
    )
    return join_lookup(
        findings_df, _first_rejected_rows(outcomes_df), _BATCH_KEY
    ).withColumn("message", F.concat_ws(": ", "rule", "message"))


def _first_rejected_rows(outcomes_df: DataFrame) -> DataFrame:
    """Return each batch's first rule-rejected rows, with their position among its accepted rows if it is ordered.

    Positions are computed by counting preceding rows, which avoids sorting a batch or moving it to a single task.
    """
    rejected_df = outcomes_df.filter("outcome = 'rule_rejected'").select(
        *_BATCH_KEY, "place", "record"
    )
    first_rejected_df = get_top_n_per_key(
        rejected_df, _BATCH_KEY, ["place", "record"], ALERT_SAMPLE_SIZE
    )
    samples_df = first_rejected_df.groupBy(*_BATCH_KEY).agg(
        F.array_sort(F.collect_list(F.struct("place", "record"))).alias("first")
    )
    position_aggs = (
        F.count_if(F.col("place") <= F.get("places", index))
        for index in range(ALERT_SAMPLE_SIZE)
    )
    sample_keys_df = samples_df.selectExpr(*_BATCH_KEY, "first.place AS places")
    accepted_df = outcomes_df.filter(f"{_ACCEPTED_SQL} AND place IS NOT NULL").select(
        *_BATCH_KEY, "place"
    )
    positions_df = (
        join_lookup(accepted_df, sample_keys_df, _BATCH_KEY, "inner")
        .groupBy(*_BATCH_KEY)
        .agg(F.array(*position_aggs).alias("positions"))
    )
    blocked_rows_sql = "transform(first, (row, at) -> struct(positions[at] AS position, row.record AS record)) AS blocked_rows"
    return join_lookup(samples_df, positions_df, _BATCH_KEY).selectExpr(
        *_BATCH_KEY, blocked_rows_sql
    )

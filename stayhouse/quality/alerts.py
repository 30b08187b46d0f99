"""Data quality alert messages. They are stored for an external mailer; this module sends nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import row_json
from stayhouse.operators.joins import join_lookup, union_all
from stayhouse.operators.ranking import get_top_n_per_key
from stayhouse.quality.rules import ROOM_CAP, apply_rules, is_rejected
from stayhouse.schema import INVENTORY, REVENUE, Table

ALERT_SAMPLE_SIZE = 10
ALERTS = Table(
    "alerts",
    {"table_name": "string", "source": "string", "subject": "string", "body": "string"},
    key=("table_name", "source", "subject", "body"),
)

_SAMPLE_COLUMNS = ("date_key", "room_type_id", "room_revenue_id", "rooms")


def sample_rejected_rows(
    revenue_df: DataFrame,
    inventory_df: DataFrame,
    room_cap: int = ROOM_CAP,
    sample_size: int = ALERT_SAMPLE_SIZE,
) -> DataFrame:
    """Return the first `sample_size` rows rejected by the rules per table and export, with the total rejected."""
    rejected_df = union_all(
        apply_rules(df, room_cap)
        .filter(is_rejected())
        .selectExpr(
            f"'{table.name}' AS table_name",
            "export_date",
            "date_key",
            "room_type_id",
            *extra_cols,
        )
        for table, df, extra_cols in (
            (REVENUE, revenue_df, ["room_revenue_id", "rooms_sold AS rooms"]),
            (INVENTORY, inventory_df, ["sellable_rooms AS rooms"]),
        )
    )
    alert_keys = ["table_name", "export_date"]
    totals_df = rejected_df.groupBy(*alert_keys).agg(F.count("*").alias("blocked_rows"))
    sample_df = get_top_n_per_key(
        rejected_df,
        alert_keys,
        [F.asc_nulls_last(name) for name in _SAMPLE_COLUMNS],
        sample_size,
    )
    return sample_df.join(totals_df, alert_keys).select(
        *alert_keys, "position", "blocked_rows", *_SAMPLE_COLUMNS
    )


def build_sample_alerts(sample_df: DataFrame) -> DataFrame:
    """Build one alert per table and export, listing its rows from the output of `sample_rejected_rows`."""
    lines = F.array_sort(
        F.collect_list(F.struct("position", row_json(_SAMPLE_COLUMNS).alias("line")))
    )["line"]
    by_export = sample_df.groupBy(
        "table_name",
        F.col("export_date").cast("string").alias("source"),
        "blocked_rows",
    )
    body = F.format_string(
        "%d row(s) blocked, starting with:\n%s",
        "blocked_rows",
        F.array_join("lines", "\n"),
    )
    return _format_alerts(by_export.agg(lines.alias("lines")), body)


def build_load_alerts(ledger_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Build one alert per batch that failed, was held, or had malformed or rejected rows.

    Each alert lists the batch's counts, its findings, and the first rows rejected by the rules.
    """
    batch_keys = ["table_name", "source"]
    details_df = findings_df.groupBy(*batch_keys).agg(
        F.array_sort(F.collect_list("message")).alias("messages"),
        F.max("blocked_rows").alias("blocked_rows"),
    )
    flagged_df = ledger_df.filter(
        "malformed + rule_rejected + orphan_rejected > 0 OR status RLIKE '^(held|error)'"
    )
    summary_line = F.format_string(
        "%s: %d malformed, %d repaired, %d rejected by rules, %d without a parent",
        *("status", "malformed", "rows_repaired", "rule_rejected", "orphan_rejected"),
    )
    label_sql = "concat_ws(' ', 'Blocked record', row.position)"
    rejected_lines = F.expr(
        f"transform(blocked_rows, row -> {label_sql} || ': ' || row.record)"
    )
    return _format_alerts(
        join_lookup(flagged_df, details_df, batch_keys),
        F.concat_ws("\n", summary_line, "messages", rejected_lines),
    )


def _format_alerts(batches_df: DataFrame, body: Column) -> DataFrame:
    subject = F.format_string(
        "Data quality findings in %s (%s)", "table_name", "source"
    )
    return batches_df.select(
        "table_name", "source", subject.alias("subject"), body.alias("body")
    )

"""Test business rule validation and reporting."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayhouse.quality import foreign_keys
from stayhouse.quality.alerts import sample_rejected_rows, build_sample_alerts
from stayhouse.quality.exports import REMEDIATION_MESSAGE, check_exports
from stayhouse.quality.quarantine import split_by_rules
from stayhouse.quality.rules import apply_rules, count_findings
from stayhouse.schema import COSTS, DATES, INVENTORY, REVENUE
from stayhouse.session import configured
from tests.support.tables import make_df, collect_sorted_tuples


def _make_revenue_df(spark, *sales):
    rows = [
        {
            "room_revenue_id": f"R{i:02d}",
            "rooms_sold": sold,
            "total_rooms_available": available,
        }
        | {
            "gross_room_revenue": gross and Decimal(gross),
            "export_date": date(2026, 6, 1),
        }
        for i, (sold, available, gross) in enumerate(sales)
    ]
    return make_df(spark, REVENUE, rows)


def test_repairs_run_before_rejections_and_nulls_pass_all_rules(spark, warehouse):
    revenue_df = _make_revenue_df(
        spark,
        (2, 10, 900),
        (0, 10, 500),
        (5, 4, -200),
        (0, 10, -1),
        (None, None, None),
        (0, -1, 5),
    )
    valid_df, rejected_df = split_by_rules(warehouse, REVENUE, revenue_df, "tonight")
    assert collect_sorted_tuples(valid_df, "room_revenue_id", "gross_room_revenue") == [
        ("R00", 900),
        ("R03", 0),
        ("R04", None),
    ]
    assert collect_sorted_tuples(
        rejected_df, "room_revenue_id", "gross_room_revenue", "violations"
    ) == [
        ("R01", 500, "zero_sold"),
        ("R02", 0, "oversold"),
        ("R05", 5, "zero_sold,oversold"),
    ]
    assert collect_sorted_tuples(
        count_findings(apply_rules(revenue_df)), "rule", "severity", "row_count"
    ) == [
        ("negative", "repair", 2),
        ("oversold", "reject", 2),
        ("zero_sold", "reject", 2),
    ]


def test_money_columns_are_inferred_by_name_unless_specified(spark):
    costs_df = make_df(spark, COSTS, [(-1, -1, Decimal(-1))])
    assert collect_sorted_tuples(apply_rules(costs_df), *COSTS.content) == [(-1, 0, 0)]
    assert collect_sorted_tuples(
        apply_rules(costs_df, money=["cost_amount"]), *COSTS.content
    ) == [(-1, -1, 0)]


def test_table_without_rule_columns_passes_validation(spark):
    assert collect_sorted_tuples(
        apply_rules(make_df(spark, DATES, [(-1,)])), "findings", "violations"
    ) == [("", "")]


def test_alert_counts_all_rejected_rows_and_lists_first_ten(spark):
    sample = sample_rejected_rows(
        _make_revenue_df(spark, *[(9, 1, 5)] * 12), make_df(spark, INVENTORY, [])
    )
    (alert,) = build_sample_alerts(sample).collect()
    headline, *lines = alert.body.splitlines()
    assert headline.startswith("12 row(s) blocked")
    assert [f"R{i:02d}" in line for i, line in enumerate(lines)] == [True] * 10


def test_check_exports_reports_a_message_per_finding(drop):
    folder = drop(
        {
            "desk/fact_room_revenue_daily.csv": "rooms_sold,gross_room_revenue\n0,500\n0,7\n1,-3\n"
        }
    )
    result = check_exports(folder, "desk/fact_room_revenue_daily.csv")
    assert (result.status, result.recommendations) == (
        "warning",
        (REMEDIATION_MESSAGE,),
    )
    assert result.report.first().messages == [
        "gross_room_revenue is above 0 although no room was sold in 2 row(s)",
        "gross_room_revenue was negative and is now 0 in 1 row(s)",
    ]
    assert check_exports(folder, "fact_booking.csv").status == "error"


@pytest.mark.parametrize(
    "inline_keys", [0, foreign_keys.INLINE_KEYS], ids=["large-parent", "small-parent"]
)
def test_hot_and_null_foreign_keys_do_not_cause_partition_skew(
    spark, monkeypatch, inline_keys
):
    monkeypatch.setattr(foreign_keys, "INLINE_KEYS", inline_keys)
    dates_df = make_df(spark, DATES, [(1,), (2,)])
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "id AS turn", "nullif(id % 4, 0) AS date_key", "1L AS room_type_id"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        sequence_expr = f"IF(date_key = 2, 4000, {foreign_keys.PREEXISTING_SEQUENCE})"
        date_fk_table = replace(INVENTORY, foreign_keys=INVENTORY.foreign_keys[:1])
        parent_keys = foreign_keys.resolve_parent_keys(
            [date_fk_table], lambda table: dates_df, sequence_expr
        )
        flagged = foreign_keys.flag_orphans(date_fk_table, df, parent_keys, "turn")
        flagged = flagged.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(flagged) == 9000
        and max(Counter(row.task for row in flagged).values()) < 2250
    )
    assert all(
        bool(row.missing)
        == (row.date_key == 3 or (row.date_key == 2 and row.turn <= 4000))
        for row in flagged
    )

"""Data quality reports that run on a dataset directory."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayhouse.defaults import LAST_EXPORT_DATE
from stayhouse.loading.history import get_first_versions, get_loadable_rows
from stayhouse.quality.alerts import ALERTS, sample_rejected_rows, build_sample_alerts
from stayhouse.quality.exports import check_exports
from stayhouse.quality.foreign_keys import orphan_report
from stayhouse.quality.health import (
    describe_columns,
    summarise_rule_findings,
    compute_table_health,
)
from stayhouse.quality.quarantine import split_by_rules
from stayhouse.quality.rules import apply_rules, count_findings
from stayhouse.schema import DISTRIBUTION, INVENTORY, MONEY, REVENUE
from stayhouse.sources.dataset import read_table, read_tables, restore_drop_folder
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import Warehouse, new_load_id

log = logging.getLogger(__name__)


def check_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export files violate business rules and should be fixed before upload."""
    return check_exports(restore_drop_folder(spark, data_dir)).report.drop("messages")


def warehouse_health(
    spark: SparkSession, data_dir: str, as_of: date = LAST_EXPORT_DATE
) -> DataFrame:
    """Report the row count, null and duplicate keys, and freshness of each fact table."""
    return compute_table_health(partial(read_table, spark, data_dir), as_of)


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each business-rule finding in the fact tables."""
    return summarise_rule_findings(partial(read_table, spark, data_dir)).drop("message")


def clamp_negative_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distribution costs with negative amounts clamped to 0, and log the repairs per column.

    Money columns are selected by type here, because matching by name would miss `marketing_spend`.
    """
    money_columns = [
        name for name, dtype in DISTRIBUTION.columns.items() if dtype == MONEY
    ]
    repaired_df = apply_rules(
        read_table(spark, data_dir, DISTRIBUTION), money=money_columns
    )
    for finding in count_findings(repaired_df).collect():
        log.warning("%s: %s", DISTRIBUTION.name, finding.message)
    return repaired_df.select(
        "distribution_cost_id",
        "date_key",
        "channel_id",
        *money_columns,
        "export_date",
        "repaired_columns",
    )


def revenue_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split room revenue into clean and quarantine tables, and return the quarantined rows."""
    revenue_df = read_table(spark, data_dir, REVENUE)
    _, rejected_df = split_by_rules(
        Warehouse.temporary(spark), REVENUE, revenue_df, new_load_id()
    )
    return rejected_df


def violation_alert_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each export with rejected rows, and return each alert's sample of up to ten rows."""
    sample_df = materialize(
        sample_rejected_rows(*read_tables(spark, data_dir, REVENUE, INVENTORY)),
        "blocked",
    )
    Warehouse.temporary(spark).append(
        ALERTS, build_sample_alerts(sample_df), new_load_id()
    )
    return sample_df


def fk_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphan values of every foreign key in the star schema, with up to five examples each."""
    return orphan_report(partial(read_table, spark, data_dir))


def clean_room_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired revenue rows that pass the rules, without orphans or missing values, deduplicated by id.

    The first valid version of each id is kept, which is also the version that loads keep.
    """
    return get_first_versions(
        REVENUE, get_loadable_rows(REVENUE, partial(read_table, spark, data_dir))
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every warehouse column with its description, type, key role, null count and value range."""
    return describe_columns(partial(read_table, spark, data_dir))

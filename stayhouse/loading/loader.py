"""The validated, insert-only load used by every sync, backfill and stream.

A load takes many batches per table, such as files or nightly exports, and gives the same result as
loading them sequentially, without looping over them. A sequential load inserts exactly those valid
rows whose batch is the first to contain their key, which takes one aggregation and one join.

Incoming rows have their table's columns plus:

- `source`: the batch name;
- `load_batch`: the batch sequence number, absent if there is only one batch;
- `place`: an increasing position within the batch, absent if its rows are unordered;
- `outcome`: null, or why the row is already excluded, such as 'blank' or 'malformed';
- `reason` and `record`: the error and raw text of malformed records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import row_json
from stayhouse.loading.findings import FINDINGS, build_findings, count_outcomes
from stayhouse.loading.ledger import LEDGER, ledger_entries
from stayhouse.operators.joins import join_lookup, flag_candidate_keys, union_all
from stayhouse.plans.retries import run_with_retries
from stayhouse.quality.alerts import ALERTS, build_load_alerts
from stayhouse.quality.foreign_keys import (
    PREEXISTING_SEQUENCE,
    resolve_parent_keys,
    first_missing_value,
    flag_orphans,
)
from stayhouse.quality.quarantine import quarantine
from stayhouse.quality.rules import ROOM_CAP, apply_rules
from stayhouse.schema import FACTS, TABLES, Table
from stayhouse.session import run_concurrently
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import LOAD_BATCH, LOAD_ID, Warehouse, new_load_id

_AUDIT_COLUMNS = dict.fromkeys(
    (
        "table_name",
        "source",
        "outcome",
        "repaired_columns",
        "findings",
        "missing",
        "reason",
        "record",
        "text",
    ),
    "string",
) | {"number": "bigint", "place": "bigint"}
_INSERTED_SQL = "outcome = 'inserted'"
_REJECTED_SQL = "outcome IN ('malformed', 'rule_rejected', 'orphan')"
_DATE_KEY_COLUMNS = ("date_key", "review_date")


def is_blank(table: Table) -> Column:
    """Return a condition that is true when every column except the export date is null."""
    return F.expr(" AND ".join(f"{name} IS NULL" for name in table.content))


def as_one_batch(table: Table, df: DataFrame, source: str) -> DataFrame:
    """Prepare a table's rows as a single incoming batch."""
    return df.select(
        *table.columns,
        F.lit(source).alias("source"),
        F.when(is_blank(table), "blank").alias("outcome"),
    )


def as_nightly_batches(table: Table, df: DataFrame) -> DataFrame:
    """Prepare a table's rows as one incoming batch per `export_date`, oldest first."""
    export_date = F.col("export_date")
    return as_one_batch(table, df, "").withColumns(
        {"source": export_date.cast("string"), LOAD_BATCH: F.unix_date(export_date)}
    )


@dataclass(frozen=True)
class Load:
    """A single warehouse load. Rerunning it with the same `load_id` completes any unfinished steps.

    A `strict` load holds back every batch that has any finding. With `in_arrival_order`, batch
    sequence numbers apply across tables, so a row matches parent rows from this load only if they
    arrived before it.
    If `keyless_facts_count` is false, a parent fact table with only null keys is treated as empty.
    The `noted` columns are retained even for rows that aren't inserted, and returned by `outcomes`.
    `on_stored` is called for each table after its rows are written, before it is marked complete.
    """

    warehouse: Warehouse
    load_id: str = field(default_factory=new_load_id)
    room_cap: int = ROOM_CAP
    strict: bool = False
    in_arrival_order: bool = False
    keyless_facts_count: bool = True
    noted: Sequence[str] = ()
    on_stored: Callable[[Table], None] | None = None

    def run(self, incoming: Mapping[Table, DataFrame]) -> DataFrame:
        """Load tables in dependency order, independent ones concurrently, and return the ledger.

        A table's rows are written together with the outcomes of all its incoming rows. Quarantine,
        findings, ledger and alerts derive from those outcomes, so they stay consistent across retries.
        If a table's write fails twice, its batches get the status 'error' and the other tables continue.
        """
        warehouse, load_id = self.warehouse, self.load_id
        if incoming and not warehouse.has_load(LEDGER, load_id):
            failures = {}
            for tables in _group_by_dependency_depth(incoming):
                failures |= self._store({table: incoming[table] for table in tables})
            outcome_dfs = [
                _build_failure_outcomes(table, incoming[table], message)
                for table, message in failures.items()
            ]
            if stored_tables := incoming.keys() - failures.keys():
                outcome_dfs.append(
                    warehouse.read_notes(
                        stored_tables, load_id, Table("notes", _AUDIT_COLUMNS).ddl
                    )
                )
            self._keep_books(union_all(outcome_dfs))
        ledger_df = warehouse.read_load(LEDGER, load_id).drop(LOAD_BATCH)
        if incoming:
            warehouse.append_new(
                ALERTS,
                build_load_alerts(ledger_df, warehouse.read_load(FINDINGS, load_id)),
                load_id,
            )
        return ledger_df

    def outcomes(self, table: Table) -> DataFrame:
        """Return the `noted` columns and the `outcome` of each of a table's incoming rows in this load.

        The outcome is 'blank', 'malformed', 'rule_rejected', 'orphan', 'held', 'skipped' or 'inserted',
        whichever applies first.
        """
        columns = {name: table.columns[name] for name in self.noted} | {
            "outcome": "string"
        }
        return self.warehouse.read_notes(
            [table], self.load_id, Table("notes", columns).ddl
        )

    def _keep_books(self, outcomes_df: DataFrame) -> None:
        """Write the quarantine and findings, then the ledger, which marks the load as complete."""
        warehouse, load_id = self.warehouse, self.load_id
        counts_df = materialize(count_outcomes(outcomes_df), "tallies")
        writes = [
            lambda: quarantine(warehouse, outcomes_df.filter(_REJECTED_SQL), load_id),
            lambda: warehouse.append(
                FINDINGS, build_findings(outcomes_df, counts_df), load_id
            ),
        ]
        run_concurrently(warehouse.spark, lambda write: write(), writes)
        warehouse.append(LEDGER, ledger_entries(counts_df, self.strict), load_id)

    def _store(self, incoming: Mapping[Table, DataFrame]) -> dict[Table, str]:
        """Write the tables this load has not written yet and return an error message per failed table."""
        warehouse = self.warehouse
        load_id = self.load_id
        failures = {}
        pending = {
            table: df
            for table, df in incoming.items()
            if not warehouse.has_load(table, load_id)
        }
        classified = self._judge(pending)

        def write_table(table: Table) -> None:
            audit_columns = [
                *_AUDIT_COLUMNS,
                *(name for name in self.noted if name in table.columns),
            ]
            try:
                run_with_retries(
                    lambda: warehouse.append_where(
                        table, classified[table], _INSERTED_SQL, audit_columns, load_id
                    ),
                    retries=1,
                )
            except (Py4JJavaError, PySparkException, OSError) as error:
                if warehouse.has_load(table, load_id):
                    raise
                failures[table] = str(error).strip().partition("\n\tat ")[0]
            if self.on_stored and table not in failures:
                self.on_stored(table)

        run_concurrently(warehouse.spark, write_table, classified)
        for table in incoming.keys() - classified.keys():
            warehouse.announce(table, load_id)
        return failures

    def _judge(self, incoming: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Repair and validate the rows of mutually independent tables and assign each row's `outcome`."""
        if not incoming:
            return {}
        sequence_sql = (
            f"IF({LOAD_ID} = '{self.load_id}', {LOAD_BATCH}, {PREEXISTING_SEQUENCE})"
            if self.in_arrival_order
            else str(PREEXISTING_SEQUENCE)
        )
        parent_keys = resolve_parent_keys(incoming, self._read_parent, sequence_sql)

        def validate_table(table: Table) -> DataFrame:
            df = apply_rules(incoming[table], self.room_cap)
            df = flag_orphans(
                table, df, parent_keys, LOAD_BATCH if self.in_arrival_order else "0"
            )
            df = _assign_outcome(
                df,
                "CASE WHEN violations <> '' THEN 'rule_rejected' WHEN missing <> '' THEN 'orphan' END",
            )
            return _hold_invalid_batches(df) if self.strict else df

        validated = dict(
            zip(
                incoming,
                run_concurrently(self.warehouse.spark, validate_table, incoming),
            )
        )
        conflicting_keys_df = self._contested_keys(validated)
        return {
            table: _add_quarantine_details(
                table, _mark_first_rows_inserted(table, df, conflicting_keys_df)
            )
            for table, df in validated.items()
        }

    def _read_parent(self, table: Table) -> DataFrame:
        df = self.warehouse.read(table, lineage=True)
        return (
            df
            if self.keyless_facts_count or table not in FACTS
            else df.dropna(subset=list(table.key))
        )

    def _contested_keys(self, validated: Mapping[Table, DataFrame]) -> DataFrame:
        """Return the keys that are already stored or occur in several batches, with their `_first` sequence number.

        Only rows with these keys can be skipped. All tables share the same Spark jobs. In new tables,
        keys can only conflict between batches, so a single batch does not need to be scanned at all.
        """
        keys_df = union_all(
            _keys(table, df.filter("outcome IS NULL"), _turn(df))
            for table, df in validated.items()
        )
        key_columns = [name for name in keys_df.columns if name != "_turn"]
        if not all(map(self.warehouse.is_new, validated)):
            keys_df = self._with_stored_keys(validated, keys_df, key_columns)
        elif not any(LOAD_BATCH in df.columns for df in validated.values()):
            return keys_df.withColumnRenamed("_turn", "_first").limit(0)
        sequence_ranges_df = keys_df.groupBy(*key_columns).agg(
            F.min("_turn").alias("_first"), F.max("_turn").alias("_last")
        )
        return materialize(sequence_ranges_df.filter("_first < _last"), "contested")

    def _with_stored_keys(
        self,
        tables: Iterable[Table],
        incoming_keys_df: DataFrame,
        key_columns: Sequence[str],
    ) -> DataFrame:
        """Union the incoming keys with the stored keys that may match them.

        Stored keys are restricted to the batch's date range, which enables file skipping, and are
        prefiltered by the batch's keys before any shuffle.
        """
        valid_keys_df = materialize(incoming_keys_df, "keys")
        date_filters = _build_date_range_filters(valid_keys_df)

        def read_stored_keys(table: Table) -> DataFrame:
            df = self.warehouse.read_without(table, self.load_id)
            for name in date_filters.keys() & table.key:
                df = df.filter(date_filters[name])
            return _keys(table, df, str(PREEXISTING_SEQUENCE))

        stored_keys_df = (
            flag_candidate_keys(
                union_all(map(read_stored_keys, tables)), valid_keys_df, key_columns
            )
            .filter("_listed")
            .drop("_listed")
        )
        return valid_keys_df.unionByName(stored_keys_df)


def _turn(df: DataFrame) -> str:
    return f"bigint({LOAD_BATCH if LOAD_BATCH in df.columns else 0})"


def _keys(table: Table, df: DataFrame, sequence_sql: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name", *table.key, f"{sequence_sql} AS _turn"
    )


def _build_date_range_filters(keys_df: DataFrame) -> dict[str, Column]:
    """Build a min/max range filter for each date key column, also allowing nulls."""
    date_columns = [name for name in _DATE_KEY_COLUMNS if name in keys_df.columns]
    bounds = (
        keys_df.agg(
            *(F.struct(F.min(name), F.max(name)) for name in date_columns)
        ).first()
        if date_columns
        else ()
    )
    return {
        name: F.col(name).isNull() | F.col(name).between(*min_max)
        for name, min_max in zip(date_columns, bounds)
    }


def _build_failure_outcomes(table: Table, df: DataFrame, message: str) -> DataFrame:
    """Build one 'error' outcome per batch of a table that could not be written."""
    values = {
        "table_name": table.name,
        "source": F.col("source"),
        "outcome": "error",
        "reason": message,
    }
    return df.select(
        *(
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in _AUDIT_COLUMNS.items()
        )
    ).distinct()


def _group_by_dependency_depth(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables by the length of their longest foreign key chain, parents first."""

    def get_depth(table: Table) -> int:
        return max(
            (
                get_depth(TABLES[foreign_key.parent]) + 1
                for foreign_key in table.foreign_keys
            ),
            default=0,
        )

    depths = {table: get_depth(table) for table in tables}
    return [
        [table for table in depths if depths[table] == level]
        for level in sorted(set(depths.values()))
    ]


def _assign_outcome(df: DataFrame, outcome_sql: str) -> DataFrame:
    """Fill null `outcome` values from a SQL expression."""
    return df.withColumn("outcome", F.expr(f"coalesce(outcome, {outcome_sql})"))


def _hold_invalid_batches(df: DataFrame) -> DataFrame:
    invalid_df = df.filter("outcome = 'malformed' OR findings <> '' OR missing <> ''")
    held_batches_df = materialize(
        invalid_df.selectExpr("source", "'held' AS _held").distinct(), "held"
    )
    return _assign_outcome(join_lookup(df, held_batches_df, ["source"]), "_held").drop(
        "_held"
    )


def _mark_first_rows_inserted(
    table: Table, df: DataFrame, conflicting_keys_df: DataFrame
) -> DataFrame:
    first_batches_df = conflicting_keys_df.filter(
        F.col("table_name") == table.name
    ).select(*table.key, "_first")
    return _assign_outcome(
        join_lookup(df, first_batches_df, table.key),
        f"IF(_first < {_turn(df)}, 'skipped', 'inserted')",
    ).drop("_first")


def _add_quarantine_details(table: Table, df: DataFrame) -> DataFrame:
    """Populate the quarantine's `reason` and `record` columns for rejected rows."""
    details = {
        "reason": F.expr(
            "IF(outcome = 'orphan', 'no parent for ' || missing, violations)"
        ),
        "record": row_json(TABLES[table.name].columns),
    }
    if "record" in df.columns:
        details = {name: F.coalesce(name, column) for name, column in details.items()}
    details = {
        name: F.when(F.expr(_REJECTED_SQL), column) for name, column in details.items()
    }
    position = F.col("place") if "place" in df.columns else F.lit(None).cast("bigint")
    return df.withColumns(
        {
            "table_name": F.lit(table.name),
            "place": position,
            **details,
            **first_missing_value(table),
        }
    )

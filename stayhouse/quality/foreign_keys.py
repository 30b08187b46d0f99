"""Foreign-key checks. Null values are never orphans, and keys with an empty parent are skipped."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import concat_matching_labels
from stayhouse.operators.joins import join_lookup, flag_candidate_keys, union_all
from stayhouse.operators.ranking import get_top_n_per_key
from stayhouse.schema import FACTS, TABLES, ForeignKey, Table
from stayhouse.session import create_literal_df, get_shuffle_partitions
from stayhouse.storage.scratch import materialize

MAX_EXAMPLES = 5

# Dimensions and member kinds with at most this many keys are inlined as literals and checked during the scan.
INLINE_KEYS = 2_000

# Sequence number of the rows that were stored before the load started.
PREEXISTING_SEQUENCE = -(2**62)

_POSITION_COLUMNS = ("source", "place")

TableReader = Callable[[Table], DataFrame]


def _parent_row_filter(key: ForeignKey) -> Column:
    """Return a predicate for the parent rows that the foreign key may reference."""
    return (
        F.lit(True)
        if key.member_kind is None
        else F.col("member_kind") == key.member_kind
    )


@dataclass(frozen=True)
class ParentKeys:
    """The parent key values that a foreign key may reference.

    `keys` holds each `value` with its arrival sequence number, `since`. `opened` is the lowest of those
    numbers, or None if the parent is empty. `listed` is `keys` collected to the driver, and is set only
    for dimension parents small enough to inline.
    """

    keys: DataFrame
    opened: int | None
    listed: Mapping[int, int] | None = None


def resolve_parent_keys(
    child_tables: Iterable[Table],
    reader: TableReader,
    sequence_sql: str = str(PREEXISTING_SEQUENCE),
) -> dict[ForeignKey, ParentKeys]:
    """Return the parent keys for every foreign key of `child_tables`.

    `sequence_sql` is a SQL expression for a parent row's arrival sequence number.
    """
    keys = {key for table in child_tables for key in table.foreign_keys}
    parents = {}
    for table in {TABLES[key.parent] for key in keys}:
        rows = reader(table).selectExpr(*table.key, f"{sequence_sql} AS since")
        referencing_keys = [key for key in keys if key.parent == table.name]
        parents |= (
            _resolve_fact_parents if table in FACTS else _resolve_dimension_parents
        )(rows, referencing_keys)
    return parents


def _select_parent_keys(key: ForeignKey, rows: DataFrame) -> DataFrame:
    return rows.filter(_parent_row_filter(key)).selectExpr(
        f"{key.parent_column} AS value", "since"
    )


def _resolve_fact_parents(
    rows: DataFrame, referencing_keys: Sequence[ForeignKey]
) -> dict[ForeignKey, ParentKeys]:
    """Resolve the keys of a fact table, which is assumed too large to inline.

    One pre-existing row is enough to show that the table is not empty, which avoids a full aggregation.
    """
    min_sequence = (
        rows.agg(F.min("since")).first()[0]
        if rows.filter(f"since = {PREEXISTING_SEQUENCE}").isEmpty()
        else PREEXISTING_SEQUENCE
    )
    return {
        key: ParentKeys(_select_parent_keys(key, rows), min_sequence)
        for key in referencing_keys
    }


def _resolve_dimension_parents(
    rows: DataFrame, referencing_keys: Sequence[ForeignKey]
) -> dict[ForeignKey, ParentKeys]:
    sequence_cols = (
        F.when(_parent_row_filter(key), F.col("since")) for key in referencing_keys
    )
    key_stats = dict(
        zip(
            referencing_keys,
            rows.agg(
                *(F.struct(F.count(col), F.min(col)) for col in sequence_cols)
            ).first(),
        )
    )
    inline_keys: dict[ForeignKey, dict[int, int]] = {
        key: {} for key, (size, _) in key_stats.items() if size <= INLINE_KEYS
    }
    if inline_keys:
        inline_keys_df = union_all(
            _select_parent_keys(key, rows).withColumn(
                "asker", F.lit(referencing_keys.index(key))
            )
            for key in inline_keys
        )
        for value, sequence, key_index in sorted(
            inline_keys_df.dropna().collect(), reverse=True
        ):
            inline_keys[referencing_keys[key_index]][value] = sequence
    return {
        key: ParentKeys(
            _select_parent_keys(key, rows), min_sequence, inline_keys.get(key)
        )
        for key, (_, min_sequence) in key_stats.items()
    }


def flag_orphans(
    table: Table,
    rows: DataFrame,
    parents: Mapping[ForeignKey, ParentKeys],
    sequence_sql: str = "0",
) -> DataFrame:
    """Add `missing`, a comma-separated list of the foreign-key columns with no matching parent ('' if none).

    A row matches only parents that arrived before its own sequence number, given by the SQL expression
    `sequence_sql`. Rows are never shuffled on a foreign key alone, which avoids skew from hot or null keys.
    """
    flagged_df, orphan_conditions = rows, {}
    for key in table.foreign_keys:
        parent = parents[key]
        if parent.opened is None:
            continue
        if parent.listed is None:
            flagged_df = _join_unresolved_keys(flagged_df, rows, key, parent)
            has_parent_sql = f"_{key.column}_doubt IS NULL OR _{key.column}_doubt.since < {sequence_sql}"
        else:
            has_parent_sql = _inline_key_check_sql(
                key.column, parent.listed, sequence_sql
            )
        orphan_conditions[key.column] = (
            f"{key.column} IS NOT NULL AND {parent.opened} < {sequence_sql} AND ({has_parent_sql}) IS NOT TRUE"
        )
    return flagged_df.withColumn(
        "missing", concat_matching_labels(orphan_conditions)
    ).drop(*(f"_{name}_doubt" for name in orphan_conditions))


def _inline_key_check_sql(
    column: str, sequence_by_value: Mapping[int, int], sequence_sql: str
) -> str:
    preexisting_values = "".join(
        f", {value:d}L"
        for value, sequence in sequence_by_value.items()
        if sequence == PREEXISTING_SEQUENCE
    )
    new_entries = ", ".join(
        f"{value:d}L, {sequence:d}L"
        for value, sequence in sequence_by_value.items()
        if sequence != PREEXISTING_SEQUENCE
    )
    return f"{column} IN (NULL{preexisting_values})" + (
        f" OR map({new_entries})[{column}] < {sequence_sql}" if new_entries else ""
    )


def _join_unresolved_keys(
    flagged_df: DataFrame, rows: DataFrame, key: ForeignKey, parent: ParentKeys
) -> DataFrame:
    """Look up the distinct key values in a large parent, and join back those not stored before the load.

    There are usually few enough for Spark to broadcast, but the join is salted in case there are not. The
    salt is a hash of `source` and `place` when both exist, which avoids reading all the other columns.
    """
    salt_columns = (
        _POSITION_COLUMNS
        if set(_POSITION_COLUMNS) <= set(rows.columns)
        else rows.columns
    )
    salt = F.pmod(
        F.xxhash64(*salt_columns), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    child_keys_df = materialize(
        rows.select(F.col(key.column).alias("value"), salt.alias("_salt"))
        .dropna()
        .distinct(),
        "used",
    )
    matched_df = (
        flag_candidate_keys(parent.keys, child_keys_df, ["value"])
        .filter("_listed")
        .groupBy("value")
        .agg(F.min("since").alias("since"))
    )
    unresolved_df = child_keys_df.join(matched_df, "value", "left").filter(
        f"NOT since <=> {PREEXISTING_SEQUENCE}"
    )
    unresolved_df = unresolved_df.selectExpr(
        f"value AS {key.column}", "_salt", f"struct(since) AS _{key.column}_doubt"
    )
    return join_lookup(
        flagged_df.withColumn("_salt", salt),
        materialize(unresolved_df, "doubts"),
        [key.column, "_salt"],
    ).drop("_salt")


def drop_orphans(table: Table, rows: DataFrame, reader: TableReader) -> DataFrame:
    """Return the rows that satisfy all of the table's foreign keys."""
    return (
        flag_orphans(table, rows, resolve_parent_keys([table], reader))
        .filter("missing = ''")
        .drop("missing")
    )


def first_missing_value(table: Table) -> dict[str, Column]:
    """Return the value of the first column listed in `missing`, as `number` or `text` depending on its type."""
    expressions = {"number": "bigint(NULL)", "text": "string(NULL)"}
    for key in table.foreign_keys:
        value_type = "text" if table.columns[key.column] == "string" else "number"
        expressions[value_type] = (
            f"IF(substring_index(missing, ',', 1) = '{key.column}', {key.column}, {expressions[value_type]})"
        )
    return {
        value_type: F.expr(expression) for value_type, expression in expressions.items()
    }


def summarise_orphans(
    orphans_df: DataFrame, keys: Sequence[str], examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Count orphan values and rows per key, and list the smallest values as examples.

    `orphans_df` must hold distinct `number` or `text` values with their `count`.
    """
    totals_df = orphans_df.groupBy(*keys).agg(
        F.count("*").alias("orphan_values"), F.sum("count").alias("orphan_rows")
    )
    examples_sql = "array_sort(collect_list(struct(position, coalesce(text, string(number)) AS value))).value"
    smallest_values_df = get_top_n_per_key(
        orphans_df, keys, ["number", "text"], examples
    )
    examples_df = smallest_values_df.groupBy(*keys).agg(
        F.expr(f"array_join({examples_sql}, ',') AS examples")
    )
    return totals_df.join(examples_df, list(keys)).withColumn(
        "has_more", F.col("orphan_values") > examples
    )


def orphan_report(
    reader: TableReader, tables: Sequence[Table] = FACTS, examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Report orphan counts and the smallest orphan values for each foreign key, including advisory keys.

    Each fact table is scanned once for all its keys, and values are aggregated before the join to the parents.
    """
    keys = {table: (*table.foreign_keys, *table.advisory_keys) for table in tables}
    parents = {_get_parent_name(key): key for table in tables for key in keys[table]}
    child_values_df = union_all(
        reader(table).selectExpr(
            f"'{table.name}' AS table_name",
            _unpivot_foreign_keys_sql(table, keys[table]),
        )
        for table in tables
        if keys[table]
    )
    parent_dfs = [
        reader(TABLES[key.parent])
        .filter(_parent_row_filter(key))
        .selectExpr(
            f"'{name}' AS parent",
            *_typed_value_sql(TABLES[key.parent], key.parent_column),
        )
        for name, key in parents.items()
    ]
    parent_values_df = union_all(parent_dfs)
    non_empty_parents_df = union_all(df.select("parent").limit(1) for df in parent_dfs)
    parent_has_rows = F.col("parent").isin(
        [row.parent for row in non_empty_parents_df.collect()]
    )
    value_counts_df = (
        child_values_df.filter(parent_has_rows)
        .dropna("all", subset=["number", "text"])
        .groupBy(*child_values_df.columns)
        .count()
    )
    orphans_df = materialize(
        join_lookup(
            value_counts_df,
            parent_values_df.distinct(),
            parent_values_df.columns,
            "left_anti",
        ),
        "orphans",
    )

    join_keys = ["table_name", "column_name"]
    foreign_keys_df = create_literal_df(
        child_values_df.sparkSession,
        [
            {
                "table_name": table.name,
                "column_name": key.column,
                "parent": _get_parent_name(key),
            }
            for table in tables
            for key in keys[table]
        ],
    )
    return (
        foreign_keys_df.withColumn("checked", parent_has_rows)
        .join(summarise_orphans(orphans_df, join_keys, examples), join_keys, "left")
        .fillna(
            {"orphan_values": 0, "orphan_rows": 0, "examples": "", "has_more": False}
        )
        .selectExpr(
            *join_keys,
            "CASE WHEN NOT checked THEN 'skipped' WHEN orphan_values > 0 THEN 'violated' ELSE 'ok' END AS status",
            "orphan_values",
            "orphan_rows",
            "examples",
            "has_more",
        )
    )


def _get_parent_name(key: ForeignKey) -> str:
    return key.member_kind or key.parent


def _typed_value_sql(table: Table, column: str) -> list[str]:
    """Return SQL for separate `number` and `text` columns, so that each type keeps its own sort order."""
    number, text = (
        ("NULL", column) if table.columns[column] == "string" else (column, "NULL")
    )
    return [f"bigint({number}) AS number", f"string({text}) AS text"]


def _unpivot_foreign_keys_sql(table: Table, keys: Sequence[ForeignKey]) -> str:
    struct_fields = (
        [
            f"'{key.column}' AS column_name",
            f"'{_get_parent_name(key)}' AS parent",
            *_typed_value_sql(table, key.column),
        ]
        for key in keys
    )
    return "inline(array({}))".format(
        ", ".join(f"struct({', '.join(fields)})" for fields in struct_fields)
    )

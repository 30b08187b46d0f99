"""Schema evolution for exports that contain columns beyond their table's schema.

A header can be arbitrary text, so its column is stored under a generated name, which `extra_columns` maps
back to the header. If later values no longer fit its type, a column of a wider type is added alongside it.
Existing rows are never rewritten, and readers see a single column of the widest type.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.text import row_key
from stayhouse.operators.joins import union_all
from stayhouse.schema import TABLES, Table
from stayhouse.session import create_empty_df
from stayhouse.sources.profiling import logical_type
from stayhouse.storage.warehouse import Warehouse

EXTRA_COLUMNS = Table(
    "extra_columns",
    dict.fromkeys(["table_name", "column_name", "logical_type"], "string"),
)

# The Spark type of each logical type. Order matters: a type must come after those that can widen to it.
STORED_TYPES = {
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "STRING": "string",
}

# Flags that the collectors format inconsistently, and that are therefore stored as strings.
ALWAYS_STRING_COLUMNS = ("breakfast_included",)


@dataclass(frozen=True, order=True)
class ExtraColumn:
    table_name: str
    column_name: str
    logical_type: str

    @property
    def stored_name(self) -> str:
        return f"extra_{hashlib.sha256(f'{self.logical_type} {self.column_name}'.encode()).hexdigest()[:16]}"

    @property
    def stored_type(self) -> str:
        return STORED_TYPES[self.logical_type]

    @property
    def value_sql(self) -> str:
        """The SQL expression that extracts the stored column from a record's `extras` map."""
        header_sql = f"string(X'{self.column_name.encode().hex()}')"
        return f"try_cast(extras[{header_sql}] AS {self.stored_type}) AS {self.stored_name}"


def extend_table_schema(table: Table, added_columns: Sequence[ExtraColumn]) -> Table:
    """Return the table definition extended with `added_columns`, using their stored names and types."""
    columns = {column.stored_name: column.stored_type for column in added_columns}
    return (
        replace(table, columns={**table.columns, **columns}) if added_columns else table
    )


def extra_columns(warehouse: Warehouse) -> dict[str, list[ExtraColumn]]:
    """Return the extra columns registered for each table, narrower types first."""
    columns = {ExtraColumn(*row) for row in warehouse.read(EXTRA_COLUMNS).collect()}
    columns_by_table = defaultdict(list)
    type_order = list(STORED_TYPES)
    for column in sorted(
        columns,
        key=lambda column: (column.column_name, type_order.index(column.logical_type)),
    ):
        columns_by_table[column.table_name].append(column)
    return columns_by_table


def add_extra_columns(
    warehouse: Warehouse, records_df: DataFrame, load_id: str
) -> dict[str, list[ExtraColumn]]:
    """Add a column to each table for every header in the records' `extras`, and return all `extra_columns`.

    A column gets the first logical type that fits all its values. A header that differs from another
    column only in case is skipped. The view `<table>_extended` exposes the columns under their headers.
    """
    cells_df = records_df.select(
        "table_name", F.explode("extras").alias("column_name", "value")
    ).fillna("")
    inferred_types_df = cells_df.groupBy("table_name", "column_name").agg(
        logical_type(), F.bool_or(F.col("value") != "")
    )
    columns_by_table = extra_columns(warehouse)
    new_rows = []
    for table_name, header, column_type, has_values in sorted(
        inferred_types_df.collect()
    ):
        types_by_header = {
            column.column_name: column.logical_type
            for column in columns_by_table[table_name]
        }
        if header in types_by_header:
            column_type = (
                _common_type(types_by_header[header], column_type)
                if has_values
                else types_by_header[header]
            )
        elif header.lower() in map(
            str.lower, [*TABLES[table_name].columns, *types_by_header]
        ):
            continue
        column = ExtraColumn(
            table_name,
            header,
            "STRING" if header in ALWAYS_STRING_COLUMNS else column_type,
        )
        if column not in columns_by_table[table_name]:
            columns_by_table[table_name].append(column)
            new_rows.append(astuple(column))
    if new_rows:
        warehouse.append(
            EXTRA_COLUMNS,
            warehouse.spark.createDataFrame(new_rows, EXTRA_COLUMNS.ddl),
            load_id,
        )
    for table_name, columns in columns_by_table.items():
        table = TABLES[table_name]
        warehouse.widen(extend_table_schema(table, columns))
        select_list = ", ".join(_build_select_expressions(table, columns))
        view_name = warehouse.qualified(f"{table_name}_extended")
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM {warehouse.qualified(table_name)}"
        )
    return columns_by_table


def read_with_extra_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table including its extra columns, which are null in rows that predate them."""
    return _read(warehouse, table, extra_columns(warehouse)[table.name])


def read_extra_values(warehouse: Warehouse) -> DataFrame:
    """Unpivot all non-null extra column values to strings, each with its table, column, type and row key."""
    dfs = [
        create_empty_df(
            warehouse.spark, f"{EXTRA_COLUMNS.ddl}, row_key string, value string"
        )
    ]
    for table_name, columns in extra_columns(warehouse).items():
        types_by_header = {
            column.column_name: column.logical_type for column in columns
        }
        cell_structs = (
            F.struct(
                F.lit(header).alias("column_name"),
                F.lit(column_type).alias("logical_type"),
                F.col(_quote_identifier(header)).cast("string").alias("value"),
            )
            for header, column_type in types_by_header.items()
        )
        table = TABLES[table_name]
        id_cols = [
            F.lit(table_name).alias("table_name"),
            row_key(table.key).alias("row_key"),
        ]
        dfs.append(
            _read(warehouse, table, columns).select(
                *id_cols, F.inline(F.array(*cell_structs))
            )
        )
    return union_all(dfs).dropna(subset="value")


def _read(
    warehouse: Warehouse, table: Table, added_columns: Sequence[ExtraColumn]
) -> DataFrame:
    return warehouse.read(extend_table_schema(table, added_columns)).selectExpr(
        *_build_select_expressions(table, added_columns)
    )


def _common_type(left: str, right: str) -> str:
    return (
        left
        if left == right
        else "FLOAT" if {left, right} == {"INTEGER", "FLOAT"} else "STRING"
    )


def _quote_identifier(header: str) -> str:
    return "`" + header.replace("`", "``") + "`"


def _build_select_expressions(
    table: Table, added_columns: Sequence[ExtraColumn]
) -> list[str]:
    """Return the table's base columns, then each header's widest column coalesced with its narrower ones."""
    exprs_by_header: dict[str, str] = {}
    for column in added_columns:
        narrower_expr = exprs_by_header.get(column.column_name, "NULL")
        exprs_by_header[column.column_name] = (
            f"coalesce({column.stored_name}, CAST({narrower_expr} AS {column.stored_type}))"
        )
    return [
        *table.columns,
        *(
            f"{expr} AS {_quote_identifier(header)}"
            for header, expr in exprs_by_header.items()
        ),
    ]

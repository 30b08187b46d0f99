"""Helpers for building small test tables and comparing results."""

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayhouse.schema import (
    EXPORT_FILE_VERSIONS,
    EXPORT_FILES,
    LOAD_ORDER,
    PAGES,
    Table,
)

ALL_TABLES = (*LOAD_ORDER, PAGES, EXPORT_FILES, EXPORT_FILE_VERSIONS)

# Comparing two empty results passes trivially, so it is only allowed for the empty dataset.
EMPTY_IS_EXPECTED = False

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def get_sample_dataset_dir(name):
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def use_query_result(query_name):
    """Parametrize the `answer` fixture with the result of a predefined query on the test's dataset."""
    return pytest.mark.parametrize("answer", [query_name], indirect=True)


def to_arrow(columns, rows):
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, schema, rows):
    """Create a DataFrame whose schema is given by a Table or a {name: type} mapping."""
    table = schema if isinstance(schema, Table) else Table("rows", schema)
    return spark.createDataFrame(to_arrow(table.columns, rows), table.ddl)


def write_dataset(folder, rows_by_table):
    """Write every table to the folder as Parquet and return its path. Unspecified tables are empty."""
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow(table.columns, rows_by_table.get(table, [])),
            Path(folder, f"{table.name}.parquet"),
        )
    return str(folder)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame contains exactly the expected dicts, in any order.

    Types must be compatible, and floats are compared with a small tolerance.
    """
    assert expected or EMPTY_IS_EXPECTED, "nothing to compare"
    assert all(set(row) == set(actual.columns) for row in expected)
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(
        (tuple(row[name] for name in actual.columns) for row in expected),
        key=_row_sort_key,
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{actual.columns}\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(found, wanted):
    """Compare two values. Types must match, except that an expected int may equal a Decimal or float."""
    if type(found) is not type(wanted):
        return (
            type(wanted) is int
            and isinstance(found, Decimal | float)
            and found == wanted
        )
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(found, float)
        else found == wanted
    )

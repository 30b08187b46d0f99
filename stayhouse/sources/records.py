"""Parse CSV records and validate them against their table's schema.

Exports of the same table have different headers, and a record with the wrong field count must be
distinguished from one with empty fields. `spark.read.csv` applies one header to all files and supports
neither case, so records and fields are split with Spark SQL expressions, in a single pass over all tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup
from stayhouse.schema import LOAD_ORDER, Table
from stayhouse.sources.drop_folder import DropFolder
from stayhouse.storage.scratch import materialize

# All groups use possessive quantifiers, so matching takes linear time and constant stack for any field length.
# This also prevents backtracking in the inner character classes, which Java scans faster with plain quantifiers.
_FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+(\.0)?",
    "bigint": r"-?[0-9]+(\.0)?",
    "boolean": "(?i)true|false|1|0",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def is_valid_type_sql(expr: str, data_type: str) -> str:
    """Return SQL that checks whether a string is a valid `data_type` without trimming, rounding or coercion."""
    if data_type == "string":
        return "true"
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        return matches_sql(
            expr,
            rf"-?0*[0-9]{{1,{precision - scale}}}(\.(?=[0-9])[0-9]{{0,{scale}}}0*)?",
        )
    return f"({matches_sql(expr, _TYPE_PATTERNS[data_type])} AND {cast_sql(expr, data_type)} IS NOT NULL)"


def cast_sql(expr: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        expr = f"substring_index({expr}, '.', 1)"
    return f"try_cast({expr} AS {data_type})"


def _split_fields_sql(record: str) -> str:
    is_quoted = """octet_length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    unquoted = """replace(string(substring(binary(field), 2, octet_length(field) - 2)), '""', '"')"""
    fields = f"regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})')"
    return f"""IF(contains({record}, '"'), transform({fields}, field -> IF({is_quoted}, {unquoted}, field)),
                  split({record}, ','))"""


def parse_header_fields() -> Column:
    """Return the fields of a block's header (the first record of its file), or null for an empty file."""
    return F.expr(
        _split_fields_sql(f"regexp_substr(header || text, r'{RECORD_PATTERN}')")
    )


def split_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per `record`, with its `fields` and a `place` that increases through the file.

    Empty lines are skipped. Each block also emits one row with null `record` and `fields`, so that
    files without records still appear in the output.
    """
    records_sql = f"posexplode_outer(regexp_extract_all(header || text, r'{RECORD_PATTERN}', 0)) AS (_line, _record)"
    passthrough_columns = [
        name for name in blocks_df.columns if name not in ("header", "text", "start")
    ]
    return (
        blocks_df.selectExpr(*passthrough_columns, "start", records_sql)
        .selectExpr(
            *passthrough_columns,
            "start + _line AS place",
            "IF(_line > 0, _record, NULL) AS record",
        )
        .selectExpr("*", f"{_split_fields_sql('record')} AS fields")
    )


def per_table_sql(
    tables: Iterable[Table], get_values: Callable[[Table], Iterable[str]]
) -> str:
    """Return SQL that looks up the `get_values(table)` array by each row's `table_name`."""
    map_entries = (
        f"'{table.name}', array({', '.join(map(repr, get_values(table)))})"
        for table in tables
    )
    return (
        f"CAST(map({', '.join(map_entries)}) AS map<string, array<string>>)[table_name]"
    )


def column_names_sql(tables: Sequence[Table]) -> str:
    """Return SQL that resolves aliases in the header's `names` to their canonical column names."""
    aliases = per_table_sql(tables, lambda table: table.aliases)
    columns = per_table_sql(tables, lambda table: table.aliases.values())
    return f"transform(names, name -> coalesce(get({columns}, int(array_position({aliases}, name)) - 1), name))"


def map_values_by_type_sql(
    tables: Sequence[Table], build_expr: Callable[[str, str], str]
) -> str:
    """Return SQL that applies `build_expr(value, data_type)` to each element of a record's `values`."""
    data_types = sorted(
        {data_type for table in tables for data_type in table.content.values()}
    )
    cases = " ".join(
        f"WHEN '{data_type}' THEN {build_expr('value', data_type)}"
        for data_type in data_types
    )
    column_types = per_table_sql(tables, lambda table: table.content.values())
    return f"zip_with(values, {column_types}, (value, kind) -> CASE kind {cases} END)"


def read_records(
    folder: DropFolder,
    files_df: DataFrame,
    tables: Sequence[Table] = LOAD_ORDER,
    *,
    with_extras: bool = False,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Read registered files once and tag each record with a status (`verdict`) and file position (`place`).

    The status is 'blank' if all fields are empty, 'malformed' if the field count differs from the
    header's or a value is invalid for its column, and 'accepted' otherwise. Placeholder rows for the
    file itself have the status 'header'. Malformed records keep their raw `record` text and get a
    `reason`. Accepted records have `values` in schema order, which `to_typed_rows` casts to columns.
    A file that is even partly unreadable yields only rows with the status 'error' and a reason.

    `with_extras` adds `extras`, a map from headers not in the schema to an accepted record's raw values.
    `store` persists the parsed records, and so determines their storage layout for later scans.
    """
    columns = per_table_sql(tables, lambda table: table.content)
    column_types = per_table_sql(tables, lambda table: table.content.values())
    type_checks = map_values_by_type_sql(
        tables,
        lambda value, data_type: f"{value} IS NULL OR {is_valid_type_sql(value, data_type)}",
    )
    blocks_df = (
        folder.blocks(files_df)
        .withColumn("names", parse_header_fields())
        .withColumn("names", F.expr(column_names_sql(tables)))
        .selectExpr(
            "*",
            "size(names) AS width",
            f"transform({columns}, column -> int(array_position(names, column)) - 1) AS places",
        )
    )
    validated_df = (
        split_records(blocks_df)
        .selectExpr(
            "*", "transform(places, place -> nullif(get(fields, place), '')) AS values"
        )
        .selectExpr("*", f"int(array_position({type_checks}, false)) AS misfit")
        .selectExpr(
            "*",
            rf"""CASE WHEN record IS NULL OR array_max(fields) = '' THEN error
                      WHEN size(fields) <> width THEN size(fields) || ' fields under a header of ' || width
                      WHEN misfit > 0 THEN {columns}[misfit - 1] || ' is no ' || {column_types}[misfit - 1]
                      WHEN damaged AND contains(record, '\uFFFD') THEN 'not UTF-8' END AS reason""",
        )
    )
    status = """CASE WHEN error IS NOT NULL THEN 'error' WHEN record IS NULL THEN 'header'
                      WHEN reason IS NOT NULL THEN 'malformed' WHEN array_max(fields) = '' THEN 'blank'
                      ELSE 'accepted' END"""
    extra_value = "IF(reason IS NULL, nullif(get(fields, int(array_position(names, name)) - 1), ''), NULL)"
    extra_names = f"array_except(names, concat({columns}, array('', 'export_date')))"
    extras = f"map_from_entries(transform({extra_names}, name -> (name, {extra_value}))) AS extras"
    value_columns = [
        _value_column_name(index)
        for index in range(max(len(table.content) for table in (*tables, *LOAD_ORDER)))
    ]
    classified_df = validated_df.selectExpr(
        *files_df.columns,
        "place",
        f"{status} AS verdict",
        "reason",
        "IF(reason IS NOT NULL, record, NULL) AS record",
        *(
            f"IF(reason IS NULL, get(values, {index}), NULL) AS {name}"
            for index, name in enumerate(value_columns)
        ),
        *([extras] if with_extras else []),
    )
    records_df = _drop_partially_failed_files(
        store(classified_df, "records"), folder.block_bytes
    )
    values = f"slice(array({', '.join(value_columns)}), 1, array_size({columns}))"
    return records_df.selectExpr("*", f"IF(reason IS NULL, {values}, NULL) AS values")


def _value_column_name(index: int) -> str:
    """Return the column name for `values[index]`. Separate columns let key checks skip long text fields."""
    return f"_value_{index}"


def _drop_partially_failed_files(records_df: DataFrame, block_bytes: int) -> DataFrame:
    """Keep only the error rows of files that failed to read.

    Only multi-block files can fail partially, so the anti join is skipped unless one of them failed.
    """
    errors_df = records_df.filter("verdict = 'error'")
    if not errors_df.filter(F.col("size_bytes") > block_bytes).count():
        return records_df
    errors_df = materialize(errors_df, "unreadable")
    return join_lookup(
        records_df, errors_df.select("file_path"), ["file_path"], "left_anti"
    ).unionByName(errors_df)


def to_typed_rows(records_df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Return one table's records as typed columns, followed by the SQL expressions in `extra_exprs`."""
    cast_exprs = (
        f"{cast_sql(_value_column_name(index), data_type)} AS {name}"
        for index, (name, data_type) in enumerate(table.content.items())
    )
    return records_df.filter(F.col("table_name") == table.name).selectExpr(
        *cast_exprs, *extra_exprs
    )


def get_accepted_rows(records_df: DataFrame, table: Table) -> DataFrame:
    """Return one table's accepted records as typed columns, with their `file_path`."""
    return to_typed_rows(records_df.filter("verdict = 'accepted'"), table, "file_path")


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return malformed records and unreadable files in the quarantine table's schema."""
    invalid_df = records_df.filter("verdict IN ('malformed', 'error')")
    return invalid_df.selectExpr(
        "table_name", "file_path AS source", "reason", "record"
    )


def count_records_by_status(records_df: DataFrame) -> DataFrame:
    """Count the accepted, blank and malformed records in each file."""
    counts = (
        F.count_if(F.col("verdict") == status).alias(status)
        for status in ("accepted", "blank", "malformed")
    )
    return records_df.groupBy("file_path", "table_name").agg(*counts)

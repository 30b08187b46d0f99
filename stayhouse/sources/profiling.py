"""Column type inference and schema drift detection for the files of a drop folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.schema import LOAD_ORDER
from stayhouse.sources import records
from stayhouse.sources.drop_folder import DropFolder, is_csv

# Logical types from narrowest to widest, each with the SQL predicate that a value must satisfy.
LOGICAL_TYPES = {
    "INTEGER": records.matches_sql("value", "-?[0-9]{1,18}"),
    "FLOAT": records.matches_sql("value", r"-?[0-9]++(\.[0-9]++)?"),
    "BOOLEAN": records.matches_sql("value", "(?i)true|false"),
    "DATE": records.is_valid_type_sql("value", "date"),
    "DATETIME": records.is_valid_type_sql("value", "timestamp_ntz"),
}


def logical_type() -> Column:
    """Return an aggregate expression for the narrowest type that matches every non-empty `value`, else 'STRING'."""
    when_clauses = " ".join(
        f"WHEN bool_and(value = '' OR {predicate}) THEN '{name}'"
        for name, predicate in LOGICAL_TYPES.items()
    )
    return F.expr(
        f"CASE WHEN bool_and(value = '') THEN 'STRING' {when_clauses} ELSE 'STRING' END AS logical_type"
    )


def infer_column_types(folder: DropFolder) -> DataFrame:
    """Infer the narrowest logical type that matches all non-empty values of each column in each CSV file.

    Uses every record with the same field count as the header. Columns that match no type, or have
    no values, default to 'STRING'.
    """
    blocks = folder.blocks(folder.files().filter(is_csv())).withColumn(
        "names", records.parse_header_fields()
    )
    named_fields_sql = "arrays_zip(names, fields)"
    cells = (
        records.split_records(blocks)
        .selectExpr(
            "file_path",
            "names",
            "coalesce(fields, array_repeat('', size(names))) AS fields",
        )
        .selectExpr(
            "file_path",
            f"posexplode(IF(size(fields) = size(names), {named_fields_sql}, NULL)) AS (place, cell)",
        )
        .selectExpr(
            "file_path",
            "place + 1 AS position",
            "cell.names AS column_name",
            "cell.fields AS value",
        )
    )
    non_empty_count = F.expr("count_if(value <> '') AS filled_values")
    return cells.groupBy("file_path", "position", "column_name").agg(
        logical_type(), non_empty_count
    )


def detect_header_drift(folder: DropFolder) -> DataFrame:
    """Report each table's 'alias', 'extra' and 'missing' header names, with file counts and first/last seen times."""
    columns_sql = records.per_table_sql(LOAD_ORDER, lambda table: table.content)
    aliases_sql = records.per_table_sql(LOAD_ORDER, lambda table: table.aliases)
    drift_map_sql = f"""map('alias', array_intersect(names, {aliases_sql}),
                     'extra', array_except(names, concat({columns_sql}, {aliases_sql})),
                     'missing', array_except({columns_sql}, {records.column_names_sql(LOAD_ORDER)}))"""
    return (
        folder.headers(folder.exports())
        .withColumn("names", records.parse_header_fields())
        .selectExpr(
            "table_name",
            "modified_at",
            f"explode({drift_map_sql}) AS (drift, column_names)",
        )
        .withColumn("column_name", F.explode("column_names"))
        .groupBy("table_name", "drift", "column_name")
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )

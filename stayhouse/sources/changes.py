"""Change data capture between consecutive versions of an export, for changes that insert-only loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup
from stayhouse.schema import LOAD_ORDER
from stayhouse.sources.drop_folder import (
    DEBOUNCE_SECONDS,
    VersionedFolder,
    mark_superseded,
)
from stayhouse.sources.records import (
    cast_sql,
    map_values_by_type_sql,
    per_table_sql,
    read_records,
)
from stayhouse.storage.scratch import materialize


def build_change_log(
    folder: VersionedFolder, debounce_seconds: float = DEBOUNCE_SECONDS
) -> DataFrame:
    """Return one row per file version and 'added', 'removed' or 'changed' key, with `old_values` and `new_values`.

    Versions that are unreadable or superseded within `debounce_seconds` are skipped. Each remaining
    version is compared with the previous one of the same path, using its accepted records before any
    repair. Duplicate keys within a version resolve to the last record. Values are compared after
    casting, so differences in file layout or number formatting are not reported as changes.
    """
    records = read_records(
        folder,
        mark_superseded(folder.saves(), debounce_seconds).filter("NOT superseded"),
    )
    path_window = Window.partitionBy("saved_as").orderBy("modified_at", "version_id")
    headers = records.filter("verdict = 'header'")
    readable_versions = headers.select(
        "version_id", "saved_as", "modified_at", "table_name"
    ).distinct()
    versions = materialize(
        readable_versions.withColumns(
            {
                "previous_version_id": F.lag("version_id").over(path_window),
                "next_version_id": F.lead("version_id").over(path_window),
            }
        ),
        "saves",
    )

    columns_sql = per_table_sql(LOAD_ORDER, lambda table: table.content)
    key_columns_sql = per_table_sql(LOAD_ORDER, lambda table: table.key)
    normalized_values_sql = map_values_by_type_sql(
        LOAD_ORDER, lambda value, dtype: f"string({cast_sql(value, dtype)})"
    )
    key_values_sql = f"transform({key_columns_sql}, name -> values[array_position({columns_sql}, name) - 1])"
    # Emit each record as "new" for its own version and "old" for the next, so a single groupBy pairs them.
    stacked_records = (
        join_lookup(
            records.filter("verdict = 'accepted'"),
            versions.select("version_id", "next_version_id"),
            ["version_id"],
        )
        .withColumn("values", F.expr(normalized_values_sql))
        .selectExpr(
            "stack(2, version_id, true, next_version_id, false) AS (version_id, is_new)",
            f"array_join({key_values_sql}, '|', '') AS row_key",
            "place",
            "values",
        )
        .dropna(subset="version_id")
    )
    record_pairs = stacked_records.groupBy("version_id", "row_key").agg(
        F.expr("max_by(values, place) FILTER (WHERE NOT is_new) AS old"),
        F.expr("max_by(values, place) FILTER (WHERE is_new) AS new"),
    )
    changed_columns_sql = (
        f"array_join(filter({columns_sql}, (name, at) -> NOT old[at] <=> new[at]), ',')"
    )
    return join_lookup(
        record_pairs.filter("NOT old <=> new"), versions, ["version_id"], "inner"
    ).selectExpr(
        "version_id",
        "row_key",
        "saved_as AS file_path",
        "table_name",
        "previous_version_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, NULL, {changed_columns_sql}) AS changed_columns",
        f"map_from_arrays({columns_sql}, old) AS old_values",
        f"map_from_arrays({columns_sql}, new) AS new_values",
    )

"""Merge-on-read tables that support upserts in an append-only warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from stayhouse.operators.joins import join_lookup
from stayhouse.operators.ranking import get_latest_per_key
from stayhouse.schema import Table
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import LOAD_BATCH, LOAD_ID, Warehouse

_FULL_SNAPSHOT_SUFFIX = ".full"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per key, stored as numbered revisions in `<name>_revisions`.

    A revision contains only the changed rows, and reads return the latest row for each key. Writes
    are atomic, idempotent per revision number, and proportional in cost to the rows changed. Every
    `full_every`-th revision is a full snapshot, and reads start from the latest one.
    The catalog view `<name>` exposes the current rows.
    """

    warehouse: Warehouse
    table: Table
    full_every: int = 64

    @property
    def log(self) -> Table:
        return replace(self.table, name=f"{self.table.name}_revisions")

    def next_revision(self) -> int:
        return (
            max(
                (
                    int(load_id.removesuffix(_FULL_SNAPSHOT_SUFFIX))
                    for load_id in self.warehouse.loads(self.log)
                ),
                default=-1,
            )
            + 1
        )

    def has(self, revision: int) -> bool:
        return self._stored_as(revision) is not None

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state just before revision `before`.

        `matching` contains some or all of the key columns and filters the result with a semi join.
        """
        load_ids = self._loads(before)
        df = self.warehouse.read_loads(self.log, load_ids)
        if matching is not None:
            df = join_lookup(df, matching.distinct(), matching.columns, "left_semi")
        if len(load_ids) > 1:
            df = get_latest_per_key(df, self.table.key, [LOAD_ID])
        return df.drop(LOAD_BATCH, LOAD_ID)

    def write(self, df: DataFrame, revision: int) -> None:
        """Upsert `df`, which has one row per changed key, as the given revision."""
        load_id = _format_load_id(revision)
        if revision and revision % self.full_every == 0:
            df = materialize(df, "changes")
            unchanged_df = join_lookup(
                self.read(before=revision),
                df.select(*self.table.key),
                self.table.key,
                "left_anti",
            )
            df = unchanged_df.unionByName(df)
            load_id = load_id + _FULL_SNAPSHOT_SUFFIX
        self.warehouse.append(self.log, df, load_id)
        view_name = self.warehouse.qualified(self.table.name)
        if load_id.endswith(
            _FULL_SNAPSHOT_SUFFIX
        ) or not self.warehouse.spark.catalog.tableExists(view_name):
            self._create_view(view_name)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        revision: int,
    ) -> None:
        """Merge `changes_df` into the existing rows with the same keys. `combine` must return one row per key."""
        changes_df = materialize(changes_df, "changes")
        existing_df = self.read(
            before=revision, matching=changes_df.select(*self.table.key)
        )
        self.write(combine(existing_df.unionByName(changes_df)), revision)

    def _loads(self, before: int | None = None) -> list[str]:
        """Return the load IDs of the latest full snapshot and later revisions, without checking older ones."""
        load_ids = []
        for revision in reversed(
            range(self.next_revision() if before is None else before)
        ):
            if load_id := self._stored_as(revision):
                load_ids.insert(0, load_id)
                if load_id.endswith(_FULL_SNAPSHOT_SUFFIX):
                    break
        return load_ids

    def _stored_as(self, revision: int) -> str | None:
        candidate_ids = (
            _format_load_id(revision),
            _format_load_id(revision) + _FULL_SNAPSHOT_SUFFIX,
        )
        return next(
            (
                load_id
                for load_id in candidate_ids
                if self.warehouse.has_load(self.log, load_id)
            ),
            None,
        )

    def _create_view(self, view_name: str) -> None:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.table.key)} ORDER BY {LOAD_ID} DESC)"
        revisions_sql = f"{self.warehouse.qualified(self.log.name)} WHERE {LOAD_ID} >= '{self._loads()[0]}'"
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(self.table.columns)} "
            f"FROM (SELECT *, {row_number_sql} AS age FROM {revisions_sql}) WHERE age = 1"
        )


def _format_load_id(revision: int) -> str:
    return f"{revision:012d}"

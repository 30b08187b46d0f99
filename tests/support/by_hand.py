"""Naive reference implementation of the loads, processing one file and one row at a time without Spark."""

import csv
import io
import re
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from stayhouse.schema import (
    EXPORT_FILE_VERSIONS,
    EXPORT_FILES,
    LOAD_ORDER,
    TABLES,
    Table,
    get_table_for_file,
)
from tests.support.tables import read_rows

COUNT_COLUMNS = ("rows_read", "rule_rejected", "orphan_rejected", "inserted", "skipped")

csv.field_size_limit(2**30)


@dataclass
class Export:
    path: str
    modified_at: datetime
    table: Table | None
    header: list | None
    records: list

    def sort_out(self, columns=None):
        """Parse the records and return the accepted rows, the blank count and the malformed count."""
        columns = columns or self.table.content
        accepted = []
        blank_count = sum(not any(record) for record in self.records)
        for record in self.records:
            if any(record) and len(record) == len(self.header):
                fields = {
                    self.table.aliases.get(name, name): text
                    for name, text in zip(self.header, record)
                }
                try:
                    accepted.append(
                        {
                            name: cast_value(fields.get(name), dtype)
                            for name, dtype in columns.items()
                        }
                    )
                except (ValueError, KeyError):
                    continue
        return accepted, blank_count, len(self.records) - len(accepted) - blank_count


def parse_csv(content):
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\N{BOM}"), newline="")
        )
        if record
    ]


def exports(data_dir, registered=True):
    """Return the dataset's export files in arrival order, by default only those registered to a table."""
    export_files = []
    for row in read_rows(data_dir, EXPORT_FILES):
        header, *records = parse_csv(row["content"]) or [None]
        export_files.append(
            Export(
                row["file_path"],
                row["modified_at"],
                get_table_for_file(row["file_path"]),
                header,
                records,
            )
        )
    export_files.sort(key=lambda export: (export.modified_at, export.path))
    return [export for export in export_files if export.table or not registered]


def saves(data_dir):
    """Yield (version ID, export, skip reason or None) for each version of a registered file, in arrival order."""
    rows = sorted(
        read_rows(data_dir, EXPORT_FILE_VERSIONS),
        key=lambda row: (row["modified_at"], row["version_id"]),
    )
    for index, row in enumerate(rows):
        path, modified_at = row["file_path"], row["modified_at"]
        next_modified_at = next(
            (
                later["modified_at"]
                for later in rows[index + 1 :]
                if later["file_path"] == path
            ),
            datetime.max,
        )
        is_superseded = next_modified_at - modified_at < timedelta(seconds=30)
        skip_reason = (
            "superseded"
            if is_superseded
            else "error" if row["content"] is None else None
        )
        header, *records = parse_csv(row["content"] or "") or [None]
        if table := get_table_for_file(path):
            yield row["version_id"], Export(
                path, modified_at, table, header, records
            ), skip_reason


def row_key(table, row):
    return "|".join("" if row[name] is None else str(row[name]) for name in table.key)


def cast_value(text, dtype):
    if not text or dtype == "string":
        return text or None
    if dtype == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}[text.lower()]
    if dtype in ("date", "timestamp_ntz"):
        timestamp = datetime.fromisoformat(text).replace(microsecond=0, tzinfo=None)
        value = timestamp.date() if dtype == "date" else timestamp
        return _require_valid(value, str(value) == text)
    if dtype in ("int", "bigint"):
        _require_valid(text, re.fullmatch(r"-?[0-9]+(\.0)?", text))
        value = int(text.removesuffix(".0"))
        limit = 2 ** (31 if dtype == "int" else 63)
        return _require_valid(value, -limit <= value < limit)
    precision, scale = map(int, re.findall("[0-9]+", dtype))
    value = Decimal(_require_valid(text, re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)))
    return _require_valid(
        value, abs(value) < 10 ** (precision - scale) and value == round(value, scale)
    )


def _require_valid(value, is_valid):
    if not is_valid:
        raise ValueError(value)
    return value


def check_rules(row):
    """Apply the business rules and return the repaired row, its repaired columns and its (rule, column) violations."""
    money_columns = [
        name for name in row if re.search("revenue|cost|price|amount|profit", name)
    ]
    repairs = [
        name
        for name in money_columns
        if isinstance(row[name], int | Decimal) and row[name] < 0
    ]
    row = row | dict.fromkeys(repairs, 0)
    sold = row.get("rooms_sold")
    available = row.get("total_rooms_available")
    violations = [
        ("zero_sold", name)
        for name in row
        if name.endswith("_room_revenue") and sold == 0 and row[name]
    ]
    if (row.get("sellable_rooms") or 0) > 212:
        violations.append(("over_capacity", "sellable_rooms"))
    if None not in (sold, available) and sold > available:
        violations.append(("oversold", "rooms_sold"))
    return row, repairs, violations


class ReferenceWarehouse:
    def __init__(self, data_dir, preloaded_tables=LOAD_ORDER):
        self.rows = {
            table: read_rows(data_dir, table) if table in preloaded_tables else []
            for table in LOAD_ORDER
        }
        self.keys = {
            table: {self.key(table, row) for row in rows}
            for table, rows in self.rows.items()
        }

    @staticmethod
    def key(table, row):
        return tuple(row[name] for name in table.key)

    def missing(self, table, row):
        orphan_columns = []
        for fk in table.foreign_keys:
            kind, parent_keys = (fk.member_kind,) if fk.member_kind else (), self.keys[
                TABLES[fk.parent]
            ]
            is_unmatched = (
                row[fk.column] is not None
                and (row[fk.column], *kind) not in parent_keys
            )
            if is_unmatched and any(
                parent_key[1:] == kind for parent_key in parent_keys
            ):
                orphan_columns.append(fk.column)
        return orphan_columns

    def load_batch(self, table, rows, **metadata):
        compliant_rows = [
            row for row, _, violations in map(check_rules, rows) if not violations
        ]
        valid_rows = [row for row in compliant_rows if not self.missing(table, row)]
        new_rows = [
            row | metadata
            for row in valid_rows
            if self.key(table, row) not in self.keys[table]
        ]
        self.rows[table] += new_rows
        self.keys[table].update(self.key(table, row) for row in new_rows)
        counts = (
            len(rows),
            len(rows) - len(compliant_rows),
            len(compliant_rows) - len(valid_rows),
            len(new_rows),
            len(valid_rows) - len(new_rows),
        )
        stages = {
            "empty": rows,
            "business_rule_violation_all": compliant_rows,
            "fk_violation_all": valid_rows,
        }
        return dict(
            zip(COUNT_COLUMNS, counts),
            status=next(
                (name for name, remaining in stages.items() if not remaining), "ok"
            ),
        )

    def load_file(self, export):
        result = self.load_batch(
            export.table, export.sort_out()[0], file_path=export.path
        )
        return {"file_path": export.path, "table_name": export.table.name, **result}

    def load_if_flawless(self, export):
        rows, _, malformed_count = export.sort_out()
        checks = {
            "held_malformed": malformed_count,
            "empty": not rows,
            "held_rules": any(
                repairs or violations
                for _, repairs, violations in map(check_rules, rows)
            ),
            "held_orphans": any(self.missing(export.table, row) for row in rows),
        }
        status = next((name for name, failed in checks.items() if failed), "loaded")
        result = Counter(self.load_file(export) if status == "loaded" else {})
        report_row = {
            "file_path": export.path,
            "table_name": export.table.name,
            "status": status,
            "rows_read": len(rows),
        }
        return report_row | {
            "inserted": result["inserted"],
            "skipped": result["skipped"],
        }


def get_exports_in_load_order(data_dir):
    return sorted(exports(data_dir), key=lambda export: LOAD_ORDER.index(export.table))

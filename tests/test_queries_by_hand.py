"""Check the file and page queries against row-by-row Python reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

from stayhouse import schema
from tests.support import by_hand, pages_by_hand
from tests.support.by_hand import ReferenceWarehouse, check_rules, exports
from tests.support.tables import use_query_result, assert_rows_equal, read_rows


@use_query_result("validate_export_files")
def test_counts_accepted_blank_and_malformed_records(answer, data_dir):
    expected = [
        dict(
            file_path=export.path,
            table_name=export.table.name,
            accepted=len(rows),
            blank=blank,
            malformed=malformed,
        )
        for export in exports(data_dir)
        for rows, blank, malformed in [export.sort_out()]
    ]
    assert_rows_equal(answer, expected)


def _get_accepted_rows(data_dir, table, columns=None):
    files = [export for export in exports(data_dir) if export.table is table]
    return [
        row | {"file_path": export.path}
        for export in files
        for row in export.sort_out(columns)[0]
    ]


@use_query_result("read_booking_exports")
def test_reads_booking_exports(answer, data_dir):
    assert_rows_equal(answer, _get_accepted_rows(data_dir, schema.BOOKINGS))


@use_query_result("read_snapshot_exports")
def test_reads_snapshot_exports(answer, data_dir):
    booleans = {"true": True, "1": True, "false": False, "0": False}
    expected = [
        row
        | {
            name: booleans.get((row[name] or "").strip(" ").lower())
            for name in ("is_sold_out", "breakfast_included")
        }
        for row in _get_accepted_rows(
            data_dir,
            schema.SNAPSHOTS,
            {**schema.SNAPSHOTS.columns, "breakfast_included": "string"},
        )
    ]
    assert_rows_equal(answer, expected)


def _make_cast_check(data_type):
    def try_cast(text):
        try:
            return by_hand.cast_value(text, data_type)
        except ValueError:
            return False

    return try_cast


def _infer_logical_type(values):
    type_checks = {
        "INTEGER": re.compile("-?[0-9]{1,18}").fullmatch,
        "FLOAT": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "BOOLEAN": lambda text: text.lower() in ("true", "false"),
        "DATE": _make_cast_check("date"),
        "DATETIME": _make_cast_check("timestamp_ntz"),
    }
    return next(
        (
            type_name
            for type_name, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "STRING",
    )


@use_query_result("infer_export_schema")
def test_infers_column_types(answer, data_dir):
    expected = []
    for export in exports(data_dir, registered=False):
        for index, name in enumerate(
            export.header or () if export.path.endswith(".csv") else ()
        ):
            values = [
                row[index]
                for row in export.records
                if len(row) == len(export.header) and row[index]
            ]
            column = {
                "file_path": export.path,
                "position": index + 1,
                "column_name": name,
            }
            expected.append(
                column
                | {
                    "logical_type": _infer_logical_type(values),
                    "filled_values": len(values),
                }
            )
    assert_rows_equal(answer, expected)


@use_query_result("export_schema_drift")
def test_detects_schema_drift(answer, data_dir):
    drift_times = defaultdict(list)
    for export in (export for export in exports(data_dir) if export.header):
        table, header = export.table, set(export.header)
        drifts = {
            "alias": header & set(table.aliases),
            "extra": header - set(table.aliases) - set(table.content),
            "missing": set(table.content)
            - {table.aliases.get(name, name) for name in header},
        }
        for drift, names in drifts.items():
            for name in names:
                drift_times[table.name, drift, name].append(export.modified_at)
    expected = [
        dict(
            table_name=table,
            drift=drift,
            column_name=name,
            files=len(times),
            first_seen=min(times),
            last_seen=max(times),
        )
        for (table, drift, name), times in drift_times.items()
    ]
    assert_rows_equal(answer, expected)


@use_query_result("check_data_quality")
def test_reports_data_quality_per_file(answer, data_dir):
    expected = []
    for export in exports(data_dir):
        checks = [check_rules(row)[1:] for row in export.sort_out()[0]]
        findings = {
            finding
            for repairs, violations in checks
            for finding in repairs + violations
        }
        expected.append(
            {
                "file_path": export.path,
                "table_name": export.table.name,
                "rows_checked": len(checks),
                "error_count": len(findings),
                "rows_repaired": sum(bool(repairs) for repairs, _ in checks),
                "rows_rejected": sum(bool(violations) for _, violations in checks),
                "status": "warning" if findings else "ok",
                "recommendation": "Fix source CSV before upload" if findings else None,
            }
        )
    assert_rows_equal(answer, expected)


@use_query_result("changed_file_reload")
def test_every_file_version_is_loaded_or_reported_as_skipped(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    for version_id, export, skip_status in by_hand.saves(data_dir):
        row = {
            "version_id": version_id,
            "file_path": export.path,
            "table_name": export.table.name,
            "status": skip_status,
        }
        row |= dict.fromkeys(["malformed", *by_hand.COUNT_COLUMNS], 0)
        expected.append(
            row
            if skip_status
            else row | reference.load_file(export) | {"malformed": export.sort_out()[2]}
        )
    assert_rows_equal(answer, expected)


@use_query_result("export_change_log")
def test_logs_row_changes_between_file_versions(answer, data_dir):
    latest_by_path, expected = {}, []
    for version_id, export, _ in (
        version for version in by_hand.saves(data_dir) if not version[2]
    ):
        previous_id, old = latest_by_path.get(export.path, (None, {}))
        new = {by_hand.row_key(export.table, row): row for row in export.sort_out()[0]}
        latest_by_path[export.path] = version_id, new
        version = dict(
            version_id=version_id,
            file_path=export.path,
            table_name=export.table.name,
            previous_version_id=previous_id,
        )
        for key in (key for key in old | new if old.get(key) != new.get(key)):
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            columns = (
                [name for name in new[key] if old[key][name] != new[key][name]]
                if change == "changed"
                else None
            )
            expected.append(
                version
                | {
                    "row_key": key,
                    "change": change,
                    "changed_columns": columns and ",".join(columns),
                }
            )
    assert_rows_equal(answer, expected)


@use_query_result("load_findings")
def test_reports_load_findings(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    for export in by_hand.get_exports_in_load_order(data_dir):
        invalid_values = defaultdict(list)
        rejected_positions = []
        for position, (row, repairs, violations) in enumerate(
            map(check_rules, export.sort_out()[0]), 1
        ):
            fk_violations = (
                []
                if violations
                else [
                    ("orphan", name)
                    for name in reference.missing(export.table, row)[:1]
                ]
            )
            for rule, name in [
                *(("negative", name) for name in repairs),
                *violations,
                *fk_violations,
            ]:
                invalid_values[rule, name].append(row[name])
            rejected_positions += [str(position)] * bool(violations)
        reference.load_file(export)
        for (rule, name), values in invalid_values.items():
            distinct = sorted(set(values))
            orphan_stats = dict(
                orphan_values=len(distinct),
                examples=",".join(map(str, distinct[:5])),
                has_more=len(distinct) > 5,
            )
            expected.append(
                {
                    "file_path": export.path,
                    "table_name": export.table.name,
                    "rule": rule,
                    "column_name": name,
                }
                | {
                    "severity": "repair" if rule == "negative" else "reject",
                    "row_count": len(values),
                }
                | (orphan_stats if rule == "orphan" else dict.fromkeys(orphan_stats))
                | {"alert_records": ",".join(rejected_positions[:10]) or None}
            )
    assert_rows_equal(answer.drop("message"), expected)
    for row in answer.collect():
        assert all(
            part in row.message
            for part in (row.rule, row.column_name, f"{row.row_count} row")
        )


@use_query_result("keep_extra_columns")
def test_preserves_extra_column_values(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    for table, files in groupby(
        by_hand.get_exports_in_load_order(data_dir), lambda export: export.table
    ):
        values, initial_count = defaultdict(list), len(reference.rows[table])
        for export in files:
            extra_columns = set(export.header or ()) - {
                *table.columns,
                *table.aliases,
                "export_date",
                "",
            }
            rows = export.sort_out(
                table.content | dict.fromkeys(extra_columns, "string")
            )[0]
            for name in extra_columns:
                values[name] += filter(None, (row[name] for row in rows))
            reference.load_batch(table, rows)
        for name in values:
            logical_type = (
                "STRING"
                if name == "breakfast_included"
                else _infer_logical_type(values[name])
            )
            column = {
                "table_name": table.name,
                "column_name": name,
                "logical_type": logical_type,
            }
            inserted = [
                row for row in reference.rows[table][initial_count:] if row.get(name)
            ]
            expected += [
                column | {"row_key": by_hand.row_key(table, row), "value": row[name]}
                for row in inserted
            ]
    assert_rows_equal(answer, expected)


@use_query_result("compact_snapshot_store")
def test_compacts_snapshot_partitions(answer, data_dir):
    rows_by_checkin = defaultdict(list)
    for row in read_rows(data_dir, schema.SNAPSHOTS):
        rows_by_checkin[row["checkin_date"]].append(row)
    expected = [
        {
            "checkin_date": checkin,
            "snapshot_rows": len(rows),
            "snapshots": len({row["snapshot_id"] for row in rows}),
        }
        | {
            "collection_days": len({time.date() for time in times}),
            "last_seen": max(times),
        }
        | {"price_sum_vnd": sum(row["discounted_price_vnd"] or 0 for row in rows)}
        | {"rewritten": max(times).date() >= date(2026, 8, 1), "files": 1}
        for checkin, rows in rows_by_checkin.items()
        for times in [[row["snapshot_datetime"] for row in rows]]
    ]
    assert_rows_equal(answer, expected)


def _latest(rows, key_columns):
    def sort_key(row):
        return row["export_date"], [
            (value is not None, value) for value in row.values()
        ]

    return {
        tuple(row[name] for name in key_columns): row
        for row in sorted(rows, key=sort_key)
    }.values()


@use_query_result("room_contribution_daily")
def test_daily_room_contribution(answer, data_dir):
    amount_cols = ("gross_room_revenue", "commission_amount", "promotion_cost")
    id_cols = list(schema.BOOKINGS.columns)[2:6]
    sales = defaultdict(Counter)
    daily_rooms = Counter()
    daily_costs = Counter()
    date_keys = {
        day["full_date"]: day["date_key"] for day in read_rows(data_dir, schema.DATES)
    }
    for stay in _latest(read_rows(data_dir, schema.BOOKINGS), ["booking_id"]):
        arrival, departure = stay["check_in_date"], stay["check_out_date"]
        if (
            stay["booking_id"]
            and (stay["status"] or "").strip(" ").lower() == "confirmed"
            and arrival
            and departure
        ):
            nights = [
                arrival + timedelta(days=offset)
                for offset in range((departure - arrival).days)
            ]
            nightly_amounts = {
                name: max(float(stay[name] or 0), 0) / len(nights)
                for name in amount_cols
                if nights
            }
            for night in date_keys.keys() & nights:
                sales[night, *(stay[name] for name in id_cols)].update(
                    nightly_amounts, rooms_sold=1
                )
                daily_rooms[night] += 1
    members = read_rows(data_dir, schema.MEMBERS)
    variable_cost_ids = {
        row["member_id"]
        for row in members
        if row["member_kind"] == "cost_category" and row["is_fixed_cost"] is False
    }
    for cost in _latest(read_rows(data_dir, schema.COSTS), schema.COSTS.key):
        daily_costs[cost["date_key"]] += max(cost["cost_amount"] or 0, 0) * (
            cost["cost_category_id"] in variable_cost_ids
        )
    expected = [
        {
            "date_key": date_keys[night],
            "stay_date": night,
            **dict(zip(id_cols, id_values)),
            **totals,
        }
        | {
            "variable_cost": float(daily_costs[date_keys[night]])
            * totals["rooms_sold"]
            / daily_rooms[night]
        }
        for (night, *id_values), totals in sales.items()
    ]
    assert_rows_equal(
        answer.drop("net_room_revenue", "room_contribution_profit"), expected
    )
    for row in answer.collect():
        assert row.net_room_revenue == row.gross_room_revenue - row.commission_amount
        assert (
            row.room_contribution_profit
            == row.net_room_revenue - row.promotion_cost - row.variable_cost
        )


@use_query_result("gated_sync")
def test_gated_sync(answer, data_dir):
    results = list(
        map(
            ReferenceWarehouse(data_dir).load_if_flawless,
            by_hand.get_exports_in_load_order(data_dir),
        )
    )
    published = not any(result["status"].startswith("held") for result in results)
    assert_rows_equal(
        answer, [result | {"marts_published": published} for result in results]
    )


@use_query_result("resume_interrupted_sync")
def test_resumed_sync_matches_uninterrupted_sync(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    counts_before = {table: len(rows) for table, rows in reference.rows.items()}
    for export in by_hand.get_exports_in_load_order(data_dir):
        reference.load_file(export)
    expected = [
        dict(
            table_name=table.name,
            rows_before=count,
            rows_after=len(reference.rows[table]),
            distinct_keys=len(keys),
        )
        for (table, count), keys in zip(counts_before.items(), reference.keys.values())
    ]
    assert_rows_equal(answer, expected)


@use_query_result("full_sync_dry_run")
def test_dry_run(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    totals = defaultdict(Counter, TOTAL=Counter())
    for export in exports(data_dir):
        table, counts = export.table, Counter(files=1)
        for row, _, violations in map(check_rules, export.sort_out()[0]):
            key_exists = reference.key(table, row) in reference.keys[table]
            counts.update(
                [
                    "rows_read",
                    (
                        "rule_rejected"
                        if violations
                        else "would_skip" if key_exists else "would_insert"
                    ),
                ]
            )
            counts["orphan_rows"] += not violations and bool(
                reference.missing(table, row)
            )
        totals[table.name] += counts
        totals["TOTAL"] += counts
    metrics = (
        "files",
        "rows_read",
        "rule_rejected",
        "orphan_rows",
        "would_insert",
        "would_skip",
    )
    expected = [
        {"table_name": table, **{name: counts[name] for name in metrics}}
        for table, counts in totals.items()
    ]
    assert_rows_equal(answer, expected)


@use_query_result("sync_one_table")
def test_syncs_single_table(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    for export in exports(data_dir):
        if export.table is schema.REVENUE:
            reference.load_file(export)
    inserted = [row for row in reference.rows[schema.REVENUE] if "file_path" in row]
    assert_rows_equal(answer, inserted)


@use_query_result("repair_orphan_revenue")
def test_repairs_orphan_revenue(answer, data_dir):
    reference = ReferenceWarehouse(data_dir)
    orphans = [
        (row, fks)
        for row in reference.rows[schema.REVENUE]
        if (fks := reference.missing(schema.REVENUE, row))
    ]
    for export in exports(data_dir):
        if export.table in (schema.DATES, schema.MEMBERS):
            reference.load_file(export)
    expected = [
        {name: row[name] for name in ("room_revenue_id", "export_date")}
        | {
            "missing_before": ",".join(before),
            "missing_after": ",".join(after),
            "recovered": not after,
        }
        for row, before in orphans
        for after in [
            [name for name in before if name in reference.missing(schema.REVENUE, row)]
        ]
    ]
    assert_rows_equal(answer, expected)


def _parse_offers(data_dir, platform):
    pages = [
        page
        for page in read_rows(data_dir, schema.PAGES)
        if page["source_platform"].lower() == platform
    ]
    return [offer for page in pages for offer in pages_by_hand.offers(page)]


@use_query_result("extract_card_offers")
def test_extracts_card_offers(answer, data_dir):
    assert_rows_equal(answer, _parse_offers(data_dir, "staylo"))


@use_query_result("extract_tile_offers")
def test_extracts_tile_offers(answer, data_dir):
    assert_rows_equal(answer, _parse_offers(data_dir, "roamvi.example"))


@use_query_result("collect_price_snapshots")
def test_collects_price_snapshots(answer, data_dir):
    expected = list(pages_by_hand.snapshots(data_dir))
    assert_rows_equal(answer.drop("snapshot_id"), expected)
    assert answer.select("snapshot_id").dropna().distinct().count() == len(expected)


@use_query_result("stream_page_offers")
def test_page_stream_reports_collection_progress(answer, data_dir):
    pages_by_search = defaultdict(list)
    for page in read_rows(data_dir, schema.PAGES):
        pages_by_search[page["source_platform"].lower(), page["checkin_date"]].append(
            page
        )
    expected = [
        {
            "platform": platform,
            "checkin_date": checkin,
            "pages": len(pages),
            "empty_pages": offers.count([]),
            "offers": sum(map(len, offers)),
            "sold_out_offers": sum(
                offer["is_sold_out"] for page_offers in offers for offer in page_offers
            ),
            "last_fetched_at": max(page["fetched_at"] for page in pages),
        }
        for (platform, checkin), pages in pages_by_search.items()
        for offers in [list(map(pages_by_hand.offers, pages))]
    ]
    assert_rows_equal(answer, expected)


@use_query_result("data_dictionary")
def test_data_dictionary(answer, data_dir):
    expected = []
    for table in schema.LOAD_ORDER:
        rows = read_rows(data_dir, table)
        parents = {
            key.column: key.parent for key in table.foreign_keys + table.advisory_keys
        }
        for name, data_type in table.columns.items():
            values = [row[name] for row in rows if row[name] is not None]
            least, greatest = (
                str(agg(values)).lower() if values and data_type != "string" else None
                for agg in (min, max)
            )
            expected.append(
                {
                    "table_name": table.name,
                    "column_name": name,
                    "data_type": data_type,
                    "is_key": name in table.key,
                }
                | {
                    "parent_table": parents.get(name),
                    "row_count": len(rows),
                    "null_rows": len(rows) - len(values),
                }
                | {"least_value": least, "greatest_value": greatest}
            )
    assert_rows_equal(answer.drop("description"), expected)
    assert all(row.description for row in answer.collect())

"""Generate a small random dataset full of edge cases that still satisfies the table constraints.

All data is synthetic, and the corrupt values are intentional. Values are drawn from short lists so
that nulls, duplicate keys, ties and orphan rows frequently occur together.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from stayhouse import schema

DAYS = [
    date(2026, 5, 30),
    date(2026, 6, 26),
    date(2026, 6, 27),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 9, 6),
]
CALENDAR_DATES = sorted({*DAYS, date(2025, 6, 2), date(2026, 6, 28), date(2026, 8, 3)})
EXPORT_DATES = [
    date(2025, 5, 1),
    date(2026, 6, 1),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 7, 2),
    date(2026, 8, 20),
]
NAMES = [
    *(
        "Sóng Lụa Grand",
        "CARAMELA INN",
        "Korvatel by Gionga",
        "Unknown",
        " unknown ",
        "",
        "\xa0\t",
        None,
    ),
    *(
        "Đông Harbour Hotel",
        " đông harbour hotel\N{EM SPACE}",
        "Dong Harbor Hotel",
        "Dong Harbour Hostel",
    ),
    *(
        "Do\N{COMBINING CIRCUMFLEX ACCENT}ng-Harbour Hotel!",
        "Dune Lodge",
        "Dune  Lodge",
        "DUNE LODGE ",
        "Inn",
    ),
    *(f"Pine House {number}" for number in range(12)),
]
TEXT_VALUES_BY_COLUMN = {
    "member_kind": ["room_type", "channel", "segment", "promotion", "cost_category"],
    "member_group": ["Labor", "Operating", "labor", "OTA", None],
    "status": [
        "Confirmed",
        " confirmed ",
        "CONFIRMED",
        "Cancelled",
        "no-show",
        "\tcancelled",
        None,
    ],
    "source_platform": [
        "staylo",
        "Staylo",
        "Roamvi.example",
        "ROAMVI.EXAMPLE",
        "other",
    ],
    "hotel_type": [
        "Competitor",
        "Competitor",
        "Competitor",
        "Internal",
        "internal",
        None,
    ],
    "hotel_name": NAMES,
    "competitor_hotel_name": NAMES,
    "hotel_link": [None] * 40 + ["", "/a", "/A"],
    "room_type_raw": ["Deluxe Family Room", "Ensuite", "", None, None, None, "Loft"],
    "mapped_room_type_id": ["RT01", "RT06", None],
    "is_sold_out": ["true", "TRUE ", " 1", "0", "False", "yes", "true\n", None],
    "rating_score": ["8.4", "7.5", "10", "8,5", "new", "8.45", "100", "9\n", None],
    "scrape_status": ["success"] * 9 + ["Success", "timeout", "timeout-2"],
    "location_area": ["Strand", "strand"],
}
DEFAULT_TEXT_VALUES = [
    "plain",
    'a "quoted", word',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "nghỉ 🙂",
    None,
]
NUMERIC_VALUES_BY_COLUMN = {
    "sellable_rooms": [0, 2, 3, 40, 212, 213, -4, None],
    "search_los": [1, 1, 1, 1, 2, 0],
    "lead_time_days": [-1, 0, 6, 7, 29, 30, 89, 90, None],
    "hotel_id": [-1, *range(1, 9), 70],
}
MONEY_VALUES = [
    "0",
    "-5.25",
    "0.01",
    "90",
    "100",
    "100",
    "100.01",
    "450.5",
    "501",
    "9999999999999.99",
]
MALFORMED_FIELDS = [
    "n/a",
    " 1",
    "1.5",
    "1.00",
    "3.",
    "+1",
    "1e3",
    "0.125",
    "99999999999999",
    "2026-02-30",
    "2026-6-1",
]
MALFORMED_FIELDS += [
    "2026-06-01 24:00:00",
    "2026-06-01T10:00:00",
    "0000-01-01",
    "٣",
    "7\n",
    "9" * 20,
    "0007",
    "-0",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = {
        table: _add_duplicates(rng, [_random_row(rng, table) for _ in range(150)])
        for table in schema.NIGHTLY_FACTS
    }
    for rows in tables.values():
        rows += [{"export_date": export_date} for export_date in EXPORT_DATES[1:4]]
    tables[schema.DATES] = [
        {
            "date_key": _to_date_key(day),
            "full_date": day,
            "is_holiday": day.day == 30,
            "holiday_name": rng.choice(DEFAULT_TEXT_VALUES),
        }
        for day in CALENDAR_DATES
    ]
    tables[schema.HOTELS] = [
        _random_row(rng, schema.HOTELS) | {"hotel_id": hotel_id}
        for hotel_id in range(-1, 24)
    ]
    tables[schema.HOTELS][2]["hotel_type"] = "Internal"
    kinds = [
        kind
        for kind in TEXT_VALUES_BY_COLUMN["member_kind"]
        if kind != "segment" or seed % 2
    ]
    tables[schema.MEMBERS] = [
        _random_row(rng, schema.MEMBERS) | {"member_kind": kind, "member_id": member_id}
        for kind in kinds
        for member_id in range(3)
    ]
    tables[schema.SNAPSHOTS] = _add_duplicates(
        rng, [_random_snapshot(rng, index) for index in range(2500)]
    )
    tables[schema.PAGES] = [_random_page(rng, page_id) for page_id in range(-3, 25)]
    tables[schema.EXPORT_FILES] = list(_files(rng))
    tables[schema.EXPORT_FILE_VERSIONS] = list(_random_file_versions(rng))
    return tables


def _to_date_key(day):
    return int(f"{day:%Y%m%d}")


def _random_timestamp(rng):
    day = rng.choice(
        [*DAYS[1:4], date(2026, 6, 22), date(2026, 6, 25), date(2026, 9, 6)]
    )
    seconds = rng.choice([0, 599.999999, 600, 600.000001, 86399])
    return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)


def _value(rng, name, dtype):
    if name.endswith("date_key"):
        return rng.choice(
            [*map(_to_date_key, CALENDAR_DATES), 20261301, 20260702, None]
        )
    if dtype == "string" and name.endswith("_id") and name not in TEXT_VALUES_BY_COLUMN:
        return rng.choice([f"K{rng.randrange(90)}"] * 8 + ["k1", None])
    if dtype == "string":
        return rng.choice(TEXT_VALUES_BY_COLUMN.get(name, DEFAULT_TEXT_VALUES))
    choices = {
        "boolean": [True, False],
        "date": EXPORT_DATES if name == "export_date" else DAYS,
        "timestamp_ntz": [_random_timestamp(rng)],
        "decimal(15,2)": list(map(Decimal, MONEY_VALUES)),
        "decimal(3,1)": list(map(Decimal, ["0.9", "1", "4.5", "5", "9.5"])),
    }.get(dtype) or NUMERIC_VALUES_BY_COLUMN.get(name, [0, 1, 2] * 5 + [3, 10, -1])
    return (
        None if name != "export_date" and rng.random() < 0.07 else rng.choice(choices)
    )


def _random_row(rng, table):
    return {name: _value(rng, name, dtype) for name, dtype in table.columns.items()}


def _add_duplicates(rng, rows):
    """Return the rows plus 20% duplicates, each with a random export date."""
    duplicates = rng.choices(rows, k=len(rows) // 5)
    return rows + [
        row | {"export_date": rng.choice(EXPORT_DATES)} for row in duplicates
    ]


def _random_snapshot(rng, index):
    checkin = rng.choice(DAYS[1:])
    row = _random_row(rng, schema.SNAPSHOTS)
    row |= {
        name: rng.choice(TEXT_VALUES_BY_COLUMN[name])
        for name in ("source_platform", "scrape_status", "location_area")
    }
    row |= {
        name: rng.choice(NUMERIC_VALUES_BY_COLUMN[name])
        for name in ("hotel_id", "search_los")
    }
    if index < 40:
        row |= {
            "hotel_id": 500 - 17 * (index // 2) % 23,
            "hotel_link": f"/{(index + 1) // 2}",
        }
        row |= {"competitor_hotel_name": None}
    return row | {
        "snapshot_id": f"{rng.getrandbits(32):08x}-{index}",
        "snapshot_datetime": _random_timestamp(rng),
        "checkin_date": checkin,
        "checkin_date_key": rng.choice([_to_date_key(checkin)] * 20 + [1]),
        "checkout_date": checkin + timedelta(days=1),
    }


def _files(rng):
    folders = [
        "",
        "a desk/",
        "a desk/by hand/",
        "_late/",
        ".old/",
        "100%25 +[x]/",
        "đêm/",
        "day=1/",
    ]
    timestamps = [
        datetime(2026, 9, day, 0, minute) for day in (4, 5, 6, 7) for minute in (0, 30)
    ]
    file_specs = [(table.file_name, table) for table in schema.LOAD_ORDER]
    file_specs += [
        (name, schema.BOOKINGS)
        for name in ("Fact_Booking.csv", "fact_booking.csv.bak", "_x.csv.gz")
    ]
    for folder in folders:
        for name, table in file_specs:
            yield {
                "file_path": folder + name,
                "modified_at": rng.choice(timestamps),
                "content": _content(rng, table),
            }
    # Random revenue rows rarely pass every business rule and foreign key check, so add a file with rows that do.
    revenue_csv = "room_revenue_id,rooms_sold,net_room_revenue\nN1,1,90\nN1,2,-5\nN2,0,7\nK1,1,100\n"
    yield {
        "file_path": f"tidy/{schema.REVENUE.file_name}",
        "modified_at": timestamps[3],
        "content": revenue_csv,
    }


def _random_file_versions(rng):
    """Yield versions that repeat, extend, replace or delete a file.

    Timestamps fall on both sides of the debounce interval and of midnight.
    """
    version_ids = iter(rng.sample(range(-20, 200), 200))
    file_specs = [(table.file_name, table) for table in schema.LOAD_ORDER] + [
        ("notes.csv", schema.DATES)
    ]
    file_specs += [
        (f"_a desk/{table.file_name}", table)
        for table in (schema.INVENTORY, schema.REVIEWS)
    ]
    for path, table in file_specs:
        content = ""
        for _ in range(7):
            modified_at = datetime(2026, 9, rng.choice([4, 5, 6])) + timedelta(
                seconds=rng.choice([-40, -10, 19.999999, 900])
            )
            content = rng.choice(
                [content, content.replace(",1", ",2"), *[_content(rng, table)] * 3]
            )
            saved_content = None if rng.random() < 0.1 else content
            yield {
                "version_id": next(version_ids),
                "file_path": path,
                "modified_at": modified_at,
                "content": saved_content,
            }


def _content(rng, table):
    if rng.random() < 0.1:
        return rng.choice(["", "", "\N{BOM}", "\r\n\n"])
    columns = [name for name in table.content if rng.random() < 0.93]
    columns += rng.sample(["remark", "breakfast_included"], rng.randrange(3))
    rng.shuffle(columns)
    alias_by_column = {
        column: alias for alias, column in table.aliases.items() if rng.random() < 0.5
    }
    corruption_rate = rng.choice([0, 0, 0.3])
    lines = [[]] * rng.randrange(2) + [
        [alias_by_column.get(name, name) for name in columns]
    ]
    for _ in range(rng.choice([0, 1, 1, 2, 12, 25])):
        row = _random_row(rng, table) | {
            "remark": "ok, checked",
            "breakfast_included": rng.choice(TEXT_VALUES_BY_COLUMN["is_sold_out"]),
        }
        fields = [_random_csv_field(rng, row[name]) for name in columns]
        if rng.random() < corruption_rate:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        bad_records = [[], ["", ""], [""] * len(fields), fields[1:], [*fields, ""]]
        lines += [
            rng.choice(bad_records) if rng.random() < corruption_rate else fields
        ] * rng.choice([1, 1, 1, 2])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(lines)
    return rng.choice(["", "\N{BOM}"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def _random_csv_field(rng, value):
    if isinstance(value, bool):
        return rng.choice([str(value), str(int(value))])
    if isinstance(value, int):
        return rng.choice([str(value), f"{value}.0"])
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return "" if value is None else str(value)


def _random_page(rng, page_id):
    platform = rng.choice(TEXT_VALUES_BY_COLUMN["source_platform"])
    make_listing = (
        _random_card_html if platform.lower() == "staylo" else _random_tile_html
    )
    body = "\n".join(make_listing(rng) for _ in range(rng.choice([0, 3, 8])))
    head = """<meta charset="utf-8"><script>let a = '<div data-testid="property-card">' + "it's";</script>"""
    html = f"<!DOCTYPE html><html><head>{head}</head><body><i class=price>7</i><main>{body}</main></body></html>"
    checkin = rng.choice(DAYS[1:3])
    return {
        "page_id": page_id,
        "fetched_at": _random_timestamp(rng),
        "source_platform": platform,
        "checkin_date": checkin,
        "checkout_date": checkin + timedelta(days=rng.choice([1, 2])),
        "html": None if page_id % 10 == 9 else html,
    }


def _join_random_subset(rng, *parts):
    return "".join(part for part in parts if rng.random() < 0.75)


def _random_hotel_label(rng):
    markup_labels = [
        "Tom &amp; <b> Lee&#x27;s</b>&nbsp;\n Inn",
        "A <!-- <b>it's</b> --> B<br>C",
        "&amp;amp; &lt;i&gt;",
    ]
    return rng.choice(
        [
            *filter(None, NAMES),
            "",
            *markup_labels,
            *markup_labels,
            "Fresh Place",
            " fresh place",
        ]
    )


def _random_price_html(rng):
    return rng.choice(
        [
            "VND&nbsp;1.250",
            "<s>990</s> 90 <small>đ</small>",
            "000",
            "Ask us",
            "٣",
            "9" * 14,
            "0100",
        ]
    )


def _random_card_html(rng):
    link = rng.choice(
        [
            'href="/h/a.html?x=1&amp;y=2"',
            'href="https://else.example/a&amp;b"',
            'href="?x"',
            "hidden",
        ]
    )
    score = rng.choice(
        ["Score 8,5 of 10", "9 <i>1.204 votes</i>", "10", "<i>7</i>.<i>25</i>"]
    )
    room = rng.choice(
        [
            "<h4> Junior\n<i>Suite</i></h4><h4>Villa</h4>",
            "<h4></h4>",
            "<p>Twin</p>",
            "<h4>Loft</h4>",
        ]
    )
    parts = _join_random_subset(
        rng,
        '<img alt="a > b" src="/x.jpg"><h4>Deal</h4>',
        f'<a {link} data-testid="title-link">{_join_random_subset(rng, _wrap_in_tag("div", "title", _random_hotel_label(rng)))}</a>',
        '<span class="a3b8729ab1">1.1</span><div class="xa3b8729ab1">2.2</div><div class="k a3b8729ab1">6,3</div>',
        _wrap_in_tag("div", "review-score", score),
        _wrap_in_tag("div", "recommended-units", f"<div>{room}</div>"),
        _wrap_in_tag("span", "price-and-discounted-price", _random_price_html(rng)),
        _wrap_in_tag("span", "price-and-discounted-price", "1"),
    )
    return _wrap_in_tag(rng.choice(["div"] * 9 + ["section"]), "property-card", parts)


def _wrap_in_tag(tag, test_id, inner_html):
    return f'<{tag} class="c" data-testid="{test_id}">{inner_html}</{tag}>'


def _random_tile_html(rng):
    css_class = rng.choice(
        [
            "pdv__hotel--name",
            "bold pdv__hotel--name",
            "pdv__hotel--names",
            "pdv__hotel--name price",
        ]
    )
    name = f'<p class="{css_class}">{_random_hotel_label(rng)}</p>'
    depth = rng.randrange(7)
    price = _join_random_subset(
        rng, f'<div class="big bestPRICE">{_random_price_html(rng)}</div>'
    )
    return f'<div class="{rng.choice(["tile", "priced"])}">{"<div>" * depth}{name}{"</div>" * depth}{price}</div>'

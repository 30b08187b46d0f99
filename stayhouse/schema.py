"""Warehouse table definitions: columns, keys, foreign keys, header aliases and load order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
UNKNOWN_HOTEL = -1


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a parent table, or one member kind of `dim_member`."""

    column: str
    parent: str
    parent_column: str
    member_kind: str | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and load metadata of one table.

    `key` identifies a row during loads; raw rows may have duplicate or null keys. Loads enforce
    `foreign_keys`, whereas `advisory_keys` are only checked in reports. `aliases` maps alternative
    CSV header names to canonical column names. Each stored load is partitioned by the date
    column `partitioned_by`, if set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    advisory_keys: tuple[ForeignKey, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def content(self) -> dict[str, str]:
        """The columns expected in an export file: all except `export_date`."""
        return {
            name: dtype for name, dtype in self.columns.items() if name != "export_date"
        }

    @property
    def file_name(self) -> str:
        """The file name of the table's exports in the drop folder."""
        return f"{self.name}.csv"


def _member_foreign_key(kind: str) -> ForeignKey:
    return ForeignKey(f"{kind}_id", "dim_member", "member_id", kind)


_DATE_FOREIGN_KEY = ForeignKey("date_key", "dim_date", "date_key")
_SALE_FOREIGN_KEYS = tuple(
    map(_member_foreign_key, ("room_type", "channel", "segment", "promotion"))
)

DATES = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "is_holiday": "boolean",
        "holiday_name": "string",
    },
    key=("date_key",),
)

HOTELS = Table(
    "dim_hotel",
    {
        "hotel_id": "bigint",
        "hotel_code": "string",
        "hotel_name": "string",
        "hotel_type": "string",
        "star_rating": "int",
        "total_rooms": "int",
        "address": "string",
        "location_area": "string",
        "distance_to_beach_m": "int",
        "has_pool": "int",
        "has_spa": "int",
        "has_restaurant": "int",
        "data_source": "string",
    },
    key=("hotel_id",),
)

MEMBERS = Table(
    "dim_member",
    {
        "member_id": "bigint",
        "member_kind": "string",
        "member_name": "string",
        "member_group": "string",
        "department": "string",
        "is_fixed_cost": "boolean",
        "total_rooms": "int",
        "rack_rate_vnd": MONEY,
        "rate_pct": "decimal(3,1)",
    },
    key=("member_id", "member_kind"),
)

BOOKINGS = Table(
    "fact_booking",
    {
        "booking_id": "string",
        "customer_id": "string",
        "room_type_id": "bigint",
        "channel_id": "bigint",
        "segment_id": "bigint",
        "promotion_id": "bigint",
        "booking_date": "date",
        "check_in_date": "date",
        "check_out_date": "date",
        "lead_time_days": "int",
        "length_of_stay": "int",
        "status": "string",
        "gross_room_revenue": MONEY,
        "commission_amount": MONEY,
        "promotion_cost": MONEY,
        "export_date": "date",
    },
    key=("booking_id",),
    foreign_keys=_SALE_FOREIGN_KEYS,
    aliases={
        "checkin_date": "check_in_date",
        "checkout_date": "check_out_date",
        "stay_nights": "length_of_stay",
        "booking_status": "status",
    },
)

INVENTORY = Table(
    "fact_room_inventory_daily",
    {
        "date_key": "bigint",
        "room_type_id": "bigint",
        "total_rooms_available": "int",
        "out_of_order_rooms": "int",
        "sellable_rooms": "int",
        "export_date": "date",
    },
    key=("date_key", "room_type_id"),
    foreign_keys=(_DATE_FOREIGN_KEY, _member_foreign_key("room_type")),
    aliases={"rooms_out_of_order": "out_of_order_rooms"},
)

COSTS = Table(
    "fact_room_cost_daily",
    {
        "date_key": "bigint",
        "cost_category_id": "bigint",
        "cost_amount": MONEY,
        "export_date": "date",
    },
    key=("date_key", "cost_category_id"),
    foreign_keys=(_DATE_FOREIGN_KEY, _member_foreign_key("cost_category")),
    aliases={"amount": "cost_amount"},
)

REVENUE = Table(
    "fact_room_revenue_daily",
    {
        "room_revenue_id": "string",
        "date_key": "bigint",
        "room_type_id": "bigint",
        "channel_id": "bigint",
        "segment_id": "bigint",
        "promotion_id": "bigint",
        "rooms_sold": "int",
        "total_rooms_available": "int",
        "gross_room_revenue": MONEY,
        "listed_room_revenue": MONEY,
        "net_room_revenue": MONEY,
        "export_date": "date",
    },
    key=("room_revenue_id",),
    foreign_keys=(_DATE_FOREIGN_KEY, *_SALE_FOREIGN_KEYS),
)

DISTRIBUTION = Table(
    "fact_distribution_cost_daily",
    {
        "distribution_cost_id": "string",
        "date_key": "bigint",
        "stay_date": "date",
        "channel_id": "bigint",
        "rooms_sold_via_channel": "int",
        "gross_revenue_via_channel": MONEY,
        "commission_amount": MONEY,
        "promotion_cost": MONEY,
        "marketing_spend": MONEY,
        "total_distribution_cost": MONEY,
        "created_at": "timestamp_ntz",
        "export_date": "date",
    },
    key=("distribution_cost_id",),
    foreign_keys=(_DATE_FOREIGN_KEY, _member_foreign_key("channel")),
)

REVIEWS = Table(
    "fact_guest_review",
    {
        "booking_id": "string",
        "review_date": "date",
        "score": "decimal(3,1)",
        "review_title": "string",
        "review_content": "string",
        "export_date": "date",
    },
    key=("booking_id", "review_date"),
    foreign_keys=(ForeignKey("booking_id", "fact_booking", "booking_id"),),
)

SNAPSHOTS = Table(
    "fact_price_snapshot",
    {
        "snapshot_id": "string",
        "snapshot_datetime": "timestamp_ntz",
        "checkin_date": "date",
        "checkin_date_key": "bigint",
        "checkout_date": "date",
        "search_los": "int",
        "source_platform": "string",
        "hotel_id": "bigint",
        "competitor_hotel_name": "string",
        "hotel_link": "string",
        "location_area": "string",
        "room_type_raw": "string",
        "mapped_room_type_id": "string",
        "listed_price_vnd": MONEY,
        "discounted_price_vnd": MONEY,
        "is_sold_out": "string",
        "rating_score": "string",
        "scrape_status": "string",
    },
    key=("snapshot_id",),
    advisory_keys=(
        ForeignKey("checkin_date_key", "dim_date", "date_key"),
        ForeignKey("hotel_id", "dim_hotel", "hotel_id"),
    ),
    aliases={
        "competitor_name": "competitor_hotel_name",
        "platform": "source_platform",
        "room_name": "room_type_raw",
    },
    partitioned_by="checkin_date",
)

PAGES = Table(
    "listing_pages",
    {
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "source_platform": "string",
        "checkin_date": "date",
        "checkout_date": "date",
        "page_offset": "int",
        "html": "string",
    },
    key=("page_id",),
)

EXPORT_FILES = Table(
    "export_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "content": "string"},
    key=("file_path",),
)

EXPORT_FILE_VERSIONS = Table(
    "export_file_versions",
    {"version_id": "bigint", **EXPORT_FILES.columns},
    key=("version_id",),
)

DIMENSIONS = (DATES, HOTELS, MEMBERS)
NIGHTLY_FACTS = (BOOKINGS, INVENTORY, COSTS, REVENUE, DISTRIBUTION, REVIEWS)
FACTS = (*NIGHTLY_FACTS, SNAPSHOTS)

# Dependency order: every table comes after the tables its foreign keys reference.
LOAD_ORDER = (*DIMENSIONS, *FACTS)
TABLES = {table.name: table for table in LOAD_ORDER}


def get_table_for_file(file_path: str) -> Table | None:
    """Return the table registered for this exact file name, or None."""
    name = file_path.rpartition("/")[2]
    return next((table for table in LOAD_ORDER if table.file_name == name), None)

"""Column descriptions for the warehouse tables. Monetary amounts are in VND and timestamps are in UTC."""

from __future__ import annotations

from stayhouse.schema import Table

# Keyed by column name; `table.column` keys override the description for a specific table.
COLUMN_DESCRIPTIONS = {
    "date_key": "The day as the number yyyymmdd",
    "full_date": "The day as a date",
    "is_holiday": "Whether the day is a public holiday",
    "holiday_name": "The holiday, null on other days",
    "hotel_id": "The registered hotel; -1 if it is unknown",
    "hotel_code": "The short code of the hotel",
    "hotel_name": "The name under which the hotel is registered",
    "hotel_type": "Internal for the own listing, else Competitor",
    "star_rating": "Stars from 1 to 5; 0 if unknown",
    "dim_hotel.total_rooms": "The rooms that the hotel has; 0 if unknown",
    "address": "The street address",
    "location_area": "The district of the hotel or of the search",
    "distance_to_beach_m": "Metres to the beach",
    "has_pool": "1 if the hotel has a pool",
    "has_spa": "1 if the hotel has a spa",
    "has_restaurant": "1 if the hotel has a restaurant",
    "data_source": "How the hotel came into the register",
    "member_id": "The id of the member within its kind",
    "member_kind": "room_type, channel, segment, promotion or cost_category",
    "member_name": "The name of the member, which need not be unique",
    "member_group": "The view, channel category, guest group, discount type or cost type",
    "department": "The department that bears a cost category",
    "is_fixed_cost": "Whether a cost category is independent of the rooms sold",
    "total_rooms": "The rooms of a room type",
    "rack_rate_vnd": "The undiscounted nightly price of a room type",
    "rate_pct": "The commission of a channel or the discount of a promotion, in percent",
    "booking_id": "The booking of one room for one stay",
    "customer_id": "The guest or agency that booked",
    "room_type_id": "The room type",
    "channel_id": "The sales channel",
    "segment_id": "The guest segment",
    "promotion_id": "The promotion that applied",
    "booking_date": "The day on which the booking was made",
    "check_in_date": "The first night of the stay",
    "check_out_date": "The day of departure, after the last night",
    "lead_time_days": "Days from booking to check-in",
    "length_of_stay": "The nights booked",
    "status": "Confirmed, Cancelled or No-show, in any case",
    "fact_booking.gross_room_revenue": "Revenue for the whole stay, after discounts",
    "gross_room_revenue": "Revenue for the night, after discounts",
    "commission_amount": "What the channel is paid",
    "promotion_cost": "What the promotion costs",
    "export_date": "The night whose export delivered the row",
    "total_rooms_available": "The rooms of the type on that night",
    "out_of_order_rooms": "Those of them that could not be sold",
    "sellable_rooms": "Available rooms less those out of order",
    "cost_category_id": "The cost category",
    "cost_amount": "The cost of the category on that day",
    "room_revenue_id": "The sales of one night, room type, channel, segment and promotion",
    "rooms_sold": "The rooms sold for the night",
    "listed_room_revenue": "Revenue for the night, before discounts",
    "net_room_revenue": "Gross revenue less commission",
    "distribution_cost_id": "One entry of selling costs",
    "stay_date": "The night that the costs belong to",
    "rooms_sold_via_channel": "The rooms that the entry covers",
    "gross_revenue_via_channel": "The revenue that the entry covers",
    "marketing_spend": "Advertising on the channel",
    "total_distribution_cost": "Commission, promotion and marketing together",
    "created_at": "When the entry was made",
    "review_date": "The day on which the review was written",
    "score": "The mark from 1 to 5",
    "review_title": "The headline of the review",
    "review_content": "The text of the review",
    "snapshot_id": "One listing as seen in one search",
    "snapshot_datetime": "When the listing was seen",
    "checkin_date": "The check-in date that was searched for",
    "checkin_date_key": "That date as the number yyyymmdd",
    "checkout_date": "The check-out date that was searched for",
    "search_los": "The nights that were searched for",
    "source_platform": "The booking platform, in any case",
    "competitor_hotel_name": "The name of the hotel as the platform shows it",
    "hotel_link": "The page of the hotel on the platform",
    "room_type_raw": "The name of the room as the platform shows it",
    "mapped_room_type_id": "The class of that room, from RT01 to RT09",
    "listed_price_vnd": "The price of the whole stay before discounts; null if sold out",
    "discounted_price_vnd": "The price of the whole stay after discounts; null if sold out",
    "is_sold_out": "Whether nothing was on sale, as text",
    "rating_score": "The guest rating as the platform shows it",
    "scrape_status": "success, or why the search failed",
}


def get_column_description(table: Table, column: str) -> str:
    return (
        COLUMN_DESCRIPTIONS.get(f"{table.name}.{column}") or COLUMN_DESCRIPTIONS[column]
    )

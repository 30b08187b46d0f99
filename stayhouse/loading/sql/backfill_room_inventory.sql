-- The list of an empty parent is null, so that no value counts as absent from it.
WITH known AS (
    SELECT (SELECT list(date_key) FROM dim_date) AS days,
           list(member_id) FILTER (member_kind = 'room_type') AS room_types,
           list(member_id) FILTER (member_kind = 'channel') AS channels,
           list(member_id) FILTER (member_kind = 'segment') AS segments,
           list(member_id) FILTER (member_kind = 'promotion') AS promotions,
           list(member_id) FILTER (member_kind = 'cost_category') AS cost_categories
    FROM dim_member
)
SELECT rooms.* FROM fact_room_inventory_daily AS rooms, known
WHERE coalesce(date_key, room_type_id, total_rooms_available, out_of_order_rooms, sellable_rooms) IS NOT NULL
  AND (sellable_rooms > 212) IS NOT true
  AND list_contains(days, date_key) IS NOT false
  AND list_contains(room_types, room_type_id) IS NOT false
QUALIFY export_date = min(export_date) OVER (PARTITION BY date_key, room_type_id)

WITH blocked (table_name, export_date, date_key, room_type_id, room_revenue_id, rooms) AS (
    SELECT 'fact_room_revenue_daily', export_date, date_key, room_type_id, room_revenue_id, rooms_sold
    FROM fact_room_revenue_daily
    WHERE rooms_sold = 0 AND greatest(gross_room_revenue, listed_room_revenue, net_room_revenue) > 0
       OR rooms_sold > total_rooms_available
    UNION ALL
    SELECT 'fact_room_inventory_daily', export_date, date_key, room_type_id, NULL, sellable_rooms
    FROM fact_room_inventory_daily WHERE sellable_rooms > 212
)
SELECT table_name, export_date,
       row_number() OVER (alert ORDER BY date_key, room_type_id, room_revenue_id, rooms)::INT AS position,
       count(*) OVER alert AS blocked_rows, date_key, room_type_id, room_revenue_id, rooms
FROM blocked
WINDOW alert AS (PARTITION BY table_name, export_date)
QUALIFY position <= 10

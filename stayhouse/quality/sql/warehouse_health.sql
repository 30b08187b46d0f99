WITH entries (table_name, key, delivery) AS (
    SELECT 'fact_booking', [booking_id::VARCHAR], export_date
    FROM fact_booking
    UNION ALL
    SELECT 'fact_room_inventory_daily', [date_key::VARCHAR, room_type_id::VARCHAR], export_date
    FROM fact_room_inventory_daily
    UNION ALL
    SELECT 'fact_room_cost_daily', [date_key::VARCHAR, cost_category_id::VARCHAR], export_date
    FROM fact_room_cost_daily
    UNION ALL
    SELECT 'fact_room_revenue_daily', [room_revenue_id::VARCHAR], export_date
    FROM fact_room_revenue_daily
    UNION ALL
    SELECT 'fact_distribution_cost_daily', [distribution_cost_id::VARCHAR], export_date
    FROM fact_distribution_cost_daily
    UNION ALL
    SELECT 'fact_guest_review', [booking_id::VARCHAR, review_date::VARCHAR], export_date
    FROM fact_guest_review
    UNION ALL
    SELECT 'fact_price_snapshot', [snapshot_id::VARCHAR], snapshot_datetime::DATE
    FROM fact_price_snapshot
),
keys AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS copies, max(delivery) AS delivery
    FROM entries GROUP BY table_name, key
),
facts (table_name) AS (
    VALUES ('fact_booking'), ('fact_room_inventory_daily'), ('fact_room_cost_daily'),
           ('fact_room_revenue_daily'), ('fact_distribution_cost_daily'), ('fact_guest_review'),
           ('fact_price_snapshot')
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys, count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       max(delivery) AS last_delivery, (DATE '2026-08-16' - max(delivery))::INT AS days_behind
FROM facts LEFT JOIN keys USING (table_name)
GROUP BY table_name

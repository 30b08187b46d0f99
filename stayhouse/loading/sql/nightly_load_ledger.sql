WITH entries (table_name, export_date, key, content) AS (
    SELECT 'fact_booking', export_date, json_array(booking_id),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_booking
    UNION ALL
    SELECT 'fact_room_inventory_daily', export_date, json_array(date_key, room_type_id),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_room_inventory_daily
    UNION ALL
    SELECT 'fact_room_cost_daily', export_date, json_array(date_key, cost_category_id),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_room_cost_daily
    UNION ALL
    SELECT 'fact_room_revenue_daily', export_date, json_array(room_revenue_id),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_room_revenue_daily
    UNION ALL
    SELECT 'fact_distribution_cost_daily', export_date, json_array(distribution_cost_id),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_distribution_cost_daily
    UNION ALL
    SELECT 'fact_guest_review', export_date, json_array(booking_id, review_date),
           json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR
    FROM fact_guest_review
),
fates AS (
    SELECT table_name, export_date, regexp_full_match(content, '\[(null,?)+\]') AS blank,
           min(export_date) OVER (PARTITION BY table_name, key, blank) AS key_since,
           min(export_date) OVER (PARTITION BY table_name, content) AS content_since
    FROM entries
)
SELECT table_name, export_date, count(*) AS rows_read, count(*) FILTER (blank) AS blank_rows,
       count(*) FILTER (NOT blank AND export_date = key_since) AS inserted,
       count(*) FILTER (NOT blank AND export_date > key_since AND content_since = key_since) AS skipped_same,
       count(*) FILTER (NOT blank AND content_since > key_since) AS skipped_changed
FROM fates
GROUP BY ALL

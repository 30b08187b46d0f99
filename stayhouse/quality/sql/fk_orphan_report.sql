-- Each fact gets one extra row of nulls, so that its foreign keys are listed even if it is empty.
WITH uses (table_name, column_name, number, value) AS (
    SELECT 'fact_booking', name, id, id::VARCHAR
    FROM (FROM fact_booking UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (room_type_id, channel_id, segment_id, promotion_id))
    UNION ALL
    SELECT 'fact_room_inventory_daily', name, id, id::VARCHAR
    FROM (FROM fact_room_inventory_daily UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (date_key, room_type_id))
    UNION ALL
    SELECT 'fact_room_cost_daily', name, id, id::VARCHAR
    FROM (FROM fact_room_cost_daily UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (date_key, cost_category_id))
    UNION ALL
    SELECT 'fact_room_revenue_daily', name, id, id::VARCHAR
    FROM (FROM fact_room_revenue_daily UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (date_key, room_type_id, channel_id, segment_id, promotion_id))
    UNION ALL
    SELECT 'fact_distribution_cost_daily', name, id, id::VARCHAR
    FROM (FROM fact_distribution_cost_daily UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (date_key, channel_id))
    UNION ALL
    SELECT 'fact_price_snapshot', name, id, id::VARCHAR
    FROM (FROM fact_price_snapshot UNION ALL BY NAME SELECT 1 AS padding)
    UNPIVOT INCLUDE NULLS (id FOR name IN (hotel_id, checkin_date_key))
    UNION ALL
    SELECT 'fact_guest_review', 'booking_id', NULL, booking_id
    FROM (FROM fact_guest_review UNION ALL BY NAME SELECT 1 AS padding)
),
parents (column_name, value) AS (
    SELECT unnest(['date_key', 'checkin_date_key']), date_key::VARCHAR FROM dim_date
    UNION SELECT 'hotel_id', hotel_id::VARCHAR FROM dim_hotel
    UNION SELECT member_kind || '_id', member_id::VARCHAR FROM dim_member
    UNION SELECT 'booking_id', booking_id FROM fact_booking
),
judged AS (
    SELECT uses.*, count(*) AS copies, uses.column_name IN (SELECT column_name FROM parents) AS checked,
           uses.value IS NOT NULL AND count(parents.value) = 0 AS absent
    FROM uses LEFT JOIN parents ON parents.column_name = uses.column_name AND parents.value = uses.value
    GROUP BY 1, 2, 3, 4
)
SELECT table_name, column_name,
       CASE WHEN NOT checked THEN 'skipped' WHEN bool_or(absent) THEN 'violated' ELSE 'ok' END AS status,
       count(*) FILTER (checked AND absent) AS orphan_values,
       coalesce(sum(copies) FILTER (checked AND absent), 0)::BIGINT AS orphan_rows,
       coalesce(array_to_string((list(value ORDER BY number, value) FILTER (checked AND absent))[:5], ','), '')
           AS examples,
       orphan_values > 5 AS has_more
FROM judged
GROUP BY table_name, column_name, checked

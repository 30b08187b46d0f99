-- The list of an empty parent is null, so that no value counts as absent from it.
WITH known AS (
    SELECT (SELECT list(date_key) FROM dim_date) AS days,
           list(member_id) FILTER (member_kind = 'room_type') AS room_types,
           list(member_id) FILTER (member_kind = 'channel') AS channels,
           list(member_id) FILTER (member_kind = 'segment') AS segments,
           list(member_id) FILTER (member_kind = 'promotion') AS promotions,
           list(member_id) FILTER (member_kind = 'cost_category') AS cost_categories
    FROM dim_member
),
money AS (
    SELECT 'fact_booking' AS table_name, name, value
    FROM (UNPIVOT fact_booking ON gross_room_revenue, commission_amount, promotion_cost)
    UNION ALL
    SELECT 'fact_room_cost_daily' AS table_name, name, value
    FROM (UNPIVOT fact_room_cost_daily ON cost_category_id, cost_amount)
    UNION ALL
    SELECT 'fact_room_revenue_daily' AS table_name, name, value
    FROM (UNPIVOT fact_room_revenue_daily ON gross_room_revenue, listed_room_revenue, net_room_revenue)
    UNION ALL
    SELECT 'fact_distribution_cost_daily' AS table_name, name, value
    FROM (UNPIVOT fact_distribution_cost_daily ON gross_revenue_via_channel, commission_amount,
                  promotion_cost, total_distribution_cost)
    UNION ALL
    SELECT 'fact_price_snapshot' AS table_name, name, value
    FROM (UNPIVOT fact_price_snapshot ON listed_price_vnd, discounted_price_vnd)
),
findings (table_name, rule, column_name) AS (
    SELECT table_name, 'negative', name FROM money WHERE value < 0
    UNION ALL
    SELECT 'fact_room_revenue_daily', 'zero_sold', name
    FROM (UNPIVOT fact_room_revenue_daily ON gross_room_revenue, listed_room_revenue, net_room_revenue)
    WHERE rooms_sold = 0 AND value > 0
    UNION ALL
    SELECT 'fact_room_revenue_daily', 'oversold', 'rooms_sold'
    FROM fact_room_revenue_daily WHERE rooms_sold > total_rooms_available
    UNION ALL
    SELECT 'fact_room_inventory_daily', 'over_capacity', 'sellable_rooms'
    FROM fact_room_inventory_daily WHERE sellable_rooms > 212
),
bookings (table_name, blank, rejected, failed_key, booking_id) AS (
    SELECT 'fact_booking', blank,
           false,
           CASE WHEN NOT list_contains(room_types, room_type_id) THEN 1
                WHEN NOT list_contains(channels, channel_id) THEN 2
                WHEN NOT list_contains(segments, segment_id) THEN 3
                WHEN NOT list_contains(promotions, promotion_id) THEN 4 END,
           booking_id
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_booking), known
),
loaded AS (
    SELECT list(booking_id) AS ids FROM bookings WHERE NOT blank AND failed_key IS NULL
),
judged AS (
    SELECT table_name, blank, rejected, failed_key FROM bookings
    UNION ALL
    SELECT 'dim_date', false, false, NULL FROM dim_date
    UNION ALL
    SELECT 'dim_hotel', false, false, NULL FROM dim_hotel
    UNION ALL
    SELECT 'dim_member', false, false, NULL FROM dim_member
    UNION ALL
    SELECT 'fact_price_snapshot', false, false, NULL FROM fact_price_snapshot
    UNION ALL
    SELECT 'fact_room_inventory_daily', blank,
           (sellable_rooms > 212) IS true,
           CASE WHEN NOT list_contains(days, date_key) THEN 1
                WHEN NOT list_contains(room_types, room_type_id) THEN 2 END
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_room_inventory_daily), known
    UNION ALL
    SELECT 'fact_room_cost_daily', blank,
           false,
           CASE WHEN NOT list_contains(days, date_key) THEN 1
                WHEN NOT list_contains(cost_categories, if(cost_category_id < 0, 0, cost_category_id)) THEN 2 END
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_room_cost_daily), known
    UNION ALL
    SELECT 'fact_room_revenue_daily', blank,
           (rooms_sold = 0 AND greatest(gross_room_revenue, listed_room_revenue, net_room_revenue) > 0
            OR rooms_sold > total_rooms_available) IS true,
           CASE WHEN NOT list_contains(days, date_key) THEN 1
                WHEN NOT list_contains(room_types, room_type_id) THEN 2
                WHEN NOT list_contains(channels, channel_id) THEN 3
                WHEN NOT list_contains(segments, segment_id) THEN 4
                WHEN NOT list_contains(promotions, promotion_id) THEN 5 END
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_room_revenue_daily), known
    UNION ALL
    SELECT 'fact_distribution_cost_daily', blank,
           false,
           CASE WHEN NOT list_contains(days, date_key) THEN 1
                WHEN NOT list_contains(channels, channel_id) THEN 2 END
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_distribution_cost_daily), known
    UNION ALL
    SELECT 'fact_guest_review', blank, false, CASE WHEN NOT list_contains(ids, booking_id) THEN 1 END
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank
          FROM fact_guest_review), loaded
),
tables (table_name) AS (
    VALUES ('dim_date'), ('dim_hotel'), ('dim_member'), ('fact_booking'), ('fact_room_inventory_daily'),
           ('fact_room_cost_daily'), ('fact_room_revenue_daily'), ('fact_distribution_cost_daily'),
           ('fact_guest_review'), ('fact_price_snapshot')
),
report AS (
    SELECT table_name, count(blank) AS rows_read, count(*) FILTER (blank) AS blank_rows,
           count(*) FILTER (rejected) AS rule_rejected, count(failed_key) FILTER (NOT rejected) AS orphan_rejected,
           rows_read - blank_rows - rule_rejected - orphan_rejected AS inserted,
           count(DISTINCT failed_key) FILTER (NOT rejected)
               + (SELECT count(DISTINCT (rule, column_name)) FROM findings WHERE table_name = tables.table_name)
               AS error_count
    FROM tables LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT coalesce(table_name, 'TOTAL') AS table_name, sum(COLUMNS(* EXCLUDE (table_name)))::BIGINT
FROM report
GROUP BY ROLLUP (table_name)

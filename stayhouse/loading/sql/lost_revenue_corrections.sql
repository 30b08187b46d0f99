-- The list of an empty parent is null, so that no value counts as absent from it.
WITH known AS (
    SELECT (SELECT list(date_key) FROM dim_date) AS days,
           list(member_id) FILTER (member_kind = 'room_type') AS room_types,
           list(member_id) FILTER (member_kind = 'channel') AS channels,
           list(member_id) FILTER (member_kind = 'segment') AS segments,
           list(member_id) FILTER (member_kind = 'promotion') AS promotions
    FROM dim_member
),
loadable AS (
    SELECT revenue.* REPLACE (
               if(gross_room_revenue < 0, 0, gross_room_revenue) AS gross_room_revenue,
               if(listed_room_revenue < 0, 0, listed_room_revenue) AS listed_room_revenue,
               if(net_room_revenue < 0, 0, net_room_revenue) AS net_room_revenue
           )
    FROM fact_room_revenue_daily AS revenue, known
    WHERE (rooms_sold = 0 AND greatest(gross_room_revenue, listed_room_revenue, net_room_revenue) > 0
           OR rooms_sold > total_rooms_available) IS NOT true
      AND list_contains(days, date_key) IS NOT false
      AND list_contains(room_types, room_type_id) IS NOT false
      AND list_contains(channels, channel_id) IS NOT false
      AND list_contains(segments, segment_id) IS NOT false
      AND list_contains(promotions, promotion_id) IS NOT false
),
contents AS (
    SELECT *, json_array(*COLUMNS(* EXCLUDE (export_date)))::VARCHAR AS content FROM loadable
),
exports AS (
    SELECT *, min(export_date) OVER (PARTITION BY room_revenue_id) AS first_export_date
    FROM contents WHERE room_revenue_id IS NOT NULL
)
SELECT * EXCLUDE (content), count(*) AS copies
FROM exports
WHERE content NOT IN (SELECT content FROM exports WHERE export_date = first_export_date)
GROUP BY ALL

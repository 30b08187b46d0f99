WITH sales AS (
    SELECT date_trunc('month', full_date)::DATE AS month, room_type_id,
           sum(rooms_sold) AS sold, sum(net_room_revenue) AS net
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key) GROUP BY 1, 2
),
capacity AS (
    SELECT date_trunc('month', full_date)::DATE AS month, room_type_id, sum(sellable_rooms) AS rooms
    FROM fact_room_inventory_daily JOIN dim_date USING (date_key) GROUP BY 1, 2
)
SELECT month, room_type_id, member_name AS room_type_name,
       coalesce(rooms, 0)::BIGINT AS rooms_available, coalesce(sold, 0)::BIGINT AS rooms_sold,
       coalesce(net, 0) AS net_revenue,
       CASE WHEN rooms > 0 THEN 100 * rooms_sold / rooms END AS occupancy_pct,
       CASE WHEN sold > 0 THEN net_revenue / sold END AS adr,
       CASE WHEN rooms > 0 THEN net_revenue / rooms END AS revpar,
       CASE WHEN rack_rate_vnd > 0 THEN 100 * adr / rack_rate_vnd END AS rack_rate_pct
FROM sales FULL JOIN capacity USING (month, room_type_id)
JOIN dim_member ON member_kind = 'room_type' AND member_id = room_type_id

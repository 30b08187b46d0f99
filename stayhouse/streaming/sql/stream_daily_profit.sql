WITH entries AS (
    SELECT DISTINCT * EXCLUDE (export_date) FROM fact_room_inventory_daily
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (export_date) FROM fact_room_cost_daily
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (export_date) FROM fact_room_revenue_daily
)
SELECT full_date AS stay_date, coalesce(sum(sellable_rooms), 0)::BIGINT AS rooms_available,
       coalesce(sum(rooms_sold), 0)::BIGINT AS rooms_sold,
       coalesce(sum(net_room_revenue) FILTER (net_room_revenue > 0), 0) AS net_revenue,
       coalesce(sum(cost_amount) FILTER (cost_amount > 0), 0) AS total_cost, net_revenue - total_cost AS net_profit,
       CASE WHEN rooms_available > 0 THEN net_profit / rooms_available END AS profitpar
FROM entries JOIN dim_date USING (date_key)
GROUP BY full_date

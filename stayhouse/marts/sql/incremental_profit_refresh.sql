-- Ratios are divided as integers to three places, so that the cast takes exact halves away from zero.
WITH entries AS (
    SELECT date_key, export_date, sellable_rooms FROM fact_room_inventory_daily
    UNION ALL BY NAME
    SELECT date_key, export_date, cost_amount FROM fact_room_cost_daily
    UNION ALL BY NAME
    SELECT date_key, export_date, rooms_sold, net_room_revenue, gross_room_revenue FROM fact_room_revenue_daily
),
versions AS (
    SELECT version, date_key,
           coalesce(sum(sellable_rooms), 0) AS rooms,
           coalesce(sum(net_room_revenue), 0) - coalesce(sum(cost_amount), 0) AS profit,
           if(rooms > 0, 0.001 * ((100000 * profit)::HUGEINT // (100 * rooms)::HUGEINT),
              0)::DECIMAL(25, 2) AS profitpar,
           [rooms, profit, coalesce(sum(rooms_sold), 0), coalesce(sum(gross_room_revenue), 0),
            coalesce(sum(cost_amount), 0)] AS figures
    FROM (SELECT 1 AS version, * FROM entries WHERE export_date < DATE '2026-07-01'
          UNION ALL SELECT 2, * FROM entries)
    GROUP BY version, date_key
    HAVING count(sellable_rooms) + count(net_room_revenue) > 0
)
SELECT full_date AS stay_date,
       CASE WHEN earlier.figures IS NULL THEN 'new'
            WHEN earlier.figures = later.figures THEN 'unchanged' ELSE 'restated' END AS change,
       earlier.profit AS previous_net_profit, later.profit AS net_profit,
       earlier.profitpar AS previous_profitpar, later.profitpar
FROM dim_date
JOIN (FROM versions WHERE version = 2) AS later USING (date_key)
LEFT JOIN (FROM versions WHERE version = 1) AS earlier USING (date_key)

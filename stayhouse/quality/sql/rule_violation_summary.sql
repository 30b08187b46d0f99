WITH money AS (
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
)
SELECT *, if(rule = 'negative', 'repair', 'reject') AS severity, count(*) AS row_count FROM findings GROUP BY ALL

-- Ratios are divided as integers to three places, so that the cast takes exact halves away from zero.
WITH days AS (
    SELECT full_date AS stay_date,
           coalesce(rooms, 0)::BIGINT AS rooms_available,
           coalesce(sold, 0)::BIGINT AS rooms_sold,
           coalesce(gross, 0) AS gross_room_revenue,
           coalesce(commission, 0) AS commission_amount,
           coalesce(promotion, 0) AS promotion_cost,
           coalesce(operating, 0) AS total_operating_labor_cost,
           coalesce(marketing, 0) AS marketing_spend,
           gross_room_revenue - commission_amount - promotion_cost - total_operating_labor_cost
               - marketing_spend AS profit
    FROM dim_date AS d
    LEFT JOIN (SELECT date_key, sum(sellable_rooms) AS rooms
               FROM fact_room_inventory_daily GROUP BY 1) AS i ON i.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(rooms_sold) AS sold, sum(gross_room_revenue) AS gross
               FROM fact_room_revenue_daily GROUP BY 1) AS r ON r.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(commission_amount) AS commission, sum(promotion_cost) AS promotion,
                      sum(marketing_spend) AS marketing
               FROM fact_distribution_cost_daily GROUP BY 1) AS s ON s.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(cost_amount) AS operating
               FROM fact_room_cost_daily JOIN dim_member ON member_id = cost_category_id
               WHERE member_kind = 'cost_category' AND member_group IN ('Labor', 'Operating')
               GROUP BY 1) AS c ON c.date_key = d.date_key
    WHERE i.date_key IS NOT NULL OR r.date_key IS NOT NULL
)
SELECT stay_date, rooms_available, rooms_sold,
       if(rooms_available > 0, 0.001 * ((100000 * 100 * rooms_sold)::HUGEINT // (100 * rooms_available)::HUGEINT),
          NULL)::DECIMAL(25, 2) AS occupancy_rate_pct,
       gross_room_revenue, commission_amount, promotion_cost,
       gross_room_revenue - commission_amount AS net_room_revenue,
       total_operating_labor_cost, marketing_spend, profit AS profit_after_distribution,
       if(rooms_sold > 0, 0.001 * ((100000 * gross_room_revenue)::HUGEINT // (100 * rooms_sold)::HUGEINT),
          NULL)::DECIMAL(25, 2) AS adr,
       if(rooms_available > 0, 0.001 * ((100000 * gross_room_revenue)::HUGEINT // (100 * rooms_available)::HUGEINT),
          NULL)::DECIMAL(25, 2) AS revpar,
       if(rooms_available > 0, 0.001 * ((100000 * profit)::HUGEINT // (100 * rooms_available)::HUGEINT),
          NULL)::DECIMAL(25, 2) AS profitpar,
       765000 - profitpar AS gap_to_target_profitpar
FROM days

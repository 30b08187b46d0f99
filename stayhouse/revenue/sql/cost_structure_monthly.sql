WITH costs AS (
    SELECT date_trunc('month', full_date)::DATE AS month, department, is_fixed_cost,
           coalesce(sum(cost_amount), 0) AS amount
    FROM fact_room_cost_daily JOIN dim_date USING (date_key)
    JOIN dim_member ON member_kind = 'cost_category' AND member_id = cost_category_id
    GROUP BY 1, 2, 3
),
sales AS (
    SELECT date_trunc('month', full_date)::DATE AS month, sum(rooms_sold) AS sold
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key) GROUP BY 1
)
SELECT costs.*,
       100 * costs.amount / nullif(greatest(sum(costs.amount) OVER (PARTITION BY costs.month), 0), 0) AS share_pct,
       CASE WHEN sold > 0 THEN costs.amount / sold END AS cost_per_room_sold,
       costs.amount - earlier.amount AS change_amount
FROM costs
LEFT JOIN sales ON sales.month = costs.month
LEFT JOIN costs AS earlier ON earlier.month = costs.month - INTERVAL 1 MONTH
    AND earlier.department IS NOT DISTINCT FROM costs.department
    AND earlier.is_fixed_cost IS NOT DISTINCT FROM costs.is_fixed_cost

WITH months AS (
    SELECT date_trunc('month', full_date)::DATE AS month, channel_id,
           coalesce(sum(rooms_sold_via_channel), 0)::BIGINT AS rooms_sold,
           coalesce(sum(gross_revenue_via_channel), 0) AS gross_revenue,
           coalesce(sum(commission_amount), 0) AS commission,
           commission + coalesce(sum(promotion_cost), 0) + coalesce(sum(marketing_spend), 0) AS distribution_cost
    FROM fact_distribution_cost_daily JOIN dim_date USING (date_key)
    GROUP BY 1, 2
)
SELECT month, channel_id, member_name AS channel_name, rate_pct AS agreed_commission_pct,
       rooms_sold, gross_revenue, distribution_cost, gross_revenue - distribution_cost AS contribution,
       CASE WHEN rooms_sold > 0 THEN contribution / rooms_sold END AS contribution_per_room,
       CASE WHEN gross_revenue > 0 THEN 100 * commission / gross_revenue END AS paid_commission_pct
FROM months LEFT JOIN dim_member ON member_kind = 'channel' AND member_id = channel_id

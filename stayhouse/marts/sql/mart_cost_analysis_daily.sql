SELECT full_date AS stay_date, member_name AS category_name, department, is_fixed_cost, cost_amount AS amount
FROM fact_room_cost_daily
JOIN dim_date USING (date_key)
JOIN dim_member ON member_kind = 'cost_category' AND member_id = cost_category_id

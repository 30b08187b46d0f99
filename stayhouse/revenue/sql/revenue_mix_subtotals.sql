WITH sales AS (
    SELECT date_trunc('month', full_date)::DATE AS month,
           CASE WHEN is_holiday THEN 'holiday' WHEN isodow(full_date) >= 6 THEN 'weekend'
                ELSE 'weekday' END AS day_type,
           coalesce(channel.member_group, 'Unknown') AS channel_category,
           coalesce(segment.member_group, 'Unknown') AS segment_group,
           coalesce(rooms_sold, 0) AS sold, coalesce(gross_room_revenue, 0) AS gross,
           coalesce(net_room_revenue, 0) AS net
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key)
    LEFT JOIN dim_member AS channel ON channel.member_kind = 'channel' AND channel.member_id = channel_id
    LEFT JOIN dim_member AS segment ON segment.member_kind = 'segment' AND segment.member_id = segment_id
)
SELECT month, day_type, channel_category, segment_group, count(*) AS revenue_rows,
       sum(sold)::BIGINT AS rooms_sold, sum(gross) AS gross_revenue, sum(net) AS net_revenue,
       CASE WHEN sum(sold) > 0 THEN sum(net) / sum(sold) END AS adr
FROM sales
GROUP BY CUBE (month, day_type, channel_category, segment_group)
HAVING count(*) > 0

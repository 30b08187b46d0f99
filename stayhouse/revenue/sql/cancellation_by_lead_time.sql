WITH bookings AS (
    SELECT * FROM fact_booking
    WHERE booking_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id
        ORDER BY export_date DESC, customer_id DESC, room_type_id DESC, channel_id DESC, segment_id DESC,
                 promotion_id DESC, booking_date DESC, check_in_date DESC, check_out_date DESC,
                 lead_time_days DESC, length_of_stay DESC, status DESC, gross_room_revenue DESC,
                 commission_amount DESC, promotion_cost DESC)
)
SELECT channel_id,
       CASE WHEN lead_time_days BETWEEN 0 AND 6 THEN '0-6' WHEN lead_time_days BETWEEN 7 AND 29 THEN '7-29'
            WHEN lead_time_days BETWEEN 30 AND 89 THEN '30-89' WHEN lead_time_days >= 90 THEN '90+'
            ELSE 'unknown' END AS lead_band,
       member_name AS channel_name, count(*) AS bookings,
       count(*) FILTER (lower(trim(status, ' ')) = 'cancelled') AS cancelled,
       count(*) FILTER (lower(trim(status, ' ')) = 'no-show') AS no_shows,
       100 * cancelled / count(*) AS cancellation_pct,
       coalesce(sum(gross_room_revenue) FILTER (lower(trim(status, ' ')) = 'cancelled'), 0) AS lost_revenue
FROM bookings LEFT JOIN dim_member ON member_kind = 'channel' AND member_id = channel_id
GROUP BY 1, 2, 3

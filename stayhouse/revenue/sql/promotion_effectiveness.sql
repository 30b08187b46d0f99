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
SELECT member_id AS promotion_id, member_name AS promotion_name, count(booking_id) AS bookings,
       count(*) FILTER (state = 'cancelled') AS cancelled,
       coalesce(sum(length_of_stay) FILTER (state = 'confirmed'), 0)::BIGINT AS nights,
       coalesce(sum(gross_room_revenue) FILTER (state = 'confirmed'), 0) AS gross_revenue,
       coalesce(sum(b.promotion_cost) FILTER (state = 'confirmed'), 0) AS promotion_cost,
       gross_revenue - coalesce(sum(commission_amount) FILTER (state = 'confirmed'), 0)
           - coalesce(sum(b.promotion_cost) FILTER (state = 'confirmed'), 0) AS contribution,
       CASE WHEN nights > 0 THEN contribution / nights END AS contribution_per_night
FROM dim_member
LEFT JOIN (SELECT *, lower(trim(status, ' ')) AS state FROM bookings) AS b ON b.promotion_id = member_id
WHERE member_kind = 'promotion'
GROUP BY member_id, member_name

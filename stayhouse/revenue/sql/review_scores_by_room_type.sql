WITH bookings AS (
    SELECT * FROM fact_booking
    WHERE booking_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id
        ORDER BY export_date DESC, customer_id DESC, room_type_id DESC, channel_id DESC, segment_id DESC,
                 promotion_id DESC, booking_date DESC, check_in_date DESC, check_out_date DESC,
                 lead_time_days DESC, length_of_stay DESC, status DESC, gross_room_revenue DESC,
                 commission_amount DESC, promotion_cost DESC)
),
kept AS (
    SELECT booking_id, score FROM fact_guest_review
    WHERE review_date IS NOT NULL AND score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY booking_id, review_date ORDER BY export_date DESC, score DESC) = 1
)
SELECT room_type_id, member_name AS room_type_name, count(DISTINCT bookings.booking_id) AS bookings,
       count(DISTINCT kept.booking_id) AS reviewed_bookings, count(score) AS reviews, avg(score) AS avg_score
FROM bookings
LEFT JOIN kept ON kept.booking_id = bookings.booking_id
LEFT JOIN dim_member ON member_kind = 'room_type' AND member_id = room_type_id
GROUP BY 1, 2

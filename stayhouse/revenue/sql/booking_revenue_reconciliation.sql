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
booked AS (
    SELECT full_date, room_type_id, count(*) AS stays
    FROM bookings JOIN dim_date ON full_date >= check_in_date AND full_date < check_out_date
    WHERE lower(trim(status, ' ')) = 'confirmed'
    GROUP BY ALL
),
recorded AS (
    SELECT full_date, room_type_id, sum(rooms_sold) AS sold
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key) GROUP BY ALL
)
SELECT full_date AS stay_date, room_type_id, coalesce(stays, 0) AS booked_rooms,
       coalesce(sold, 0)::BIGINT AS recorded_rooms, recorded_rooms - booked_rooms AS difference
FROM booked FULL JOIN recorded USING (full_date, room_type_id)
WHERE full_date <= DATE '2026-08-15' AND room_type_id IS NOT NULL AND difference <> 0

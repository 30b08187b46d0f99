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
nights AS (
    SELECT full_date AS stay_date, booking_date, unnest([0, 7, 14, 30, 60, 90]) AS days_ahead
    FROM bookings JOIN dim_date ON full_date >= check_in_date AND full_date < check_out_date
    WHERE lower(trim(status, ' ')) = 'confirmed' AND booking_date IS NOT NULL
)
SELECT stay_date, days_ahead, count(*) FILTER (stay_date - booking_date >= days_ahead) AS rooms_on_books,
       count(*) AS final_rooms, 100 * rooms_on_books / final_rooms AS on_books_pct
FROM nights
GROUP BY 1, 2

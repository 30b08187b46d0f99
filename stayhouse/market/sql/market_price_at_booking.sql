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
prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
market AS (
    SELECT checkin_date, day, median(price::DOUBLE) AS price
    FROM (SELECT checkin_date, day, hotel_id, min(price) AS price FROM prices GROUP BY ALL) GROUP BY ALL
)
SELECT booking_id, day AS market_date, price AS market_price_vnd,
       CASE WHEN gross_room_revenue > 0 AND length_of_stay > 0
            THEN gross_room_revenue / length_of_stay END AS nightly_rate_vnd,
       100 * nightly_rate_vnd / price AS price_index
FROM bookings LEFT JOIN market ON checkin_date = check_in_date AND day <= booking_date
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY day DESC) = 1

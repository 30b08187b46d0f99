WITH prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
hotel_prices AS (
    SELECT checkin_date, hotel_id, price FROM prices
    QUALIFY row_number() OVER (PARTITION BY checkin_date, hotel_id ORDER BY day DESC, price) = 1
),
own AS (
    SELECT full_date AS checkin_date, sum(gross_room_revenue) / nullif(greatest(sum(rooms_sold), 0), 0) AS own_adr
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key) GROUP BY 1
)
SELECT checkin_date, coalesce(star_rating, 0) AS star_rating, count(*) AS hotels,
       median(price::DOUBLE) AS median_price_vnd, own_adr, 100 * own_adr / median_price_vnd AS price_index
FROM hotel_prices JOIN dim_hotel USING (hotel_id) LEFT JOIN own USING (checkin_date)
WHERE hotel_type = 'Competitor'
GROUP BY 1, 2, own_adr

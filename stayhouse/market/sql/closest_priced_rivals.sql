WITH prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
hotel_prices AS (
    SELECT checkin_date, hotel_id, price FROM prices
    QUALIFY row_number() OVER (PARTITION BY checkin_date, hotel_id ORDER BY day DESC, price) = 1
),
sided AS (
    SELECT hotel_prices.*, hotel_type IS NOT DISTINCT FROM 'Internal' AS is_own,
           min(price) FILTER (hotel_type = 'Internal') OVER (PARTITION BY checkin_date) AS own
    FROM hotel_prices LEFT JOIN dim_hotel USING (hotel_id)
)
SELECT checkin_date,
       row_number() OVER (PARTITION BY checkin_date ORDER BY abs(price - own), hotel_id)::INT AS position,
       hotel_id, price AS price_vnd, own AS own_price_vnd,
       1 + count(*) FILTER (price < own) OVER (PARTITION BY checkin_date) AS own_rank
FROM sided
WHERE NOT is_own AND own IS NOT NULL
QUALIFY position <= 5

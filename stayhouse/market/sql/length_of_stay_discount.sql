WITH lowest AS (
    SELECT hotel_id, lower(source_platform) AS platform, checkin_date, snapshot_datetime::DATE AS day, search_los,
           min(discounted_price_vnd) AS price
    FROM fact_price_snapshot WHERE discounted_price_vnd > 0 AND hotel_id <> -1 GROUP BY ALL
)
SELECT hotel_id, count(*) AS comparisons, count(*) FILTER (two.price < 2 * one.price) AS cheaper_per_night,
       median(100 - 50 * two.price / one.price) AS median_discount_pct
FROM lowest AS one JOIN lowest AS two USING (hotel_id, platform, checkin_date, day)
WHERE one.search_los = 1 AND two.search_los = 2
  AND hotel_id NOT IN (SELECT hotel_id FROM dim_hotel WHERE hotel_type = 'Internal')
GROUP BY hotel_id

WITH RECURSIVE prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
cells AS (
    SELECT hotel_id, checkin_date, ln(min(price)) AS y FROM prices GROUP BY ALL
),
effects AS (
    SELECT 1 AS iteration, checkin_date, avg(y) AS effect FROM cells GROUP BY checkin_date
    UNION ALL
    SELECT iteration + 1, checkin_date, avg(y - hotel_effect)
    FROM (SELECT iteration, checkin_date, y, avg(y - effect) OVER (PARTITION BY hotel_id) AS hotel_effect
          FROM cells JOIN effects USING (checkin_date) WHERE iteration < 20)
    GROUP BY iteration, checkin_date
)
SELECT checkin_date, count(*) AS hotels, exp(avg(y)) AS raw_price_vnd, exp(effect) AS adjusted_price_vnd
FROM cells JOIN effects USING (checkin_date)
WHERE iteration = 20
GROUP BY checkin_date, effect

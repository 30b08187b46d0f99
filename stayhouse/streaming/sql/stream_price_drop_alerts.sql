WITH prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
points AS (
    SELECT hotel_id, platform, checkin_date, room_type_raw, snapshot_datetime AS observed_at, min(price) AS price_vnd
    FROM prices GROUP BY ALL
)
SELECT *, lag(observed_at) OVER series AS previous_at, lag(price_vnd) OVER series AS previous_price_vnd
FROM points
WINDOW series AS (PARTITION BY hotel_id, platform, checkin_date, room_type_raw ORDER BY observed_at)
QUALIFY price_vnd <= 0.9 * previous_price_vnd

WITH points AS (
    SELECT hotel_id, lower(source_platform) AS platform, checkin_date, search_los, room_type_raw,
           snapshot_datetime, min(discounted_price_vnd) AS price_vnd
    FROM fact_price_snapshot WHERE scrape_status = 'success' AND hotel_id <> -1 GROUP BY ALL
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY hotel_id, platform, checkin_date, search_los, room_type_raw
                              ORDER BY snapshot_datetime)
         - row_number() OVER (PARTITION BY hotel_id, platform, checkin_date, search_los, room_type_raw, price_vnd
                              ORDER BY snapshot_datetime) AS island
    FROM points
)
SELECT hotel_id, platform, checkin_date, search_los, room_type_raw,
       min(snapshot_datetime) AS valid_from, lead(min(snapshot_datetime)) OVER series AS valid_to,
       price_vnd, count(*) AS observations, price_vnd - lag(price_vnd) OVER series AS change_vnd
FROM islands
GROUP BY hotel_id, platform, checkin_date, search_los, room_type_raw, price_vnd, island
WINDOW series AS (PARTITION BY hotel_id, platform, checkin_date, search_los, room_type_raw
                  ORDER BY min(snapshot_datetime))

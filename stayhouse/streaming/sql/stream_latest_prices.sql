SELECT hotel_id, lower(source_platform) AS platform, checkin_date, search_los, room_type_raw,
       snapshot_id, snapshot_datetime, discounted_price_vnd AS price_vnd,
       min(discounted_price_vnd) FILTER (discounted_price_vnd > 0) OVER listing AS lowest_price_vnd,
       max(discounted_price_vnd) FILTER (discounted_price_vnd > 0) OVER listing AS highest_price_vnd
FROM fact_price_snapshot
WHERE scrape_status = 'success' AND hotel_id <> -1
WINDOW listing AS (PARTITION BY hotel_id, lower(source_platform), checkin_date, search_los, room_type_raw)
QUALIFY row_number() OVER (listing ORDER BY snapshot_datetime DESC, snapshot_id DESC) = 1

WITH prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
daily AS (
    SELECT platform, hotel_id, checkin_date, day, min(price) AS price FROM prices WHERE day <= checkin_date GROUP BY ALL
),
ratios AS (
    SELECT platform, (checkin_date - day)::INT AS days_ahead, price / arg_max(price, day) OVER stay AS ratio
    FROM daily
    WINDOW stay AS (PARTITION BY platform, hotel_id, checkin_date)
    QUALIFY day < max(day) OVER stay
)
SELECT platform, days_ahead, count(*) AS prices, median(ratio) AS median_ratio,
       count(*) FILTER (ratio < 1) AS cheaper_than_last
FROM ratios
GROUP BY ALL

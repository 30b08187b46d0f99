WITH covered AS (
    SELECT DISTINCT lower(source_platform) AS platform, checkin_date, snapshot_datetime::DATE AS day
    FROM fact_price_snapshot WHERE scrape_status = 'success'
)
SELECT platform, checkin_date, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS missed_days
FROM (SELECT *, lead(day) OVER (PARTITION BY platform, checkin_date ORDER BY day) AS next_day FROM covered)
WHERE next_day > day + 1

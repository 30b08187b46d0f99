WITH days AS (
    SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS checkin_date
),
searches AS (
    SELECT 'staylo' AS source_platform, checkin_date, 1 AS search_los, unnest(range(0, 250, 25))::INT AS page_offset
    FROM days
    UNION ALL
    SELECT 'Roamvi.example', checkin_date, unnest([1, 2]), 0 FROM days
)
SELECT *, checkin_date + search_los AS checkout_date,
       CASE source_platform
           WHEN 'staylo' THEN concat('https://www.staylo.example/search?checkin=', checkin_date,
                                     '&checkout=', checkout_date, '&offset=', page_offset)
           ELSE concat('https://www.roamvi.example/hotels?d=', strftime(checkin_date, '%d%m%Y'),
                       '_', strftime(checkout_date, '%d%m%Y'))
       END AS url
FROM searches
WHERE NOT EXISTS (
    SELECT 1 FROM fact_price_snapshot AS done
    WHERE snapshot_datetime::DATE = DATE '2026-06-25' AND scrape_status = 'success'
      AND done.checkin_date = searches.checkin_date AND lower(done.source_platform) = lower(searches.source_platform)
)

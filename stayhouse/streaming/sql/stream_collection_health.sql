SELECT time_bucket(INTERVAL 10 MINUTE, snapshot_datetime) AS period_start, lower(source_platform) AS platform,
       count(*) AS records, count(*) FILTER (scrape_status <> 'success') AS failures,
       count(*) FILTER (scrape_status = 'success' AND discounted_price_vnd IS NULL) AS unpriced,
       10 * failures > records AS alert
FROM (SELECT DISTINCT * FROM fact_price_snapshot)
GROUP BY 1, 2

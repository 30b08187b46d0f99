WITH statuses AS (
    SELECT snapshot_datetime::DATE AS collection_date, lower(source_platform) AS platform, scrape_status,
           count(DISTINCT snapshot_id) AS records
    FROM fact_price_snapshot GROUP BY ALL
)
SELECT collection_date, platform, sum(records)::BIGINT AS record_count,
       sum(if(scrape_status = 'success', records, 0))::BIGINT AS success_count,
       record_count - success_count AS warning_count, if(warning_count = 0, 'ok', 'warning') AS status,
       string_agg(scrape_status || '=' || records, ',' ORDER BY scrape_status) AS status_counts
FROM statuses
GROUP BY 1, 2

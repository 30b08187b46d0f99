WITH priced AS (
    SELECT DISTINCT snapshot_id, hotel_id, search_los, discounted_price_vnd AS price_vnd
    FROM fact_price_snapshot WHERE discounted_price_vnd IS NOT NULL AND search_los >= 1
),
medians AS (
    SELECT hotel_id, search_los, median(price_vnd::DECIMAL(18, 3)) AS middle
    FROM priced WHERE price_vnd > 0 AND hotel_id <> -1 GROUP BY ALL
)
SELECT priced.*, middle::DOUBLE AS median_price_vnd,
       CASE WHEN price_vnd <= 0 THEN 'not_positive' WHEN price_vnd > 5 * middle THEN 'too_high'
            WHEN 5 * price_vnd < middle THEN 'too_low' END AS reason
FROM priced LEFT JOIN medians USING (hotel_id, search_los)
WHERE reason IS NOT NULL

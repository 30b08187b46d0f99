WITH prices AS (
    SELECT *, snapshot_datetime::DATE AS day, lower(source_platform) AS platform, discounted_price_vnd AS price
    FROM fact_price_snapshot
    WHERE search_los = 1 AND discounted_price_vnd > 0 AND hotel_id <> -1
),
sides AS (
    SELECT hotel_id, min(price) FILTER (platform = 'staylo') AS staylo,
           min(price) FILTER (platform = 'roamvi.example') AS roamvi
    FROM prices GROUP BY hotel_id, checkin_date, day
)
SELECT hotel_id, hotel_name, count(*) AS comparisons, count(*) FILTER (staylo < roamvi) AS staylo_cheaper,
       count(*) FILTER (roamvi < staylo) AS roamvi_cheaper, count(*) FILTER (staylo = roamvi) AS equal_price,
       max(abs(staylo - roamvi)) AS max_gap_vnd,
       avg(100 * abs(staylo - roamvi) / greatest(staylo, roamvi)) AS mean_gap_pct
FROM sides LEFT JOIN dim_hotel USING (hotel_id)
WHERE staylo IS NOT NULL AND roamvi IS NOT NULL
GROUP BY ALL

WITH named AS (
    SELECT *, regexp_replace(competitor_hotel_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS spelling,
           lower(spelling) AS name
    FROM fact_price_snapshot WHERE competitor_hotel_name IS NOT NULL
),
register AS (
    SELECT lower(regexp_replace(hotel_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name,
           max(hotel_id) AS by_name
    FROM dim_hotel GROUP BY 1
),
resolved AS (
    SELECT *,
           CASE WHEN contains(name, 'song lua') OR contains(name, 'sóng lụa') THEN 2
                WHEN contains(name, 'mela') THEN 3 WHEN contains(name, 'astra velis') THEN 4
                WHEN contains(name, 'korvatel') THEN 5
                WHEN contains(name, 'gionga') OR contains(name, 'gió ngà') THEN 1 END AS by_keyword,
           coalesce(by_keyword, by_name) AS resolved_id
    FROM named LEFT JOIN register USING (name)
),
first_sights AS (
    SELECT * FROM resolved WHERE resolved_id IS NULL AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY snapshot_datetime, snapshot_id) = 1
)
SELECT (SELECT greatest(max(hotel_id), 0) FROM dim_hotel)
           + row_number() OVER (ORDER BY snapshot_datetime, snapshot_id) AS hotel_id,
       'AUTO_GEN' AS hotel_code, spelling AS hotel_name, 'Competitor' AS hotel_type, 0 AS star_rating,
       'Unknown' AS location_area, 'Scraper Auto-Discovery' AS data_source, snapshot_datetime AS first_seen
FROM first_sights

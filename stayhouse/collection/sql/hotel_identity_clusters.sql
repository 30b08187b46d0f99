WITH RECURSIVE mentions AS (
    SELECT DISTINCT hotel_id, hotel_link,
           lower(regexp_replace(hotel_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name
    FROM (SELECT hotel_id, competitor_hotel_name AS hotel_name, hotel_link FROM fact_price_snapshot
          UNION SELECT hotel_id, hotel_name, NULL FROM dim_hotel)
    WHERE hotel_id <> -1
),
links (one, other) AS (
    SELECT a.hotel_id, b.hotel_id FROM mentions AS a JOIN mentions AS b USING (name) WHERE name NOT IN ('', 'unknown')
    UNION
    SELECT a.hotel_id, b.hotel_id FROM mentions AS a JOIN mentions AS b USING (hotel_link) WHERE hotel_link <> ''
),
reach (hotel_id, reached) AS (
    SELECT hotel_id, hotel_id FROM mentions
    UNION
    SELECT hotel_id, other FROM reach JOIN links ON one = reached
)
SELECT hotel_id, min(reached) AS master_hotel_id, count(*) AS cluster_size FROM reach GROUP BY hotel_id

WITH mapped AS (
    SELECT room_type_raw, mapped_room_type_id AS stored, lower(room_type_raw) AS name,
           CASE WHEN name LIKE '%penthouse%' THEN 'RT09' WHEN name LIKE '%suite%' THEN 'RT08'
                WHEN name LIKE '%villa%' THEN 'RT07' WHEN name LIKE '%family%' THEN 'RT06'
                WHEN name LIKE '%connecting%' THEN 'RT05' WHEN name LIKE '%deluxe%' THEN 'RT04'
                WHEN name LIKE '%superior%' THEN 'RT03' WHEN name LIKE '%oasis%' THEN 'RT02'
                WHEN name <> '' THEN 'RT01' END AS code
    FROM fact_price_snapshot
)
SELECT room_type_raw, code AS mapped_room_type_id, count(*) AS snapshot_rows,
       count(*) FILTER (stored IS DISTINCT FROM code) AS stale_rows
FROM mapped
GROUP BY 1, 2

WITH folded AS (
    SELECT hotel_id, regexp_replace(replace(strip_accents(lower(hotel_name)), 'đ', 'd'), '[^a-z0-9]', '', 'g') AS name
    FROM dim_hotel WHERE hotel_id <> -1 AND length(name) >= 8
)
SELECT a.hotel_id AS hotel_id_a, b.hotel_id AS hotel_id_b, levenshtein(a.name, b.name)::INT AS distance
FROM folded AS a JOIN folded AS b ON a.hotel_id < b.hotel_id AND abs(length(a.name) - length(b.name)) <= 2
WHERE distance <= 2

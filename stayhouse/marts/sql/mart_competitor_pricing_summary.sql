WITH newest AS (
    SELECT * FROM fact_price_snapshot
    QUALIFY 1 = row_number() OVER (
        PARTITION BY checkin_date_key, competitor_hotel_name, source_platform, room_type_raw
        ORDER BY snapshot_datetime DESC, snapshot_id DESC)
)
SELECT checkin_date, source_platform, hotel_id, competitor_hotel_name, star_rating, mapped_room_type_id,
       (avg(discounted_price_vnd))::DECIMAL(30, 8)::DECIMAL(25, 0) AS avg_discounted_price_vnd,
       min(discounted_price_vnd) AS min_price_vnd,
       max(discounted_price_vnd) AS max_price_vnd,
       count(*) FILTER (lower(trim(is_sold_out, ' ')) IN ('true', '1')) AS sold_out_count,
       avg(CASE WHEN regexp_full_match(rating_score, '[0-9]{1,2}(\.[0-9])?')
                THEN rating_score::DECIMAL(3, 1) END)::DECIMAL(30, 8)::DECIMAL(3, 1) AS avg_rating
FROM newest LEFT JOIN dim_hotel USING (hotel_id)
GROUP BY ALL

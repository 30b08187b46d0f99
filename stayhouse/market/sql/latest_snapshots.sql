SELECT * FROM fact_price_snapshot
QUALIFY 1 = row_number() OVER (
    PARTITION BY checkin_date_key, competitor_hotel_name, source_platform, room_type_raw
    ORDER BY snapshot_datetime DESC, snapshot_id DESC)

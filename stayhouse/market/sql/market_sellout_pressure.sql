WITH last_day AS (
    SELECT * FROM fact_price_snapshot
    WHERE scrape_status = 'success' AND search_los = 1 AND hotel_id <> -1
    QUALIFY rank() OVER (PARTITION BY checkin_date, location_area, hotel_id ORDER BY snapshot_datetime::DATE DESC) = 1
),
states AS (
    SELECT checkin_date, location_area,
           bool_and(coalesce(lower(trim(is_sold_out, ' ')), '') IN ('true', '1')) AS sold_out
    FROM last_day GROUP BY checkin_date, location_area, hotel_id
)
SELECT checkin_date, location_area, count(*) AS hotels, count(*) FILTER (sold_out) AS sold_out_hotels,
       100 * sold_out_hotels / hotels AS sold_out_pct,
       100 * (SELECT sum(rooms_sold) FROM fact_room_revenue_daily JOIN dim_date USING (date_key)
              WHERE full_date = checkin_date)
           / (SELECT sum(sellable_rooms) FROM fact_room_inventory_daily JOIN dim_date USING (date_key)
              WHERE full_date = checkin_date HAVING sum(sellable_rooms) > 0) AS own_occupancy_pct
FROM states
GROUP BY 1, 2

-- Ratios are divided as integers to three places, so that the cast takes exact halves away from zero.
WITH profit AS (
    SELECT full_date AS stay_date,
           coalesce(rooms, 0)::BIGINT AS total_available_rooms,
           coalesce(sold, 0)::BIGINT AS total_rooms_sold,
           coalesce(net, 0) AS total_net_revenue,
           coalesce(gross, 0) AS total_gross_revenue,
           coalesce(cost, 0) AS total_cost,
           total_net_revenue - total_cost AS net_profit,
           if(net > 0, 0.001 * ((100000 * 100 * net_profit)::HUGEINT // (100 * net)::HUGEINT),
              0)::DECIMAL(25, 2) AS profit_margin_pct,
           if(rooms > 0, 0.001 * ((100000 * net_profit)::HUGEINT // (100 * rooms)::HUGEINT),
              0)::DECIMAL(25, 2) AS profitpar,
           if(rooms > 0, 0.001 * ((100000 * total_net_revenue)::HUGEINT // (100 * rooms)::HUGEINT),
              0)::DECIMAL(25, 2) AS revpar,
           if(sold > 0, 0.001 * ((100000 * total_net_revenue)::HUGEINT // (100 * sold)::HUGEINT),
              0)::DECIMAL(25, 2) AS adr
    FROM dim_date
    LEFT JOIN (SELECT date_key, sum(sellable_rooms) AS rooms FROM fact_room_inventory_daily GROUP BY 1) USING (date_key)
    LEFT JOIN (SELECT date_key, sum(cost_amount) AS cost FROM fact_room_cost_daily GROUP BY 1) USING (date_key)
    LEFT JOIN (SELECT date_key, sum(rooms_sold) AS sold, sum(net_room_revenue) AS net, sum(gross_room_revenue) AS gross
               FROM fact_room_revenue_daily GROUP BY 1) USING (date_key)
    WHERE rooms IS NOT NULL OR net IS NOT NULL
),
summary AS (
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
)
SELECT checkin_date, adr AS own_adr, price AS market_avg_price_vnd,
       if(price > 0, 0.001 * ((100000 * 100 * adr)::HUGEINT // (100 * price)::HUGEINT),
          NULL)::DECIMAL(25, 2) AS price_index
FROM (SELECT checkin_date, (avg(avg_discounted_price_vnd))::DECIMAL(30, 8)::DECIMAL(25, 0) AS price
      FROM summary GROUP BY 1)
LEFT JOIN profit ON stay_date = checkin_date

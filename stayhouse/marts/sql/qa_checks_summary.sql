WITH days AS (
    SELECT full_date AS stay_date,
           coalesce(rooms, 0)::BIGINT AS rooms_available,
           coalesce(sold, 0)::BIGINT AS rooms_sold,
           coalesce(gross, 0) AS gross_room_revenue,
           coalesce(commission, 0) AS commission_amount,
           coalesce(promotion, 0) AS promotion_cost,
           coalesce(operating, 0) AS total_operating_labor_cost,
           coalesce(marketing, 0) AS marketing_spend,
           gross_room_revenue - commission_amount - promotion_cost - total_operating_labor_cost
               - marketing_spend AS profit
    FROM dim_date AS d
    LEFT JOIN (SELECT date_key, sum(sellable_rooms) AS rooms
               FROM fact_room_inventory_daily GROUP BY 1) AS i ON i.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(rooms_sold) AS sold, sum(gross_room_revenue) AS gross
               FROM fact_room_revenue_daily GROUP BY 1) AS r ON r.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(commission_amount) AS commission, sum(promotion_cost) AS promotion,
                      sum(marketing_spend) AS marketing
               FROM fact_distribution_cost_daily GROUP BY 1) AS s ON s.date_key = d.date_key
    LEFT JOIN (SELECT date_key, sum(cost_amount) AS operating
               FROM fact_room_cost_daily JOIN dim_member ON member_id = cost_category_id
               WHERE member_kind = 'cost_category' AND member_group IN ('Labor', 'Operating')
               GROUP BY 1) AS c ON c.date_key = d.date_key
    WHERE i.date_key IS NOT NULL OR r.date_key IS NOT NULL
),
overbooked AS (
    SELECT date_key, room_type_id, rooms_sold, sellable_rooms, rooms_sold - sellable_rooms AS excess_rooms
    FROM (SELECT date_key, room_type_id, sum(rooms_sold)::BIGINT AS rooms_sold
          FROM fact_room_revenue_daily GROUP BY ALL)
    JOIN (SELECT date_key, room_type_id, max(sellable_rooms) AS sellable_rooms
          FROM fact_room_inventory_daily GROUP BY ALL) USING (date_key, room_type_id)
    WHERE rooms_sold > sellable_rooms
),
checks (check_name, measure, details) AS (
    SELECT 'overbooking', count(*), 'days on which a room type was oversold' FROM overbooked
    UNION ALL
    SELECT 'booking_id_unique', count(booking_id) - count(DISTINCT booking_id), 'booking rows that repeat an id'
    FROM fact_booking
    UNION ALL
    SELECT 'checkout_after_checkin', count(*), 'confirmed stays without a night'
    FROM fact_booking WHERE lower(trim(status, ' ')) = 'confirmed' AND check_out_date <= check_in_date
    UNION ALL
    SELECT 'gross_non_negative', count(*), 'bookings with negative gross revenue'
    FROM fact_booking WHERE gross_room_revenue < 0
    UNION ALL
    SELECT 'stay_dates_in_season', count(*), 'sales outside 2026-06-01 to 2026-08-31'
    FROM fact_room_revenue_daily JOIN dim_date USING (date_key)
    WHERE full_date NOT BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
),
figures (check_name, measure, details) AS (
    SELECT 'cancellation_rate', 100 * count(*) FILTER (lower(trim(status, ' ')) = 'cancelled') / nullif(count(*), 0),
           'percentage of booking rows that are cancelled'
    FROM fact_booking
    UNION ALL
    SELECT 'average_review_score', avg(score), 'mean score' FROM fact_guest_review
    UNION ALL
    SELECT 'profitpar_vs_target', 765000 - round(sum(profit) / nullif(greatest(sum(rooms_available), 0), 0)),
           'shortfall against 765,000 VND'
    FROM days
)
SELECT check_name, if(measure = 0, 'PASS', 'FAIL') AS status, measure::DECIMAL(25, 2) AS measure, details FROM checks
UNION ALL
SELECT check_name, 'INFO', measure::DECIMAL(30, 8)::DECIMAL(25, 2), details FROM figures

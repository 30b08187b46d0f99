SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date,
       isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name, day(full_date)::INT AS day_of_month,
       weekofyear(full_date)::INT AS week_number, month(full_date)::INT AS month_number,
       monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       if(month_number IN (6, 7, 8), 'Peak Summer', 'Non-peak') AS season_name,
       month_number IN (6, 7, 8) AS is_peak_month, day_of_week >= 6 AS is_weekend,
       coalesce(is_holiday, false) AS is_holiday, holiday_name
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS full_date)
LEFT JOIN dim_date USING (full_date)

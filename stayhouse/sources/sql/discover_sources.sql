WITH registered (table_name, load_order) AS (
    VALUES ('dim_date', 1), ('dim_hotel', 2), ('dim_member', 3), ('fact_booking', 4),
           ('fact_room_inventory_daily', 5), ('fact_room_cost_daily', 6), ('fact_room_revenue_daily', 7),
           ('fact_distribution_cost_daily', 8), ('fact_guest_review', 9), ('fact_price_snapshot', 10)
)
SELECT file_path, table_name, load_order,
       CASE WHEN table_name IS NOT NULL
            THEN row_number() OVER (PARTITION BY table_name ORDER BY modified_at, file_path) END AS file_order
FROM export_files LEFT JOIN registered ON string_split(file_path, '/')[-1] = table_name || '.csv'

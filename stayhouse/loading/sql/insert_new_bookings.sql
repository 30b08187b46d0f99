WITH filled AS (
    SELECT * FROM fact_booking WHERE concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) <> 'x'
)
SELECT * FROM filled AS batch
WHERE export_date >= DATE '2026-07-01' AND NOT EXISTS (
    SELECT 1 FROM filled WHERE export_date < DATE '2026-07-01' AND booking_id IS NOT DISTINCT FROM batch.booking_id
)

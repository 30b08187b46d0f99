-- The list of an empty parent is null, so that no value counts as absent from it.
WITH known AS (
    SELECT (SELECT list(date_key) FROM dim_date) AS days,
           list(member_id) FILTER (member_kind = 'room_type') AS room_types,
           list(member_id) FILTER (member_kind = 'channel') AS channels,
           list(member_id) FILTER (member_kind = 'segment') AS segments,
           list(member_id) FILTER (member_kind = 'promotion') AS promotions,
           list(member_id) FILTER (member_kind = 'cost_category') AS cost_categories
    FROM dim_member
),
loaded AS (
    SELECT booking_id FROM fact_booking, known
    WHERE booking_id IS NOT NULL
      AND list_contains(room_types, room_type_id) IS NOT false
      AND list_contains(channels, channel_id) IS NOT false
      AND list_contains(segments, segment_id) IS NOT false
      AND list_contains(promotions, promotion_id) IS NOT false
),
checked AS (
    SELECT *, CASE WHEN blank THEN 'blank'
                   WHEN booking_id NOT IN (FROM loaded) AND EXISTS (FROM loaded) THEN 'orphan' END AS fault
    FROM (SELECT *, concat_ws('|', 'x', *COLUMNS(* EXCLUDE (export_date))) = 'x' AS blank FROM fact_guest_review)
)
SELECT booking_id, review_date, score, export_date,
       coalesce(fault, if(export_date > min(export_date) OVER (PARTITION BY booking_id, review_date, fault),
                          'skipped', 'inserted')) AS outcome
FROM checked

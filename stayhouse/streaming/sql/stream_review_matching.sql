SELECT review.booking_id, review_date, review.export_date, min(booking.export_date) AS booking_export_date,
       CASE WHEN booking_export_date IS NULL THEN 'orphan'
            WHEN booking_export_date > review.export_date THEN 'waited' ELSE 'matched' END AS outcome
FROM fact_guest_review AS review
LEFT JOIN fact_booking AS booking ON booking.booking_id = review.booking_id
    AND booking.export_date BETWEEN review.export_date - 365 AND review.export_date + 30
WHERE review.booking_id IS NOT NULL
GROUP BY 1, 2, 3

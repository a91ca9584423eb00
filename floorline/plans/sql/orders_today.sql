-- Closed intervals started today with actual and expected minutes, 2 decimals.
SELECT k.order_id, o.product_code, o.product_ref, k.quantity, k.started_at, k.ended_at,
       round(k.duration_seconds / 60.0, 2) AS duration_minutes,
       round(k.quantity * c.minutes_per_unit, 2) AS expected_minutes
FROM known_order_intervals k
JOIN order_dimension o ON k.order_id = o.order_id
JOIN product_cycle_time c ON o.product_code = c.product_code
WHERE k.ended_at IS NOT NULL AND CAST(k.started_at AS DATE) = (SELECT d FROM as_of)

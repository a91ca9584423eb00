-- Closed known intervals with their product; duration in hours.
SELECT k.order_id, o.product_code, o.product_ref, k.quantity, k.started_at, k.ended_at,
       k.duration_seconds / 3600.0 AS duration_hours
FROM known_order_intervals k JOIN order_dimension o ON k.order_id = o.order_id
WHERE k.ended_at IS NOT NULL

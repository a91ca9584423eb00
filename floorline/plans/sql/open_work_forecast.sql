-- Expected minutes and finish time of every open interval.
SELECT k.order_id, o.product_code, k.started_at, o.planned_quantity,
       o.planned_quantity * c.minutes_per_unit AS expected_minutes,
       k.started_at + to_seconds(CAST(floor(o.planned_quantity * c.minutes_per_unit * 60) AS BIGINT)) AS expected_end
FROM known_order_intervals k
JOIN order_dimension o ON k.order_id = o.order_id
JOIN product_cycle_time c ON o.product_code = c.product_code
WHERE k.ended_at IS NULL AND k.started_at IS NOT NULL

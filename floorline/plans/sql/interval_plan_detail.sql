-- Every known interval with product attributes, actual and expected minutes.
SELECT k.order_id, o.product_code, o.product_ref, o.product_line, o.product_group, k.started_at,
       k.quantity, k.duration_seconds / 60.0 AS actual_minutes, c.minutes_per_unit,
       c.minutes_per_unit * k.quantity AS expected_minutes
FROM known_order_intervals k
JOIN order_dimension o ON k.order_id = o.order_id
JOIN product_cycle_time c ON o.product_code = c.product_code

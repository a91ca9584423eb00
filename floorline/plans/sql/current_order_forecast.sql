-- Open intervals started today: planned quantity x the reference's minutes per unit.
SELECT k.order_id, o.product_ref, o.planned_quantity, k.started_at,
       c.minutes_per_unit * o.planned_quantity AS expected_minutes
FROM known_order_intervals k
JOIN order_dimension o ON k.order_id = o.order_id
JOIN product_cycle_time c ON o.product_ref = c.product_ref
WHERE k.ended_at IS NULL AND CAST(k.started_at AS DATE) = (SELECT d FROM as_of)

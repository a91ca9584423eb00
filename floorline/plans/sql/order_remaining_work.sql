-- Hours of work left per unfinished order: remaining units x minutes per unit of its product.
SELECT p.order_id, p.product_code, p.planned_quantity, p.produced, p.remaining, c.minutes_per_unit,
       p.remaining * c.minutes_per_unit / 60.0 AS expected_hours
FROM order_progress p
JOIN order_dimension o ON p.order_id = o.order_id
LEFT JOIN product_cycle_time c ON c.product_code = p.product_code
                               AND c.product_ref IS NOT DISTINCT FROM o.product_ref
WHERE p.remaining > 0

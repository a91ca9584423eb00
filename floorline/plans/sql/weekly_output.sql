-- Units per calendar year and ISO week of the start time.
SELECT CAST(year(k.started_at) AS INTEGER) AS year, CAST(weekofyear(k.started_at) AS INTEGER) AS week,
       CAST(sum(k.quantity) AS BIGINT) AS quantity
FROM known_order_intervals k JOIN order_dimension o ON k.order_id = o.order_id
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST

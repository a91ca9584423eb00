-- Orders whose latest start today equals the latest start of all time.
SELECT t.order_id, o.product_ref, o.planned_quantity, t.latest AS started_at
FROM (SELECT order_id, max(started_at) AS latest
      FROM known_order_intervals
      WHERE CAST(started_at AS DATE) = (SELECT d FROM as_of)
      GROUP BY order_id) t
JOIN order_dimension o ON t.order_id = o.order_id
WHERE t.latest = (SELECT max(started_at) FROM known_order_intervals)

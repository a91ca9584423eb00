-- Per order of the dimension: planned vs produced units, hours, open intervals, activity.
SELECT o.order_id, o.product_code, o.planned_quantity,
       CAST(coalesce(sum(k.quantity) FILTER (WHERE k.ended_at IS NOT NULL), 0) AS BIGINT) AS produced,
       o.planned_quantity - coalesce(sum(k.quantity) FILTER (WHERE k.ended_at IS NOT NULL), 0) AS remaining,
       coalesce(sum(k.duration_seconds / 3600.0) FILTER (WHERE k.ended_at IS NOT NULL), 0) AS hours,
       CAST(count(*) FILTER (WHERE k.order_id IS NOT NULL AND k.ended_at IS NULL) AS BIGINT) AS open_intervals,
       min(k.started_at) AS first_start, max(k.ended_at) AS last_end
FROM order_dimension o LEFT JOIN known_order_intervals k ON o.order_id = k.order_id
GROUP BY o.order_id, o.product_code, o.planned_quantity

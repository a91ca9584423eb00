-- Units, hours and intervals per product line and month of closed known intervals.
SELECT o.product_line, CAST(date_trunc('month', p.started_at) AS DATE) AS month,
       CAST(sum(p.quantity) AS BIGINT) AS quantity, sum(p.duration_hours) AS hours, count(*) AS intervals
FROM orders_produced p JOIN order_dimension o ON p.order_id = o.order_id
GROUP BY 1, 2

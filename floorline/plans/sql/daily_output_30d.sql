-- Units per start date since midnight 30 days before today.
SELECT CAST(started_at AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS quantity
FROM known_order_intervals
WHERE started_at >= CAST((SELECT d FROM as_of) - INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY 1
ORDER BY 1

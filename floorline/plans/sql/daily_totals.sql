-- Units per start date up to today; NULL quantities count as 0.
SELECT CAST(started_at AS DATE) AS day, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS quantity
FROM known_order_intervals
WHERE started_at IS NOT NULL AND CAST(started_at AS DATE) <= (SELECT d FROM as_of)
GROUP BY 1

-- Minutes per unit per product code and month.
SELECT product_code, CAST(date_trunc('month', started_at) AS DATE) AS month,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(duration_hours) AS total_hours,
       sum(duration_hours) / nullif(sum(quantity), 0) * 60 AS minutes_per_unit
FROM orders_produced GROUP BY 1, 2

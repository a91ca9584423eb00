-- Units, hours and minutes per unit per product code and reference.
SELECT product_code, product_ref, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(duration_hours) AS total_hours,
       sum(duration_hours) / nullif(sum(quantity), 0) * 60 AS minutes_per_unit
FROM orders_produced
GROUP BY product_code, product_ref

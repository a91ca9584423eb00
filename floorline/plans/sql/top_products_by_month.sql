-- The ten product codes with the most units per month.
SELECT month, CAST(rank AS INTEGER) AS rank, product_code, quantity FROM (
    SELECT month, product_code, quantity,
           row_number() OVER (PARTITION BY month ORDER BY quantity DESC, product_code ASC) AS rank
    FROM (SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, product_code,
                 CAST(sum(quantity) AS BIGINT) AS quantity
          FROM orders_produced WHERE product_code IS NOT NULL GROUP BY 1, 2) t
    WHERE quantity IS NOT NULL
) ranked WHERE rank <= 10

-- Order numbers held by more than one stored work-log row.
SELECT order_id, count(*) AS n_rows FROM snapshot_log
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1

-- Order numbers on the work log that the order dimension does not know.
SELECT order_id, count(*) AS entries, sum(quantity) AS quantity, sum(hours) AS hours,
       max(started_at) AS last_start
FROM work_log
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_dimension)
GROUP BY order_id

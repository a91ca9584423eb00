-- Units finished from today's starts, one row.
SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM orders_today

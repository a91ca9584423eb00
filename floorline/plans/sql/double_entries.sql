-- Entries recorded more than once for the same order, start and end.
SELECT order_id, started_at, ended_at, count(*) AS items, list_sort(list(item_id)) AS item_ids
FROM work_log GROUP BY order_id, started_at, ended_at HAVING count(*) > 1

-- Clean rows rounded (quantity half to even, whole seconds) and summed per order, start, end.
SELECT order_id, started_at, ended_at, CAST(sum(q) AS BIGINT) AS quantity,
       CAST(sum(s) AS BIGINT) AS duration_seconds
FROM (SELECT order_id, started_at, ended_at, CAST(round_even(quantity, 0) AS BIGINT) AS q,
             CAST(round(hours * 3600) AS BIGINT) AS s
      FROM work_log) typed
GROUP BY order_id, started_at, ended_at

-- Maximal spans of continuous work per order (overlapping or touching intervals merge).
SELECT order_id, min(s) AS span_start, max(e) AS span_end, count(*) AS items,
       CAST(epoch(max(e)) - epoch(min(s)) AS BIGINT) AS busy_seconds
FROM (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY order_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS span
    FROM (
        SELECT order_id, started_at AS s, ended_at AS e,
               max(ended_at) OVER (PARTITION BY order_id ORDER BY started_at, ended_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
        FROM work_log WHERE order_id IS NOT NULL AND ended_at > started_at
    ) ordered
) flagged
GROUP BY order_id, span

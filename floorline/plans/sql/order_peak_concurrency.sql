-- Most half-open intervals of an order overlapping at one instant, and the earliest such instant.
SELECT p.order_id, p.intervals, p.peak, min(r.event_at) AS peak_at
FROM (
    SELECT order_id, event_at, delta,
           sum(delta) OVER (PARTITION BY order_id ORDER BY event_at, delta ROWS UNBOUNDED PRECEDING) AS running
    FROM (SELECT order_id, started_at AS event_at, 1 AS delta FROM work_log
          WHERE order_id IS NOT NULL AND ended_at > started_at
          UNION ALL
          SELECT order_id, ended_at AS event_at, -1 AS delta FROM work_log
          WHERE order_id IS NOT NULL AND ended_at > started_at) events
) r
JOIN (
    SELECT order_id, count(*) FILTER (WHERE delta = 1) AS intervals, max(running) AS peak
    FROM (SELECT order_id, delta,
                 sum(delta) OVER (PARTITION BY order_id ORDER BY event_at, delta ROWS UNBOUNDED PRECEDING) AS running
          FROM (SELECT order_id, started_at AS event_at, 1 AS delta FROM work_log
                WHERE order_id IS NOT NULL AND ended_at > started_at
                UNION ALL
                SELECT order_id, ended_at AS event_at, -1 AS delta FROM work_log
                WHERE order_id IS NOT NULL AND ended_at > started_at) e) c
    GROUP BY order_id
) p ON r.order_id = p.order_id AND r.running = p.peak
GROUP BY p.order_id, p.intervals, p.peak

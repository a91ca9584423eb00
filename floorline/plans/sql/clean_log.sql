-- Valid closed entries (lunch hour deducted) and open entries of {parsed}.
SELECT order_id, quantity, started_at, ended_at,
       CASE WHEN hour(started_at) * 3600 + minute(started_at) * 60 + second(started_at) < 43200
             AND hour(ended_at) * 3600 + minute(ended_at) * 60 + second(ended_at) > 46800
            THEN elapsed_seconds / 3600.0 - 1 ELSE elapsed_seconds / 3600.0 END AS hours,
       item_id, modified, created
FROM {parsed}
WHERE (elapsed_seconds IS NOT NULL AND elapsed_seconds <= 86400
       AND (quantity IS NULL OR quantity <= 10000)
       AND (order_id IS NULL OR length(order_id) <= 7))
   OR (quantity IS NULL AND ended_at IS NULL)

-- Items the feed merge inserted, updated or deleted, with the new values.
SELECT coalesce(a.item_id, b.item_id) AS item_id,
       CASE WHEN b.item_id IS NULL THEN 'inserted' WHEN a.item_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       a.order_id, a.quantity, a.started_at, a.ended_at, a.modified
FROM snapshot_log b
FULL OUTER JOIN work_log a ON a.item_id = b.item_id
WHERE b.item_id IS NULL OR a.item_id IS NULL
   OR a.order_id IS DISTINCT FROM b.order_id OR a.quantity IS DISTINCT FROM b.quantity
   OR a.started_at IS DISTINCT FROM b.started_at OR a.ended_at IS DISTINCT FROM b.ended_at
   OR a.hours IS DISTINCT FROM b.hours OR a.modified IS DISTINCT FROM b.modified
   OR a.created IS DISTINCT FROM b.created

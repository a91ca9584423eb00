-- Stored work-log rows without an order number.
SELECT * FROM snapshot_log WHERE order_id IS NULL

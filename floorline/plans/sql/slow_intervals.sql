-- Closed intervals that took more than three times the planned minutes.
SELECT order_id, product_code, started_at, quantity, actual_minutes, expected_minutes,
       actual_minutes / expected_minutes AS ratio
FROM interval_plan_detail
WHERE actual_minutes IS NOT NULL AND quantity > 0 AND minutes_per_unit > 0
  AND actual_minutes > 3 * expected_minutes

-- Stored quantities outside 0 to 5, with how many rows hold each.
SELECT quantity, count(*) AS n_rows FROM snapshot_log
WHERE quantity IS NOT NULL AND quantity NOT IN (0, 1, 2, 3, 4, 5)
GROUP BY quantity

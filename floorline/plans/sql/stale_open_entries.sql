-- Open intervals started before today.
SELECT order_id, started_at, quantity,
       CAST(date_diff('day', CAST(started_at AS DATE), (SELECT d FROM as_of)) AS INTEGER) AS days_open
FROM known_order_intervals
WHERE ended_at IS NULL AND started_at < CAST((SELECT d FROM as_of) AS TIMESTAMP)

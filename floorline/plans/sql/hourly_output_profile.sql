-- Units, intervals and distinct days by weekday (Sunday = 1) and hour of clock-in.
SELECT CAST(dayofweek(started_at) + 1 AS INTEGER) AS day_of_week, CAST(hour(started_at) AS INTEGER) AS hour,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS intervals,
       count(DISTINCT CAST(started_at AS DATE)) AS days
FROM known_order_intervals WHERE ended_at IS NOT NULL GROUP BY 1, 2

-- The weekly series of today's year, by week.
SELECT year, week, quantity FROM weekly_output
WHERE year = year((SELECT d FROM as_of))
ORDER BY week

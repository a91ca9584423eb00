-- One date per day from 2021-01-01 up to the day before today.
SELECT CAST(g AS DATE) AS date_day
FROM generate_series(DATE '2021-01-01', (SELECT d FROM as_of) - 1, INTERVAL 1 DAY) AS gs(g)

-- "Today": the local (UTC-3) date of the first page fetch.
SELECT CAST(make_timestamp(CAST((epoch(min(fetched_at)) - 10800) * 1000000 AS BIGINT)) AS DATE) AS d
FROM entry_pages

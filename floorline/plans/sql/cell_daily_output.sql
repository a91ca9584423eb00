-- Units, hours and entries per start date and work cell of the clean snapshot.
SELECT CAST(started_at AS DATE) AS day,
       CAST(nullif(regexp_extract(Celula, '([0-9]+)[^0-9]*$', 1), '') AS INTEGER) AS cell,
       sum(quantity) AS quantity, sum(hours) AS hours, count(*) AS entries
FROM snapshot_log_cells
WHERE ended_at IS NOT NULL
GROUP BY 1, 2

-- Percent by which today's actual minutes exceed the planned minutes.
SELECT round((sum(actual_minutes) / nullif(sum(expected_minutes), 0) - 1) * 100, 4) AS overrun_pct
FROM interval_plan_detail
WHERE CAST(started_at AS DATE) = (SELECT d FROM as_of) AND quantity <> 0

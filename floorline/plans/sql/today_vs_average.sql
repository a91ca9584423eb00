-- Today's units over the rounded mean daily units of the last 30 days.
SELECT round(sum(CASE WHEN day = (SELECT d FROM as_of) THEN quantity END)
             / nullif(round(avg(quantity)), 0), 4) AS output_ratio
FROM daily_output_30d

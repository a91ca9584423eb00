-- Every date from the first start to today with its units and trailing 7-day units.
SELECT s.day, coalesce(t.quantity, 0) AS quantity,
       CAST((SELECT coalesce(sum(w.quantity), 0) FROM daily_totals w
             WHERE w.day BETWEEN s.day - 6 AND s.day) AS BIGINT) AS quantity_7d
FROM (SELECT CAST(g AS DATE) AS day
      FROM generate_series((SELECT min(day) FROM daily_totals), (SELECT d FROM as_of), INTERVAL 1 DAY) AS gs(g)) s
LEFT JOIN daily_totals t ON t.day = s.day

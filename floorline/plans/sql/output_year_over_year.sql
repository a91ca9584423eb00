-- Daily units against the same weekday 364 days earlier.
SELECT c.day, c.quantity, c.day - 364 AS prior_day, coalesce(p.quantity, 0) AS prior_quantity,
       (c.quantity / nullif(coalesce(p.quantity, 0), 0) - 1) * 100 AS change_pct
FROM daily_totals c LEFT JOIN daily_totals p ON p.day = c.day - 364
WHERE c.quantity <> 0

-- ISO weeks: Monday start, Sunday end and ISO week number.
SELECT date_day, CAST(date_trunc('week', date_day) AS DATE) AS iso_week_start_date,
       CAST(date_trunc('week', date_day) AS DATE) + 6 AS iso_week_end_date,
       CAST(weekofyear(date_day) AS INTEGER) AS iso_week_of_year
FROM calendar_spine

-- Day attributes of the date dimension.
SELECT date_day, date_day - 1 AS prior_date_day, date_day + 1 AS next_date_day,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week, strftime(date_day, '%A') AS day_of_week_name,
       strftime(date_day, '%a') AS day_of_week_name_short, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year
FROM calendar_spine

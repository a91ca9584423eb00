-- Sunday-to-Saturday weeks, numbered within the year in which the week ends.
SELECT date_day, date_day - CAST(dayofweek(date_day) AS INTEGER) AS week_start_date,
       date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS week_end_date,
       CAST(floor((dayofyear(date_day - CAST(dayofweek(date_day) AS INTEGER) + 6) - 1) / 7) + 1 AS INTEGER) AS week_of_year
FROM calendar_spine

-- Prior-year comparison dates: the same day a year earlier, and 364 days back.
SELECT date_day, py AS prior_year_date_day, CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date,
       last_day(py) AS prior_year_month_end_date, yoy AS prior_year_over_year_date_day,
       yoy - CAST(dayofweek(yoy) AS INTEGER) AS prior_year_week_start_date,
       yoy - CAST(dayofweek(yoy) AS INTEGER) + 6 AS prior_year_week_end_date,
       CAST(floor((dayofyear(yoy - CAST(dayofweek(yoy) AS INTEGER) + 6) - 1) / 7) + 1 AS INTEGER) AS prior_year_week_of_year,
       CAST(date_trunc('week', yoy) AS DATE) AS prior_year_iso_week_start_date,
       CAST(date_trunc('week', yoy) AS DATE) + 6 AS prior_year_iso_week_end_date,
       CAST(weekofyear(yoy) AS INTEGER) AS prior_year_iso_week_of_year
FROM (SELECT date_day, CAST(date_day - INTERVAL 1 YEAR AS DATE) AS py, date_day - 364 AS yoy FROM calendar_spine) d

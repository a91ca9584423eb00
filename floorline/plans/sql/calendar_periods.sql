-- Months, quarters and years of the date dimension.
SELECT date_day, CAST(month(date_day) AS INTEGER) AS month_of_year, strftime(date_day, '%B') AS month_name,
       strftime(date_day, '%b') AS month_name_short, CAST(date_trunc('month', date_day) AS DATE) AS month_start_date,
       last_day(date_day) AS month_end_date, CAST(quarter(date_day) AS INTEGER) AS quarter_of_year,
       CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start_date,
       last_day(CAST(date_trunc('quarter', date_day) + INTERVAL 2 MONTH AS DATE)) AS quarter_end_date,
       CAST(year(date_day) AS INTEGER) AS year_number, CAST(date_trunc('year', date_day) AS DATE) AS year_start_date,
       make_date(year(date_day), 12, 31) AS year_end_date
FROM calendar_spine

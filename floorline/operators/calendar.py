"""The date dimension: one row per day from a start date up to the build date.

Built from ``spark.range`` over the day count, so the spine is generated in
parallel and never passes through Spark's driver. Names are English; weeks run
Sunday to Saturday, ISO weeks Monday to Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2021, 1, 1)


def date_spine(spark: SparkSession, end, start=CALENDAR_START) -> DataFrame:
    """One ``date_day`` per date from ``start`` up to ``end``, end excluded."""
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end)[:10])
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_day"))


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def _week_of_year(d: Column) -> Column:
    """Sunday-to-Saturday week number, counted in the year in which the week ends."""
    end = F.date_add(_week_start(d), 6)
    return (F.floor((F.dayofyear(end) - 1) / 7) + 1).cast("int")


def _iso_week_start(d: Column) -> Column:
    return F.trunc(d, "week")


def calendar_days(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return spine.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    )


def calendar_weeks(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return spine.select(
        d,
        _week_start(d).alias("week_start_date"),
        F.date_add(_week_start(d), 6).alias("week_end_date"),
        _week_of_year(d).alias("week_of_year"),
    )


def calendar_iso_weeks(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return spine.select(
        d,
        _iso_week_start(d).alias("iso_week_start_date"),
        F.date_add(_iso_week_start(d), 6).alias("iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
    )


def calendar_periods(spine: DataFrame) -> DataFrame:
    d = F.col("date_day")
    quarter_start = F.trunc(d, "quarter")
    return spine.select(
        d,
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        quarter_start.alias("quarter_start_date"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    )


def date_dimension(spine: DataFrame) -> DataFrame:
    """All attributes of a date in one table, one row per ``date_day``."""
    whole = calendar_days(spine)
    for part in (calendar_weeks, calendar_iso_weeks, calendar_periods, calendar_prior_year):
        whole = whole.join(part(spine), "date_day")
    return whole


def calendar_prior_year(spine: DataFrame, same_weekday_lag: int = 364) -> DataFrame:
    """Prior-year dates: the same month and day a year earlier, and 364 days back (same weekday)."""
    d = F.col("date_day")
    py = F.add_months(d, -12)
    yoy = F.date_sub(d, same_weekday_lag)
    return spine.select(
        d,
        py.alias("prior_year_date_day"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        yoy.alias("prior_year_over_year_date_day"),
        _week_start(yoy).alias("prior_year_week_start_date"),
        F.date_add(_week_start(yoy), 6).alias("prior_year_week_end_date"),
        _week_of_year(yoy).alias("prior_year_week_of_year"),
        _iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        F.date_add(_iso_week_start(yoy), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
    )

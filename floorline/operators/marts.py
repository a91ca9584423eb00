"""Production marts over the known work intervals and the order dimension.

``as_of`` stands for "today": it is a date (``datetime.date`` or ISO text)
and filters are written as half-open ranges on ``started_at`` so that they
reach stored Parquet as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorline.functions.rounding import ratio_or_null, round_half_away


def _date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(str(as_of)).cast("date")


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def started_on(as_of) -> Column:
    """Start time falls on the date ``as_of``."""
    day = _date(as_of)
    return ((F.col("started_at") >= _midnight(day))
            & (F.col("started_at") < _midnight(F.date_add(day, 1))))


def started_since(as_of, days: int = 30) -> Column:
    """Start at or after midnight ``days`` days before ``as_of``: 31 dates, and later ones."""
    return F.col("started_at") >= _midnight(F.date_sub(_date(as_of), days))


def filter_started_on(intervals: DataFrame, as_of) -> DataFrame:
    return intervals.where(started_on(as_of))


def filter_trailing_days(intervals: DataFrame, as_of, days: int = 30) -> DataFrame:
    return intervals.where(started_since(as_of, days))


def filter_by_completion(intervals: DataFrame, closed: bool) -> DataFrame:
    """Closed (clock-out present) or open intervals, by the end time alone."""
    return intervals.where(F.col("ended_at").isNotNull() if closed else F.col("ended_at").isNull())


def orders_produced(known: DataFrame, orders: DataFrame) -> DataFrame:
    """Every closed known interval with its product; duration in hours, all history."""
    o = orders.select("order_id", "product_code", "product_ref")
    return (filter_by_completion(known, True).join(o, "order_id", "inner")
            .select("order_id", "product_code", "product_ref", "quantity", "started_at", "ended_at",
                    (F.col("duration_seconds") / F.lit(3600.0)).alias("duration_hours")))


def product_cycle_time(produced: DataFrame) -> DataFrame:
    """Units, hours and minutes per unit per (product_code, product_ref).

    A ratio of sums: rows without a quantity still add their hours. Minutes
    per unit is NULL when the total quantity is 0 or NULL.
    """
    agg = produced.groupBy("product_code", "product_ref").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("duration_hours").alias("total_hours"),
    )
    return (agg.select("product_code", "product_ref", "total_quantity", "total_hours",
                       (ratio_or_null(F.col("total_hours"), F.col("total_quantity")) * F.lit(60.0))
                       .alias("minutes_per_unit"))
            .orderBy(F.col("product_code").asc_nulls_last()))


def current_order(known: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Orders whose latest start on ``as_of`` is the latest start of all time.

    Several tied orders give several rows; when the overall latest start is
    not on ``as_of`` there are none. The overall maximum is a one-row
    aggregate, so joining to it ships a single row.
    """
    latest = known.agg(F.max("started_at").alias("latest_start"))
    today = (filter_started_on(known, as_of).groupBy("order_id")
             .agg(F.max("started_at").alias("order_latest")))
    current = today.join(F.broadcast(latest), F.col("order_latest") == F.col("latest_start"), "inner")
    return (current.join(orders, "order_id", "inner")
            .select("order_id", "product_ref", "planned_quantity",
                    F.col("latest_start").alias("started_at")))


def current_order_forecast(known: DataFrame, orders: DataFrame, cycle: DataFrame, as_of) -> DataFrame:
    """Expected minutes of intervals still open today: planned quantity x minutes per unit.

    Joins the cycle time on the product reference, so every product code
    sharing the reference gives a row; a NULL reference never matches.
    """
    open_today = filter_by_completion(filter_started_on(known, as_of), False)
    o = orders.select("order_id", "product_ref", "planned_quantity")
    c = cycle.select(F.col("product_ref").alias("cycle_ref"), "minutes_per_unit")
    return (open_today.join(o, "order_id", "inner")
            .join(c, F.col("product_ref") == F.col("cycle_ref"), "inner")
            .select("order_id", "product_ref", "planned_quantity", "started_at",
                    (F.col("minutes_per_unit") * F.col("planned_quantity")).alias("expected_minutes")))


def orders_today(known: DataFrame, orders: DataFrame, cycle: DataFrame, as_of) -> DataFrame:
    """Closed intervals started on ``as_of`` with actual and expected minutes (2 decimals)."""
    closed_today = filter_by_completion(filter_started_on(known, as_of), True)
    o = orders.select("order_id", "product_code", "product_ref")
    c = cycle.select(F.col("product_code").alias("cycle_code"), "minutes_per_unit")
    return (closed_today.join(o, "order_id", "inner")
            .join(c, F.col("product_code") == F.col("cycle_code"), "inner")
            .select("order_id", "product_code", "product_ref", "quantity", "started_at", "ended_at",
                    round_half_away(F.col("duration_seconds") / F.lit(60.0), 2).alias("duration_minutes"),
                    round_half_away(F.col("quantity") * F.col("minutes_per_unit"), 2)
                    .alias("expected_minutes"))
            .orderBy(F.col("started_at").asc_nulls_last()))


def quantity_today(today: DataFrame) -> DataFrame:
    """Total quantity of today's finished rows; always one row, 0 when there are none."""
    return today.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def daily_output(known: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Units per start date since midnight ``days`` days before ``as_of``, by day.

    Idle days have no row; a day with only open intervals has quantity NULL.
    """
    return (filter_trailing_days(known, as_of, days)
            .groupBy(F.to_date("started_at").alias("day"))
            .agg(F.sum("quantity").alias("quantity"))
            .orderBy(F.col("day").asc_nulls_last()))


def weekly_output(known: DataFrame, iso_year: bool = False) -> DataFrame:
    """Units per (year, ISO week) of the start time, over all intervals.

    ``year`` is the calendar year unless ``iso_year``: the calendar-year form
    puts 2024-12-30 in (2024, 1), the ISO form in (2025, 1). A NULL start
    forms the (NULL, NULL) group.
    """
    year = (F.extract(F.lit("YEAROFWEEK"), F.col("started_at")) if iso_year
            else F.year("started_at"))
    return (known.groupBy(year.cast("int").alias("year"),
                          F.weekofyear("started_at").cast("int").alias("week"))
            .agg(F.sum("quantity").alias("quantity"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("week").asc_nulls_last()))


def weekly_output_for_year(weekly: DataFrame, year: int) -> DataFrame:
    """The weekly series of one year, by week."""
    return (weekly.where(F.col("year") == F.lit(year)).select("year", "week", "quantity")
            .orderBy(F.col("week").asc_nulls_last()))


def today_vs_average(known: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Today's units over the rounded mean of the daily totals of the last ``days`` days.

    The mean skips idle days and NULL totals and includes today; it is
    rounded to a whole number first. One row, NULL when today has no output
    or the mean is 0.
    """
    daily = (filter_trailing_days(known, as_of, days)
             .groupBy(F.to_date("started_at").alias("day"))
             .agg(F.sum("quantity").alias("quantity")))
    summary = daily.agg(
        round_half_away(F.avg("quantity"), 0).alias("mean"),
        F.max(F.when(F.col("day") == _date(as_of), F.col("quantity"))).alias("today"),
    )
    return summary.select(round_half_away(ratio_or_null(F.col("today"), F.col("mean")), 4)
                          .alias("output_ratio"))


def interval_plan_detail(known: DataFrame, orders: DataFrame, cycle: DataFrame) -> DataFrame:
    """Every known interval with product attributes, actual and expected minutes."""
    o = orders.select("order_id", "product_code", "product_ref", "product_line", "product_group")
    c = cycle.select(F.col("product_code").alias("cycle_code"), "minutes_per_unit")
    return (known.join(o, "order_id", "inner")
            .join(c, F.col("product_code") == F.col("cycle_code"), "inner")
            .select("order_id", "product_code", "product_ref", "product_line", "product_group",
                    "started_at", "quantity",
                    (F.col("duration_seconds") / F.lit(60.0)).alias("actual_minutes"),
                    "minutes_per_unit",
                    (F.col("minutes_per_unit") * F.col("quantity")).alias("expected_minutes")))


def actual_vs_planned(detail: DataFrame, as_of) -> DataFrame:
    """Percent by which today's actual minutes exceed the planned minutes.

    Over rows started on ``as_of`` with a non-zero quantity. One row; NULL
    when there are no rows or the planned total is 0.
    """
    today = filter_started_on(detail, as_of).where(F.col("quantity") != 0)
    return today.agg(
        round_half_away((ratio_or_null(F.sum("actual_minutes"), F.sum("expected_minutes")) - F.lit(1.0))
                        * F.lit(100.0), 4).alias("overrun_pct"))

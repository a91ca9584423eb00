"""Backlog, dispatch load, forecast errors and late entries on rows worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from floorline.operators import calendar, models, planning, quality, reports
from floorline.operators.running import running_total

LATEST = "NUMERO string, CODIGO string, SALDO double, DATA_ENTREGA string"
PRODUCTS = "Codigo string, Planejador int, Produtos_Volume int, Altura double, Largura double, Comprimento double, Peso_Bruto double"
AS_OF = dt.date(2025, 1, 15)


def test_cells_work_through_their_queue_by_due_date(spark):
    latest = spark.createDataFrame([
        ("12", "A", 60.0, "16/01/2025"), ("9", "A", 60.0, "16/01/2025"), ("3", "A", 30.0, "10/01/2025"), ("4", "A", 60.0, None),
        ("5", "B", 10.0, "01/02/2025"), ("6", "A", 0.0, "01/01/2025"), ("7", "A", -5.0, None), ("8", "C", 5.0, None), ("1", "D", 5.0, None)], LATEST)
    products = spark.createDataFrame([(c, p, 1, 1.0, 1.0, 1.0, 1.0) for c, p in (("A", 1020), ("B", 1035), ("C", 1020), ("D", 1020))], PRODUCTS)
    cycle = spark.createDataFrame([("A", 4.0), ("B", 6.0), ("C", 0.0)], "product_code string, minutes_per_unit double")
    output = spark.createDataFrame([(dt.date(2025, 1, 14), 1, 50.0), (dt.date(2024, 12, 16), 1, 10.0), (AS_OF, 1, 99.0),
                                    (dt.date(2024, 12, 15), 1, 99.0), (dt.date(2025, 1, 2), 2, 5.0)], "day date, cell int, hours double")
    rows = planning.cell_backlog_schedule(latest, cycle, products, output, AS_OF).orderBy("cell", "queue_hours").collect()
    assert [(r.order_id, r.cell, r.hours_left, r.queue_hours, r.days_needed, r.late) for r in rows] == [
        ("3", 1, 2.0, 2.0, 1.0, True), ("12", 1, 4.0, 6.0, 3.0, True), ("9", 1, 4.0, 10.0, 5.0, True), ("4", 1, 4.0, 14.0, 7.0, None),
        ("5", 4, 1.0, 1.0, None, None)]
    assert rows[1].due_on == dt.date(2025, 1, 16)


def test_running_totals_reach_over_tasks(spark):
    rows = [(i % 3 or None, i, 1.0 + i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, i int, v double").repartition(7)
    total, expected = {}, set()
    for g, i, v in rows:
        total[g] = total.get(g, 0) + v
        expected.add((g, i, v, total[g]))
    assert set(map(tuple, running_total(df, "g", [F.col("i")], "v", "sum").collect())) == expected


def test_dispatch_load_by_week(spark):
    latest = spark.createDataFrame([("1", "A", 25.0, "15/01/2025"), ("2", "A", 10.0, "13/01/2025"), ("3", "B", 5.0, "19/01/2025"),
                                    ("4", "C", 5.0, None), ("5", "A", 0.0, "15/01/2025")], LATEST)
    products = spark.createDataFrame([("A", 1, 10, 100.0, 50.0, 20.0, 2.5), ("B", 1, 5, None, 50.0, 20.0, 1.0), ("C", 1, 0, 1.0, 1.0, 1.0, 1.0)], PRODUCTS)
    rows = planning.delivery_load_plan(latest, products).collect()
    assert sorted(map(tuple, rows), key=str) == [(None, 1, None, None, None, 1), (dt.date(2025, 1, 13), 3, 5, pytest.approx(0.4), 11.0, 1)]


def made_log(spark, days, seed=4):
    """Made-up entries of two cells; the second one starts later and rests on Mondays."""
    draw, rows = random.Random(seed), []
    for n in range(days):
        day = dt.datetime(2024, 10, 2, 8) + dt.timedelta(n)
        for cell in (1, 2):
            if draw.random() < .8 and (cell == 1 or n > 20 and day.weekday()):
                rows += [(f"celula-{cell}", day, day + dt.timedelta(hours=1), float(draw.randrange(200)), 1.0)] * draw.randrange(1, 3)
    return spark.createDataFrame(rows, "Celula string, started_at timestamp_ntz, ended_at timestamp_ntz, quantity double, hours double")


def test_past_forecasts_are_those_of_their_time(spark):
    log = made_log(spark, 100)
    rows = planning.forecast_accuracy(reports.cell_daily_output(log), AS_OF).collect()
    by_week = {}
    for r in rows:
        assert r.day - r.week_start in map(dt.timedelta, range(7)) and r.week_start.weekday() == 0
        assert r.error == r.forecast - r.actual and r.forecast >= 0
        by_week.setdefault(r.week_start, {})[r.cell, r.day.weekday()] = r.forecast
    assert min(by_week) == dt.date(2024, 10, 7) and max(by_week) == dt.date(2025, 1, 6) and len(by_week) == 14
    for week in (dt.date(2024, 10, 7), dt.date(2024, 11, 4), dt.date(2025, 1, 6)):
        past = log.where(log.started_at < str(week))
        live = {(r.cell, r.day.weekday()): r.forecast_units for r in models.forecast_daily_output(past, week).collect()}
        assert by_week[week] == pytest.approx(live)
    # Later entries change no earlier forecast.
    earlier = planning.forecast_accuracy(reports.cell_daily_output(log.where("started_at < '2024-12-02'")), AS_OF).collect()
    assert {(r.day, r.cell): r.forecast for r in rows if r.week_start < dt.date(2024, 12, 2)} == {(r.day, r.cell): r.forecast for r in earlier}


def test_no_output_no_forecasts(spark):
    empty = spark.createDataFrame([], "day date, cell int, quantity double")
    assert planning.forecast_accuracy(empty, AS_OF).collect() == []


def test_recent_days_grow_as_earlier_ones_did(spark):
    entry = lambda day, created, units: (dt.datetime(2025, 1, day, 8), f"2025-01-{created:02d}T12:00:00Z", units)
    log = spark.createDataFrame([
        entry(10, 10, 10.0), entry(10, 11, 10.0), entry(10, 12, 5.0), entry(14, 14, 10.0), entry(14, 15, 20.0), entry(15, 15, 8.0),
        entry(15, 14, 2.0), entry(15, 16, 99.0), (dt.datetime(2025, 1, 15), "soon", 99.0), (None, "2025-01-15T12:00:00Z", 99.0),
        (dt.datetime(2025, 1, 15), "2025-01-15T12:00:00Z", None)], "started_at timestamp_ntz, created string, quantity double")
    rows = {r.day.day: (r.reported, r.expected) for r in planning.late_entry_nowcast(log, AS_OF, -3).collect()}
    # One day on, days grew from 20 to 50 units; two days on, from 20 to 25.
    assert rows == {10: (25.0, 25.0), 14: (30.0, 37.5), 15: (10.0, 31.25)}


def test_labels_are_folded_as_typed(spark):
    log = spark.createDataFrame([("Saída", "Total", "Célula 3", 1.0, 2.0), ("saida", "TOTAL", "CÉLULA 3", None, 1.0), ("SAÍDA", "total ", None, None, None)],
                                "TipoMovimento string, TipoSaida string, Celula string, quantity double, hours double")
    assert {tuple(r) for r in reports.clock_out_type_output(log).collect()} == {
        ("SAIDA", "TOTAL", "CÉLULA 3", 2, 1.0, 3.0), ("SAÍDA", "TOTAL ", None, 1, None, None)}


def test_every_data_test_is_reported(spark):
    log = spark.createDataFrame([("1", 2.0), ("1", 7.0), (None, 7.0), (None, None), ("2", -0.0)], "order_id string, quantity double")
    dates = calendar.date_dimension(calendar.date_spine(spark, dt.date(2021, 1, 4)))
    tests = (quality.DataTest("log", "order_id", "not_null"), quality.DataTest("log", "order_id", "unique"),
             quality.DataTest("log", "quantity", "accepted_values", (0, 1, 2)), quality.DataTest("dates", "date_day", "unique"))
    report = quality.run_data_tests(tests, {"log": log, "dates": dates}).collect()
    assert [(r.test, r.failures, r.passed) for r in report] == [("not_null", 2, False), ("unique", 1, False), ("accepted_values", 1, False), ("unique", 0, True)]
    assert dates.count() == 3 and len(dates.columns) == 35


def test_calendar_dates_by_hand(spark):
    row = calendar.date_dimension(calendar.date_spine(spark, "2024-03-01", "2024-02-29")).first().asDict()
    day = dt.date
    assert {name: row[name] for name in (
        "prior_date_day", "day_of_week", "day_of_week_name_short", "day_of_year", "week_start_date", "week_end_date", "iso_week_start_date",
        "iso_week_of_year", "month_end_date", "quarter_of_year", "quarter_end_date", "year_end_date", "prior_year_date_day")} == {
        "prior_date_day": day(2024, 2, 28), "day_of_week": 5, "day_of_week_name_short": "Thu", "day_of_year": 60,
        "week_start_date": day(2024, 2, 25), "week_end_date": day(2024, 3, 2), "iso_week_start_date": day(2024, 2, 26), "iso_week_of_year": 9,
        "month_end_date": day(2024, 2, 29), "quarter_of_year": 1, "quarter_end_date": day(2024, 3, 31), "year_end_date": day(2024, 12, 31),
        "prior_year_date_day": day(2023, 2, 28)}

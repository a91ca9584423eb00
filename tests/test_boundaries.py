"""Edge cases of the ordering, calendar, date-window and revision rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floorline.operators import calendar, cleaning, erp, marts
from floorline.plans.models import merge_feed
from floorline.sources.worklog import SNAPSHOT_SCHEMA

EXTRACT_SCHEMA = ("NUMERO bigint, CODIGO string, REFERENCIA string, LINHA string, GRUPO string, "
                  "QUANTIDADE double, SALDO double, DATA_EMISSAO string, DATA_ENTREGA string")
INTERVAL_SCHEMA = ("order_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                   "quantity bigint, duration_seconds bigint")


def test_latest_order_row_compares_dates_not_text(spark):
    rows = [(1, "P1", "R", "L", "G", 1.0, 0.0, "31/01/2024", None),
            (1, "P2", "R", "L", "G", 1.0, 0.0, "01/12/2024", None),
            (2, "P9", "R", "L", "G", 1.0, 0.0, "05/05/2024", None),
            (2, "P3", "R", None, "G", 1.0, 0.0, "05/05/2024", None),
            (2, "P3", "R", "L", "G", 1.0, 0.0, "05/05/2024", None)]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    by_date = {r.NUMERO: (r.CODIGO, r.LINHA) for r in erp.latest_order_row(extract).collect()}
    assert by_date == {"1": ("P2", "L"), "2": ("P3", "L")}
    by_text = {r.NUMERO: r.CODIGO for r in erp.latest_order_row(extract, text_order=True).collect()}
    assert by_text["1"] == "P1"


def test_calendar_length_and_leap_day(spark):
    spine = calendar.date_spine(spark, dt.date(2025, 1, 15))
    assert spine.count() == 1475
    prior = {r.date_day: r for r in calendar.calendar_prior_year(spine).collect()}
    assert prior[dt.date(2024, 2, 29)].prior_year_date_day == dt.date(2023, 2, 28)
    assert calendar.date_spine(spark, dt.date(2020, 1, 1)).count() == 0


def _intervals(spark, rows):
    return spark.createDataFrame(rows, INTERVAL_SCHEMA)


def test_trailing_window_edges(spark):
    rows = [("1", dt.datetime(2024, 12, 16, 0, 0, 0), None, 1, None),
            ("1", dt.datetime(2025, 1, 16, 9, 0, 0), None, 2, None),
            ("1", dt.datetime(2024, 12, 15, 23, 59, 59), None, 4, None)]
    kept = marts.filter_trailing_days(_intervals(spark, rows), "2025-01-15").collect()
    assert sorted(r.quantity for r in kept) == [1, 2]


def test_current_order_ties_and_future_rows(spark):
    orders = spark.createDataFrame([("A", "P", "RA", "L", "G", 10.0, None), ("B", "P", "RB", "L", "G", 5.0, None)],
                                   "order_id string, product_code string, product_ref string, "
                                   "product_line string, product_group string, planned_quantity double, "
                                   "issued_on date")
    t = dt.datetime(2025, 1, 15, 15, 0, 0)
    tied = _intervals(spark, [("A", t, None, None, None), ("B", t, None, None, None),
                              ("A", dt.datetime(2025, 1, 15, 8, 0, 0), t, 1, 3600)])
    assert sorted(r.order_id for r in marts.current_order(tied, orders, "2025-01-15").collect()) == ["A", "B"]
    future = tied.unionByName(_intervals(spark, [("B", dt.datetime(2025, 1, 16, 8, 0, 0), None, None, None)]))
    assert marts.current_order(future, orders, "2025-01-15").count() == 0


def test_cycle_time_with_zero_quantity_is_null(spark):
    produced = spark.createDataFrame([("P", "R", 2, 1.0), ("P", "R", -2, 1.0)],
                                     "product_code string, product_ref string, quantity bigint, "
                                     "duration_hours double")
    row = marts.product_cycle_time(produced).first()
    assert row.total_quantity == 0 and row.total_hours == 2.0 and row.minutes_per_unit is None


def _revision(item_id, modified, end=None, quantity=None, start="15/01/2025 08:00:00"):
    d, h = start.split(" ")
    de, he = end.split(" ") if end else (None, None)
    # Made-up list revisions for the test.
    return (item_id, "1001", d, h, de, he, quantity, None, None, None, modified, "2025-01-15T10:00:00Z")


def test_revision_rules(spark):
    stored = spark.createDataFrame([
        _revision("1", "2025-01-15T11:00:00Z"),
        _revision("2", "2025-01-15T11:00:00Z", "15/01/2025 09:00:00", "5"),
        _revision("3", "2025-01-15T12:00:00Z", "15/01/2025 09:00:00", "5"),
    ], SNAPSHOT_SCHEMA)
    feed = spark.createDataFrame([
        _revision("1", "2025-01-15T13:00:00Z", "15/01/2025 10:00:00", "7"),    # open, then closed
        _revision("2", "2025-01-15T13:00:00Z", "16/01/2025 10:00:00", "5"),    # valid, then over 24 h
        _revision("3", "2025-01-15T11:30:00Z", "15/01/2025 10:00:00", "9"),    # older, delivered late
        _revision("4", "2025-01-15T14:00:00Z"),                                # open ...
        _revision("4", "2025-01-15T14:00:00Z", "15/01/2025 11:00:00", "3"),    # ... and closed, same second
    ], SNAPSHOT_SCHEMA)
    log = {r.item_id: r for r in cleaning.clean_work_log(merge_feed(stored, feed)).collect()}
    assert sorted(log) == [1, 3, 4]
    assert log[1].quantity == 7 and log[1].ended_at is not None
    assert log[3].quantity == 5
    assert log[4].quantity == 3


def test_since_keeps_later_revisions_only(spark):
    items = spark.createDataFrame([_revision("1", "2025-01-15T11:00:00Z"), _revision("2", "2025-01-15T12:00:00Z")],
                                  SNAPSHOT_SCHEMA)
    since = dt.datetime(2025, 1, 15, 11, 0, 0, tzinfo=dt.timezone.utc)
    assert [r.item_id for r in cleaning.clean_work_log(items, since=since).collect()] == [2]
    parsed = cleaning.parse_items(items)
    assert cleaning.filter_open(parsed).count() == 2
    assert cleaning.filter_valid_closed(parsed).count() == 0


@pytest.mark.parametrize("text, expected", [("1001", True), ("10012345", False), (None, True)])
def test_order_number_length_rule(spark, text, expected):
    row = (("9", text, "15/01/2025", "08:00:00", "15/01/2025", "09:00:00", "1", None, None, None,
            "2025-01-15T12:00:00Z", "2025-01-15T12:00:00Z"),)
    log = cleaning.clean_work_log(spark.createDataFrame(row, SNAPSHOT_SCHEMA))
    assert (log.count() == 1) is expected
    assert log.where(F.col("order_id").isNull()).count() == (1 if text is None else 0)

"""Revision history, handoffs, routes and waits on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floorline.operators import cleaning, flow, history
from floorline.plans.models import merge_feed
from floorline.sources.worklog import SNAPSHOT_SCHEMA


def revision(item_id, modified, quantity="5", end="10:00:00", order="1001"):
    return (item_id, order, "14/01/2025", "08:00:00", end and "14/01/2025", end, quantity, None, None, None, modified, "2025-01-14T11:00:00Z")


REVISIONS = [
    revision("1", "2025-01-14T11:00:00Z", None, None),      # clocked in
    revision("1", "2025-01-14T13:00:00Z"),                  # clocked out
    revision("1", "2025-01-20T09:00:00Z", "50000"),         # a late edit that the log rejects
    revision("1", "2025-01-21T09:00:00Z", "7"),             # ... and its correction
    revision("2", "2025-01-14T13:00:00Z", None, None),      # two revisions of one second: the closed one counts
    revision("2", "2025-01-14T13:00:00Z", "3"),
    revision("3", "2025-01-14T13:00:00Z"), revision("3", "2025-01-15T13:00:00Z"),  # edited without a change
    revision("4", None), revision("4", "yesterday"), revision(None, "2025-01-14T13:00:00Z"),
]


@pytest.fixture(scope="module")
def revisions(spark):
    return spark.createDataFrame(REVISIONS, SNAPSHOT_SCHEMA)


def test_periods_follow_each_other(revisions):
    when = lambda day, hour=13: dt.datetime(2025, 1, day, hour)
    rows = history.revision_history(revisions.unionByName(revisions)).orderBy("item_id", "valid_from").collect()
    assert [(r.item_id, r.valid_from, r.valid_to, r.in_log, r.quantity, r.hours) for r in rows] == [
        (1, when(14, 11), when(14), True, None, None),
        (1, when(14), when(20, 9), True, 5.0, 2.0),
        (1, when(20, 9), when(21, 9), False, 50000.0, None),
        (1, when(21, 9), None, True, 7.0, 2.0),
        (2, when(14), None, True, 3.0, 2.0),
        (3, when(14), when(15), True, 5.0, 2.0),
        (3, when(15), None, True, 5.0, 2.0)]


def test_the_log_at_an_instant_is_that_of_the_revisions_known_then(spark, revisions):
    kept = history.revision_history(revisions)
    columns = ["item_id", "order_id", "quantity", "started_at", "ended_at", "hours", "modified"]
    for instant in ("2025-01-14T10:00:00Z", "2025-01-14T13:00:00Z", "2025-01-20T10:00:00Z", "2025-02-01T00:00:00Z"):
        known = revisions.where(F.col("ID").isNotNull() & (F.col("Modified") <= instant))
        log = cleaning.clean_work_log(merge_feed(known, known))
        found = history.log_at(kept, dt.datetime.fromisoformat(instant))
        assert sorted(map(tuple, found.select(columns).collect())) == sorted(map(tuple, log.select(columns).collect()))


def visits(spark, rows):
    at = lambda text: text and dt.datetime.fromisoformat(f"2025-01-{text}")
    return spark.createDataFrame([(order, cell, at(start), at(end)) for order, cell, start, end in rows],
                                 "order_id string, cell int, started_at timestamp_ntz, ended_at timestamp_ntz")


VISITS = [
    ("A", 1, "10 08:00", "10 09:00"), ("A", 1, "10 10:00", "10 11:00"), ("A", 6, "12 08:00", "12 09:00"),
    ("A", 1, "12 08:30", "12 10:00"), ("A", 7, "15 08:00", None), ("A", 8, "15 09:00", "15 10:00"),
    ("B", 1, "10 08:00", "10 09:00"), ("B", 6, "10 08:00", "10 09:00"), ("B", 6, "10 08:00", None),
    ("C", 2, "20 08:00", None), ("D", 6, "11 08:00", "11 12:00"), ("D", 1, "09 08:00", "09 10:00"),
]


def test_handoffs_within_and_between_days(spark):
    found = flow.cell_handoffs(visits(spark, VISITS + VISITS[:3]))  # repeated entries change nothing
    assert sorted((r.order_id, r.from_cell, r.to_cell, r.gap_seconds) for r in found.collect() if r.gap_seconds is not None) == [
        ("A", 1, 6, 45 * 3600), ("A", 1, 7, 70 * 3600), ("A", 6, 1, -1800), ("B", 1, 6, -3600), ("D", 1, 6, 46 * 3600)]
    assert [(r.from_cell, r.to_cell, r.left_at) for r in found.where("gap_seconds is null").collect()] == [(7, 8, None)]


def test_a_blanket_order_is_split_by_day(spark):
    plan = flow.cell_handoffs(visits(spark, VISITS))._jdf.queryExecution().toString()
    assert "hashpartitioning(order_id" in plan and "day" in plan.split("hashpartitioning(order_id")[1].split(")")[0]


def test_routes_and_their_days(spark):
    found = {r.route: (r.orders, r.median_days) for r in flow.order_routes(visits(spark, VISITS)).collect()}
    hours = lambda n: pytest.approx(n / 24)
    assert found == {"1>6>7>8": (1, hours(5 * 24 + 2)), "1>6": (2, hours((1 + 52) / 2)), "2": (1, None)}


def test_waits_are_compared_with_those_of_their_cell(spark):
    rows = visits(spark, VISITS + [("E", 1, "16 08:00", "16 09:00"), ("E", 2, "16 10:00", None), ("F", 1, "14 08:00", "14 10:00")])
    orders = spark.createDataFrame([(o,) for o in "ABCDEFG"], "order_id string")
    now = F.lit("2025-01-17 08:00:00").cast("timestamp_ntz")
    found = {r.order_id: (r.cell, r.waiting_seconds // 3600, r.longer_than) for r in flow.waiting_orders(
        orders, rows, flow.cell_handoffs(rows), now).collect()}
    # E is being worked on, C has no closed visit, G none at all. Waits after cell 1: 1, 45, 46 and 70 hours.
    assert found == {"A": (8, 46, None), "B": (6, 167, None), "D": (6, 140, None), "F": (1, 70, 0.75)}

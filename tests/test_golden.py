"""The hand-worked example: every model and mart on a dozen rows."""

import datetime as dt
import os

import pytest

from floorline.operators import marts, quality
from floorline.plans.models import ShopFloorModels
from tests.golden import AS_OF, write_tables


@pytest.fixture(scope="module")
def models(spark, data_root, tmp_path_factory):
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "produtos.parquet")).schema
    folder = write_tables(spark, str(tmp_path_factory.mktemp("golden")), schema)
    return ShopFloorModels(spark, folder, as_of=AS_OF)


def ts(day, hh, mm=0):
    return dt.datetime(2025, 1, day, hh, mm)


def test_clean_log_keeps_the_valid_and_open_items(models):
    ids = sorted(r.item_id for r in models.snapshot_log.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 10, 12]


def test_model_row_counts(models):
    assert models.latest_orders.count() == 3
    assert models.intervals.count() == 7
    assert models.known.count() == 6
    produced = models.produced.collect()
    assert len(produced) == 5
    assert sum(r.duration_hours for r in produced) == pytest.approx(9.0)


def test_lunch_break_and_rounding(models):
    rows = {r.item_id: r for r in models.snapshot_log.collect()}
    assert rows[2].hours == pytest.approx(2.0)
    assert rows[3].hours == pytest.approx(1.5)
    merged = {(r.order_id, r.started_at): r for r in models.intervals.collect()}
    assert merged[("1002", ts(15, 12))].quantity == 32
    assert merged[("1002", ts(15, 12))].duration_seconds == 3 * 3600


def test_cycle_time(models):
    got = sorted((r.product_code, r.product_ref, r.total_quantity, round(r.total_hours, 6),
                  round(r.minutes_per_unit, 6)) for r in models.cycle.collect())
    assert got == [("P1", "REF-A", 60, 4.0, 4.0), ("P2", "REF-B", 32, 4.0, 7.5),
                   ("P3", "REF-A", 10, 1.0, 6.0)]


def test_current_order_and_forecast(models):
    current = [tuple(r) for r in marts.current_order(models.known, models.orders, AS_OF).collect()]
    assert current == [("1001", "REF-A", 100.0, ts(15, 15))]
    forecast = marts.current_order_forecast(models.known, models.orders, models.cycle, AS_OF).collect()
    assert sorted(round(r.expected_minutes, 6) for r in forecast) == [400.0, 600.0]
    assert {r.order_id for r in forecast} == {"1001"}


def test_orders_today_and_quantity(models):
    today = [tuple(r) for r in models.today.collect()]
    assert today == [
        ("1001", "P1", "REF-A", 20, ts(15, 11), ts(15, 14), 120.0, 80.0),
        ("1002", "P2", "REF-B", 32, ts(15, 12), ts(15, 13, 30), 180.0, 240.0),
    ]
    assert marts.quantity_today(models.today).first().quantity == 52


def test_daily_weekly_and_ratios(models):
    daily = [(r.day, r.quantity) for r in marts.daily_output(models.known, AS_OF).collect()]
    assert daily == [(dt.date(2024, 12, 30), 10), (dt.date(2025, 1, 14), 40), (dt.date(2025, 1, 15), 52)]
    weekly = [tuple(r) for r in models.weekly.collect()]
    assert weekly == [(2024, 1, 10), (2025, 3, 92)]
    iso = [tuple(r) for r in marts.weekly_output(models.known, iso_year=True).collect()]
    assert sorted(iso) == [(2025, 1, 10), (2025, 3, 92)]
    assert marts.today_vs_average(models.known, AS_OF).first().output_ratio == pytest.approx(1.5294)
    assert marts.actual_vs_planned(models.detail, AS_OF).first().overrun_pct == pytest.approx(-6.25)


def test_no_work_today_gives_one_row_each(models):
    quiet = dt.date(2025, 1, 20)
    today = marts.orders_today(models.known, models.orders, models.cycle, quiet)
    assert [tuple(r) for r in marts.quantity_today(today).collect()] == [(0,)]
    assert marts.today_vs_average(models.known, quiet).first().output_ratio is None
    assert marts.actual_vs_planned(models.detail, quiet).first().overrun_pct is None


def test_unique_check_on_order_number(models):
    got = sorted(tuple(r) for r in quality.check_unique(models.snapshot_log, "order_id").collect())
    assert got == [("1001", 3), ("1002", 3)]

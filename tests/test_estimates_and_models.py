"""Laws of the estimating jobs, checked against exact or brute-force answers."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorline.operators import estimates, intervals, models as learned, robust
from floorline.plans.models import ShopFloorModels


@pytest.fixture(scope="module")
def small(spark, data_root):
    return ShopFloorModels(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_orders_per_day_within_bounds(small):
    log = small.work_log.where(F.col("started_at").isNotNull())
    exact = {r.day: r.n for r in log.groupBy(F.to_date("started_at").alias("day"))
             .agg(F.countDistinct("order_id").alias("n")).collect()}
    got = {r.day: r for r in estimates.approx_daily_distinct_orders(small.work_log).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d].distinct_orders - n) / max(n, 1) for d, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_ranks_within_one_percent(small):
    got = {r.product_code: r for r in estimates.approx_cycle_time_quantiles(small.produced).collect()}
    rows = (small.produced.where((F.col("quantity") > 0) & (F.col("duration_hours") > 0))
            .select("product_code", (F.col("duration_hours") * 60 / F.col("quantity")).alias("m"))
            .toPandas())
    for code, group in rows.groupby("product_code", dropna=False):
        values = np.sort(group["m"].to_numpy())
        row = got[code]
        assert row.intervals == len(values)
        slack = max(1.0, 0.01 * len(values))
        for q, estimate in ((0.5, row.p50), (0.9, row.p90)):
            low = np.searchsorted(values, estimate, "left")
            high = np.searchsorted(values, estimate, "right")
            target = q * len(values)
            assert low - slack <= target <= high + slack


def test_heavy_orders_meet_their_bounds(small):
    log = small.work_log
    total = log.count()
    exact = {r.order_id: r["count"] for r in log.groupBy("order_id").count().collect()}
    got = {r.order_id: r.entries_estimate for r in estimates.heavy_orders(log).collect()}
    for order, n in exact.items():
        if order is not None and n >= 0.01 * total:
            assert order in got
    for order, estimate in got.items():
        assert exact[order] >= 0.005 * total
        assert abs(estimate - exact[order]) <= 0.001 * total


def _robust_reference(frame: pd.DataFrame, factor: float = 3.0) -> dict:
    frame = frame[(frame.quantity > 0) & (frame.duration_hours > 0)].copy()
    frame["m"] = frame.duration_hours * 60.0 / frame.quantity
    out = {}
    for code, group in frame.groupby("product_code", dropna=False):
        kept, rounds = group, 0
        while True:
            rounds += 1
            median = float(np.median(kept.m.to_numpy()))
            drop = (kept.m < median / factor) | (kept.m > median * factor)
            if not drop.any():
                break
            kept = kept[~drop]
        out[code] = (rounds, len(kept), len(group) - len(kept),
                     kept.duration_hours.sum() * 60.0 / kept.quantity.sum())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_robust_cycle_time_matches_brute_force(spark, data_root, folder):
    m = ShopFloorModels(spark, os.path.join(data_root, folder))
    produced = m.produced.select("product_code", "quantity", "duration_hours").cache()
    want = _robust_reference(produced.toPandas())
    got = {r.product_code: r for r in robust.robust_cycle_time(produced).collect()}
    assert set(got) == set(want)
    for code, (rounds, kept, dropped, mpu) in want.items():
        row = got[code]
        assert (row.rounds, row.kept, row.dropped) == (rounds, kept, dropped)
        assert row.minutes_per_unit == pytest.approx(mpu, rel=1e-9)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 5.0, 2), ("a", 3.0, 3), ("b", 2.0, 4), ("b", 4.0, 5)],
                               "k string, v double, _id bigint")
    got = {r.k: r.median for r in robust.exact_medians(df, "k", "v").collect()}
    assert got == {"a": 3.0, "b": 3.0}


def test_cycle_time_model_beats_the_median_on_held_out_products(spark, data_root):
    m = ShopFloorModels(spark, os.path.join(data_root, "sf0.1"))
    training = learned.training_rows(m.cycle, m.table("produtos")).cache()
    held_out_flag = F.abs(F.xxhash64("product_code")) % 5 == 0
    train, held_out = training.where(~held_out_flag), training.where(held_out_flag)
    model = learned.fit_cycle_time_model(train)
    scored = model.transform(held_out).select("label", F.exp("prediction").alias("predicted")).toPandas()
    baseline = float(np.median(train.select("label").toPandas()["label"]))
    model_error = np.median(np.abs(np.log(scored.predicted / scored.label)))
    baseline_error = np.median(np.abs(np.log(baseline / scored.label)))
    assert len(scored) > 5
    assert model_error <= baseline_error


def test_cycle_time_model_scores_every_active_product(small):
    products = small.table("produtos")
    got = learned.predict_cycle_time(small.cycle, products).collect()
    active = products.where((F.col("AXEntrada") == 3) & (F.col("Situacao") == 0)).count()
    assert len(got) == active == len({r.product_code for r in got})
    assert all(r.predicted_minutes > 0 and not math.isnan(r.predicted_minutes) for r in got)


def test_busy_spans_never_overlap_or_touch(small):
    spans = intervals.order_busy_spans(small.work_log).toPandas().sort_values(["order_id", "span_start"])
    for _, group in spans.groupby("order_id"):
        starts, ends = group.span_start.to_numpy(), group.span_end.to_numpy()
        assert (starts[1:] > ends[:-1]).all()


def test_forecast_weighs_all_complete_days(spark):
    # Made-up output of a cell: Mondays two and one weeks before, and the running Monday itself.
    log = spark.createDataFrame(
        [("celula 1", "2025-06-16", 8.0), ("celula 1", "2025-06-23", 20.0), ("celula 1", "2025-06-30", 1.0),
         ("celula 2", "2024-01-01", 5.0), ("celula 99999999999", "2025-06-24", 3.0)],
        "Celula string, d string, quantity double").selectExpr(
        "Celula", "quantity", "cast(d as timestamp_ntz) as started_at", "cast(d as timestamp_ntz) as ended_at")
    got = {(r.cell, str(r.day)): r.forecast_units
           for r in learned.forecast_daily_output(log, "2025-06-30", half_life_weeks=1.0).collect()}
    assert len(got) == 3 * 7
    assert got[1, "2025-07-07"] == pytest.approx((20 * 0.5 + 8 * 0.25) / 0.75)
    assert got[1, "2025-07-01"] == 0
    assert 0 < got[2, "2025-07-07"] < 1e-9
    assert got[None, "2025-07-01"] == pytest.approx(3.0)


def test_trimming_has_no_limit_of_rounds(spark):
    # Made-up minutes: each round drops the largest value only.
    rows = [("p", 1, 4.0 ** i / 60) for i in range(12)] + [(None, 1, 1.0)]
    produced = spark.createDataFrame(rows, "product_code string, quantity int, duration_hours double")
    want = _robust_reference(produced.toPandas())
    got = {r.product_code: r for r in robust.robust_cycle_time(produced).collect()}
    assert (got["p"].rounds, got["p"].kept, got["p"].dropped) == want["p"][:3]
    assert (got[None].rounds, got[None].kept) == (1, 1)


def test_forecast_covers_seven_days_per_cell(small):
    log = small.snapshot_log_with_cell
    forecast = learned.forecast_daily_output(log, "2025-06-30").toPandas()
    assert (forecast.groupby("cell", dropna=False).size() == 7).all()
    assert (forecast.forecast_units >= 0).all()

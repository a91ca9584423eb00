"""Physical-plan properties: no Python in the hot path, filters reach the scan."""

import os

import pytest

from floorline.operators import marts
from floorline.plans import queries
from floorline.plans.models import ShopFloorModels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["orders_today", "order_busy_spans",
                                  "product_catalog", "weekly_output"])
def test_no_python_udf(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_start_date_filter_reaches_stored_parquet(spark, data_root, scratch):
    m = ShopFloorModels(spark, os.path.join(data_root, "sf0.001"))
    m.known.write.parquet(os.path.join(scratch, "known"))
    stored = spark.read.parquet(os.path.join(scratch, "known"))
    plan = _plan(marts.filter_started_on(stored, "2025-06-30"))
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in plan


def test_erp_issue_year_is_a_pushed_bound(spark, data_root):
    plan = _plan(ShopFloorModels(spark, os.path.join(data_root, "sf0.001")).order_lines)
    assert "GreaterThanOrEqual(Data_EM,2021-01-01T00:00)" in plan

"""Named jobs over a folder of input tables: each takes ``(spark, data_dir)``.

Every function reads the tables of ``data_dir`` (see
:mod:`floorline.plans.models`) and returns a DataFrame. Storing jobs write
into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.operators import calendar, cleaning, estimates, flow, intervals, marts, planning, quality, reports, robust
from floorline.operators import models as learned
from floorline.plans import erp_jobs
from floorline.plans.models import FLOOR_UTC_OFFSET, ShopFloorModels
from floorline.session import materialize, new_run_dir
from floorline.sources.worklog import page_items as flatten_pages


def _single_use(spark: SparkSession, data_dir: str) -> ShopFloorModels:
    """Models for a job that reads each intermediate model once: nothing to share, so
    nothing is written in between."""
    return ShopFloorModels(spark, data_dir, materialize=False)


# ---- sources and work-log loads -------------------------------------------

def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed pages flattened to one row per delivered item revision."""
    return flatten_pages(ShopFloorModels(spark, data_dir).pages)


# ---- ERP -------------------------------------------------------------------

def erp_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).order_lines


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).catalog


def latest_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).latest_orders


def order_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopFloorModels(spark, data_dir).orders


# ---- staging and marts ------------------------------------------------------

def work_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).intervals


def known_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).known


def orders_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopFloorModels(spark, data_dir).produced


def product_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopFloorModels(spark, data_dir).cycle


def current_order(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return marts.current_order(m.known, m.orders, m.as_of)


def current_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return marts.current_order_forecast(m.known, m.orders, m.cycle, m.as_of)


def orders_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopFloorModels(spark, data_dir).today


def quantity_today(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quantity_today(ShopFloorModels(spark, data_dir).today)


def daily_output_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return marts.daily_output(m.known, m.as_of)


def weekly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_use(spark, data_dir).weekly


def weekly_output_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weekly_output(_single_use(spark, data_dir).known, iso_year=True)


def weekly_output_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return marts.weekly_output_for_year(m.weekly, m.as_of.year)


def today_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return marts.today_vs_average(m.known, m.as_of)


def interval_plan_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopFloorModels(spark, data_dir).detail


def actual_vs_planned(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return marts.actual_vs_planned(m.detail, m.as_of)


# ---- data-quality checks ----------------------------------------------------

def check_order_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_single_use(spark, data_dir).snapshot_log, "order_id")


def check_order_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_single_use(spark, data_dir).snapshot_log, "order_id")


def check_quantity_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_single_use(spark, data_dir).snapshot_log, "quantity",
                                         (0, 1, 2, 3, 4, 5))


def catalog_missing_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return quality.catalog_missing_lookups(m.table("produtos"), m.table("class_fiscal"),
                                           m.table("marcas"), m.table("grupos"))


# ---- the daily refresh ---------------------------------------------------------



# ---- reports ------------------------------------------------------------------

def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.order_progress(m.orders, m.known)


def orders_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.orders_past_due(m.latest_orders, m.as_of)


def order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.order_lead_time(m.orders, m.known)


def orders_without_work(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.orders_without_work(m.orders, m.known)


def work_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return reports.work_without_order(m.work_log, m.orders)


def stale_open_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return reports.stale_open_entries(m.known, m.as_of)


def open_work_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.open_work_forecast(m.known, m.orders, m.cycle)


def planner_cell_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.planner_cell_workload(_single_use(spark, data_dir).order_lines)


def cell_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cell_daily_output(_single_use(spark, data_dir).snapshot_log_with_cell)


def clock_out_type_output(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = ("TipoMovimento", "TipoSaida", "Celula")
    return reports.clock_out_type_output(cleaning.clean_work_log(_single_use(spark, data_dir).snapshot_items, keep=labels))


def product_line_monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return reports.product_line_monthly_output(m.produced, m.orders)


def product_monthly_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_monthly_cycle_time(ShopFloorModels(spark, data_dir).produced)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_month(ShopFloorModels(spark, data_dir).produced)


def hourly_output_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_output_profile(_single_use(spark, data_dir).known)


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.double_entries(_single_use(spark, data_dir).work_log)


def slow_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_intervals(ShopFloorModels(spark, data_dir).detail)


def rolling_7day_output(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return reports.rolling_7day_output(m.known, m.as_of)


def output_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return reports.output_year_over_year(m.known, m.as_of)


# ---- calendar ------------------------------------------------------------------

def _spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.date_spine(spark, _single_use(spark, data_dir).as_of)


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_days(_spine(spark, data_dir))


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_weeks(_spine(spark, data_dir))


def calendar_iso_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_iso_weeks(_spine(spark, data_dir))


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_periods(_spine(spark, data_dir))


def calendar_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_prior_year(_spine(spark, data_dir))


# ---- interval analytics and estimates -------------------------------------------

def order_busy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.order_busy_spans(_single_use(spark, data_dir).work_log)


def order_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.order_peak_concurrency(_single_use(spark, data_dir).work_log)


def approx_daily_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_distinct_orders(_single_use(spark, data_dir).work_log)


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_cycle_time_quantiles(ShopFloorModels(spark, data_dir).produced)


def approx_heavy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.heavy_orders(_single_use(spark, data_dir).work_log)


def robust_product_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust.robust_cycle_time(ShopFloorModels(spark, data_dir).produced)


def cycle_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ShopFloorModels(spark, data_dir)
    return learned.predict_cycle_time(m.cycle, m.table("produtos"))


def daily_output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven days of units per work cell after the last clock-in day of the snapshot."""
    m = ShopFloorModels(spark, data_dir)
    log = m.snapshot_log_with_cell
    last_day = log.agg(F.max(F.to_date("started_at")).alias("d")).first()["d"]
    return learned.forecast_daily_output(log, last_day)


def product_line_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past week's forecast per work cell and day against the realised output."""
    return planning.forecast_accuracy(cell_daily_output(spark, data_dir), _single_use(spark, data_dir).as_of)


def dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's four result sets as (feed, row) pairs, each row as JSON text."""
    m = ShopFloorModels(spark, data_dir)
    feeds = {
        "output_today": marts.quantity_today(m.today),
        "in_progress_forecast": marts.current_order_forecast(m.known, m.orders, m.cycle, m.as_of),
        "finished_today": m.today,
        "weekly_series": marts.weekly_output_for_year(m.weekly, m.as_of.year),
    }
    parts = [df.select(F.lit(name).alias("feed"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in feeds.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def order_remaining_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of work left on every unfinished order, from its product's cycle time."""
    m = ShopFloorModels(spark, data_dir)
    return reports.order_remaining_work(reports.order_progress(m.orders, m.known), m.orders, m.cycle)


# ---- movement through the cells, and plans ---------------------------------------

def order_cell_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where orders move from one work cell to another in both halls, and how long they wait between."""
    return flow.cell_handoffs(flow.cell_visits(_single_use(spark, data_dir).halls_log))


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.order_routes(flow.cell_visits(_single_use(spark, data_dir).halls_log))


def waiting_orders(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Open orders that nobody works on at ``now``, by default the midnight that ends the feed's day."""
    m = _single_use(spark, data_dir)
    now = F.lit(str(now or m.as_of + dt.timedelta(days=1))).cast("timestamp_ntz")
    visits = materialize(flow.cell_visits(m.halls_log), "waiting_orders")
    orders = planning.open_orders(m.latest_orders).select(F.col("NUMERO").alias("order_id"))
    return flow.waiting_orders(orders, visits, flow.cell_handoffs(visits), now)


def cell_backlog_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each work cell gets through its open orders, and which miss their delivery date."""
    m = ShopFloorModels(spark, data_dir)
    return planning.cell_backlog_schedule(m.latest_orders, m.cycle, m.table("produtos"), cell_daily_output(spark, data_dir), m.as_of)


def delivery_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return planning.delivery_load_plan(m.latest_orders, m.table("produtos"))


def late_entry_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _single_use(spark, data_dir)
    return planning.late_entry_nowcast(m.work_log, m.as_of, FLOOR_UTC_OFFSET)

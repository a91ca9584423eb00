"""The daily ERP order load and the model refresh that follows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.operators import calendar, erp, marts, staging
from floorline.operators.quality import DataTest, run_data_tests
from floorline.plans.models import ShopFloorModels
from floorline.plans.worklog_jobs import WORK_LOG
from floorline.sources.sinks import publish_models, truncate_and_load
from floorline.sources.store import TableStore

LANDED_ORDERS = "orders"
STAGED_ORDERS = "orders_staged"

# The job runs daily at midnight, local time of the shop floor.
SCHEDULE_CRON = "0 0 * * *"
SCHEDULE_TIME_ZONE = "America/Sao_Paulo"


def erp_orders_load(models: ShopFloorModels, store: TableStore) -> str:
    """Extract eligible order lines with their active products and truncate-and-load them.

    The extract is staged first, in its own stored version, so a failing
    extract never empties the landed table. Then the landed table is emptied
    and loaded from the staged rows, keeping its schema. An empty extract
    empties the landed table. Returns the landed table's new path.
    """
    staged_path = store.write(STAGED_ORDERS, models.orders_extract)
    staged = store.spark.read.parquet(staged_path)
    return truncate_and_load(staged, store, LANDED_ORDERS)


DATE_DIMENSION = "date_dimension"
DATA_TESTS = (
    DataTest(WORK_LOG, "order_id", "not_null"),
    DataTest(WORK_LOG, "order_id", "unique"),
    DataTest(WORK_LOG, "quantity", "accepted_values", (0, 1, 2, 3, 4, 5)),
    DataTest(DATE_DIMENSION, "date_day", "not_null"),
    DataTest(DATE_DIMENSION, "date_day", "unique"),
)


def publish_date_dimension(spark: SparkSession, as_of, store: TableStore) -> str:
    """Store the date dimension up to ``as_of`` as one table and return its path."""
    return store.write(DATE_DIMENSION, calendar.date_dimension(calendar.date_spine(spark, as_of)).coalesce(1))


def data_test_report(store: TableStore) -> DataFrame:
    """Run every declared data test on the published tables."""
    return run_data_tests(DATA_TESTS, {model: store.read(model) for model in {test.model for test in DATA_TESTS}})


def refresh_models(spark: SparkSession, models: ShopFloorModels, store: TableStore) -> DataFrame:
    """Reload ERP orders, rebuild every model over the stored work log and publish them.

    Staging and intermediate models become temporary views; the marts are
    written as tables and the views read them. Intervals, the order
    dimension and the cycle time are stored once and reused by every mart.
    Returns one row per published model: model, kind, location and rows.
    """
    landed = spark.read.parquet(erp_orders_load(models, store))
    log = store.read(WORK_LOG)
    intervals_path = store.write("work_intervals", staging.work_intervals(log))
    latest = erp.latest_order_row(landed)
    orders_path = store.write("order_dimension", erp.order_dimension(latest))
    intervals = spark.read.parquet(intervals_path)
    orders = spark.read.parquet(orders_path)
    known = spark.read.parquet(store.write("known_order_intervals", staging.known_order_intervals(intervals, orders)))
    produced = marts.orders_produced(known, orders)
    cycle = spark.read.parquet(store.write("product_cycle_time", marts.product_cycle_time(produced)))
    as_of = models.as_of
    spine = calendar.date_spine(spark, as_of)
    today = marts.orders_today(known, orders, cycle, as_of)
    detail = marts.interval_plan_detail(known, orders, cycle)
    mart_models = {
        "orders_produced": produced,
        "current_order": marts.current_order(known, orders, as_of),
        "current_order_forecast": marts.current_order_forecast(known, orders, cycle, as_of),
        "orders_today": today,
        "quantity_today": marts.quantity_today(today),
        "daily_output_30d": marts.daily_output(known, as_of),
        "weekly_output": marts.weekly_output(known),
        "today_vs_average": marts.today_vs_average(known, as_of),
        "interval_plan_detail": detail,
        "actual_vs_planned": marts.actual_vs_planned(detail, as_of),
    }
    views = {"stg_work_log": log, "stg_orders": latest, "work_intervals": intervals,
             "order_dimension": orders, "known_order_intervals": known,
             "product_cycle_time": cycle,
             "calendar_days": calendar.calendar_days(spine), "calendar_weeks": calendar.calendar_weeks(spine),
             "calendar_iso_weeks": calendar.calendar_iso_weeks(spine),
             "calendar_periods": calendar.calendar_periods(spine),
             "calendar_prior_year": calendar.calendar_prior_year(spine)}
    date_dimension = publish_date_dimension(spark, as_of, store)
    views[DATE_DIMENSION] = spark.read.parquet(date_dimension)
    published = publish_models(views, store)
    published[DATE_DIMENSION] = date_dimension
    published.update(publish_models(mart_models, store, materialize=tuple(mart_models)))
    published["product_cycle_time"] = store.current_path("product_cycle_time")
    rows = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("model"),
                    F.lit("table" if location != "view" else "view").alias("kind"),
                    F.lit(location).alias("location"), "rows")
            for name, location in published.items()]
    summary = rows[0]
    for part in rows[1:]:
        summary = summary.unionByName(part)
    return summary

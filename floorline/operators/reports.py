"""Operational reports over orders and work intervals.

Aggregations reduce the intervals per order (or per day, cell, month)
before any join, so the join carries one row per group instead of every
interval, and the blanket order's many rows are combined map-side.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions.rounding import ratio_or_null
from floorline.functions.text import normalize_label, trailing_number
from floorline.operators.erp import parse_erp_date
from floorline.operators.marts import _date, _midnight, filter_by_completion


def order_progress(orders: DataFrame, known: DataFrame) -> DataFrame:
    """Per order of the dimension, worked or not: planned vs produced, hours, open intervals, activity."""
    closed = F.col("ended_at").isNotNull()
    per_order = known.groupBy("order_id").agg(
        F.sum(F.when(closed, F.col("quantity"))).alias("produced"),
        F.sum(F.when(closed, F.col("duration_seconds") / F.lit(3600.0))).alias("hours"),
        F.count(F.when(~closed, F.lit(1))).alias("open_intervals"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )
    joined = orders.select("order_id", "product_code", "planned_quantity").join(per_order, "order_id", "left")
    produced = F.coalesce(F.col("produced"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id", "product_code", "planned_quantity",
        produced.alias("produced"),
        (F.col("planned_quantity") - produced).alias("remaining"),
        F.coalesce(F.col("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.col("open_intervals"), F.lit(0)).cast("bigint").alias("open_intervals"),
        "first_start", "last_end",
    )


def orders_past_due(latest: DataFrame, as_of) -> DataFrame:
    """Orders whose delivery date is before ``as_of`` and that still have a positive balance."""
    due = parse_erp_date(F.col("DATA_ENTREGA"))
    day = _date(as_of)
    return (latest.select(F.col("NUMERO").cast("string").alias("order_id"),
                          F.col("CODIGO").alias("product_code"), due.alias("due_on"),
                          F.col("SALDO").alias("balance"))
            .where((F.col("due_on") < day) & (F.col("balance") > 0))
            .withColumn("days_late", F.datediff(day, F.col("due_on"))))


def order_lead_time(orders: DataFrame, known: DataFrame) -> DataFrame:
    """Days from issue to the first clock-in and to the last clock-out, per worked order."""
    per_order = (known.where(F.col("started_at").isNotNull()).groupBy("order_id")
                 .agg(F.min("started_at").alias("first_start"), F.max("ended_at").alias("last_end")))
    return (per_order.join(orders.select("order_id", "issued_on"), "order_id", "inner")
            .select("order_id", "issued_on", "first_start", "last_end",
                    F.datediff(F.to_date("first_start"), F.col("issued_on")).alias("days_to_start"),
                    F.datediff(F.to_date("last_end"), F.col("issued_on")).alias("days_to_last_end")))


def orders_without_work(orders: DataFrame, known: DataFrame) -> DataFrame:
    """Orders of the dimension with no work interval at all."""
    worked = known.select("order_id").distinct()
    return (orders.join(worked, "order_id", "left_anti")
            .select("order_id", "product_code", "planned_quantity", "issued_on"))


def work_without_order(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Order numbers on the clean work log that the order dimension does not know.

    The log is reduced to one row per order number before the anti join.
    """
    per_order = (log.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("entries"), F.sum("quantity").alias("quantity"),
                      F.sum("hours").alias("hours"), F.max("started_at").alias("last_start")))
    return per_order.join(orders.select("order_id"), "order_id", "left_anti")


def stale_open_entries(known: DataFrame, as_of) -> DataFrame:
    """Open intervals that started before midnight of ``as_of``: forgotten clock-outs."""
    day = _date(as_of)
    return (filter_by_completion(known, False).where(F.col("started_at") < _midnight(day))
            .select("order_id", "started_at", "quantity",
                    F.datediff(day, F.to_date("started_at")).alias("days_open")))


def open_work_forecast(known: DataFrame, orders: DataFrame, cycle: DataFrame) -> DataFrame:
    """Expected duration and finish time of every open interval from its product's cycle time."""
    open_now = filter_by_completion(known, False).where(F.col("started_at").isNotNull())
    o = orders.select("order_id", "product_code", "planned_quantity")
    c = cycle.select(F.col("product_code").alias("cycle_code"), "minutes_per_unit")
    expected = F.col("planned_quantity") * F.col("minutes_per_unit")
    return (open_now.join(o, "order_id", "inner")
            .join(c, F.col("product_code") == F.col("cycle_code"), "inner")
            .select("order_id", "product_code", "started_at", "planned_quantity",
                    expected.alias("expected_minutes"),
                    F.timestamp_add("SECOND", F.floor(expected * F.lit(60.0)).cast("bigint"),
                                    F.col("started_at")).alias("expected_end")))


def planner_cell_workload(order_lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, planned and outstanding units per work cell and order status."""
    return order_lines.groupBy("CELULA", "SITUACAO_ORDEM").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("NUMERO").alias("orders"),
        F.sum("QUANTIDADE").alias("planned"),
        F.sum("SALDO").alias("balance"),
    )


def cell_daily_output(log_with_cell: DataFrame) -> DataFrame:
    """Units, hours and entries per start date and work cell over closed entries.

    The cell is the number at the end of the free-typed cell label, so
    ``celula-3``, ``CELULA-3`` and ``Célula 3`` count together.
    """
    closed = log_with_cell.where(F.col("ended_at").isNotNull())
    return closed.groupBy(F.to_date("started_at").alias("day"),
                          trailing_number(F.col("Celula")).alias("cell")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
    )


def clock_out_type_output(log_with_labels: DataFrame) -> DataFrame:
    """Entries, units and hours per movement type, exit type and cell label, open entries included.

    Labels are upper-cased as typed; only the ``í`` of a movement type is
    folded first, so ``Saída`` and ``saida`` count together.
    """
    return log_with_labels.groupBy(
        normalize_label(F.col("TipoMovimento"), fold_accent=True).alias("movement_type"),
        normalize_label(F.col("TipoSaida")).alias("exit_type"), normalize_label(F.col("Celula")).alias("cell_label"),
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("quantity").alias("quantity"), F.sum("hours").alias("hours"))


def _month(c: str = "started_at"):
    return F.trunc(F.to_date(c), "month")


def product_line_monthly_output(produced: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, hours and intervals per product line and month of closed known intervals."""
    lines = orders.select("order_id", "product_line")
    return (produced.join(lines, "order_id", "inner")
            .groupBy("product_line", _month().alias("month"))
            .agg(F.sum("quantity").alias("quantity"), F.sum("duration_hours").alias("hours"),
                 F.count(F.lit(1)).alias("intervals")))


def product_monthly_cycle_time(produced: DataFrame) -> DataFrame:
    """Minutes per unit per product code and month (a ratio of monthly sums)."""
    agg = produced.groupBy("product_code", _month().alias("month")).agg(
        F.sum("quantity").alias("total_quantity"), F.sum("duration_hours").alias("total_hours"))
    return agg.withColumn("minutes_per_unit",
                          ratio_or_null(F.col("total_hours"), F.col("total_quantity")) * F.lit(60.0))


def top_products_by_month(produced: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` product codes by units finished in each month, ties by code.

    Reduced to one row per (month, product) first; the ranking window then
    holds one row per product of a month.
    """
    totals = (produced.where(F.col("product_code").isNotNull())
              .groupBy(_month().alias("month"), "product_code")
              .agg(F.sum("quantity").alias("quantity"))
              .where(F.col("quantity").isNotNull()))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("quantity").desc(),
                                                                   F.col("product_code").asc()))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int").alias("rank"), "product_code", "quantity"))


def hourly_output_profile(known: DataFrame) -> DataFrame:
    """Units, intervals and distinct days by weekday (Sunday = 1) and hour of clock-in."""
    closed = filter_by_completion(known, True)
    return closed.groupBy(F.dayofweek("started_at").alias("day_of_week"),
                          F.hour("started_at").alias("hour")).agg(
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("intervals"),
        F.countDistinct(F.to_date("started_at")).alias("days"),
    )


def double_entries(log: DataFrame) -> DataFrame:
    """Entries recorded more than once for the same order, start and end, with their item IDs."""
    key = ("order_id", "started_at", "ended_at")
    # Only repeated entries are gathered, not every entry.
    repeated = log.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        F.count(F.lit(1)).alias("items")).where(F.col("items") > 1)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return log.join(repeated, same).groupBy(*key, "items").agg(
        F.array_sort(F.collect_list("item_id")).alias("item_ids"))


def slow_intervals(detail: DataFrame, factor: float = 3.0) -> DataFrame:
    """Closed intervals that took more than ``factor`` times their planned minutes."""
    slow = detail.where(F.col("actual_minutes").isNotNull() & (F.col("quantity") > 0)
                        & (F.col("minutes_per_unit") > 0)
                        & (F.col("actual_minutes") > F.lit(factor) * F.col("expected_minutes")))
    return slow.select("order_id", "product_code", "started_at", "quantity", "actual_minutes",
                       "expected_minutes",
                       (F.col("actual_minutes") / F.col("expected_minutes")).alias("ratio"))


def daily_totals(known: DataFrame, as_of) -> DataFrame:
    """Units per start date up to ``as_of``; NULL quantities count as 0, NULL starts are skipped."""
    until = _midnight(F.date_add(_date(as_of), 1))
    return (known.where(F.col("started_at").isNotNull() & (F.col("started_at") < until))
            .groupBy(F.to_date("started_at").alias("day"))
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("quantity")))


def rolling_7day_output(known: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily units with a trailing ``days``-day total, every date from the first start to ``as_of``.

    The trailing total is a shuffle aggregation: each day's total is sent to
    itself and the following ``days - 1`` dates, then summed per date. No
    window over the whole series is needed.
    """
    day = _date(as_of)
    totals = daily_totals(known, as_of)
    spine = (totals.agg(F.min("day").alias("first"))
             .select(F.explode(F.when(F.col("first") <= day, F.sequence(F.col("first"), day))
                               .otherwise(F.array().cast("array<date>"))).alias("day")))
    shifted = (totals.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "day", "quantity")
               .select(F.date_add("day", F.col("k")).alias("day"), "quantity")
               .groupBy("day").agg(F.sum("quantity").alias("quantity_7d")))
    return (spine.join(totals, "day", "left").join(shifted, "day", "left")
            .select("day", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    F.coalesce("quantity_7d", F.lit(0)).cast("bigint").alias("quantity_7d")))


def output_year_over_year(known: DataFrame, as_of, lag_days: int = 364) -> DataFrame:
    """Daily units against the same weekday ``lag_days`` earlier (364 keeps the weekday)."""
    totals = daily_totals(known, as_of)
    prior = totals.select(F.date_add("day", lag_days).alias("day"),
                          F.col("quantity").alias("prior_quantity"))
    current = totals.where(F.col("quantity") != 0)
    joined = current.join(prior, "day", "left")
    prior_q = F.coalesce(F.col("prior_quantity"), F.lit(0)).cast("bigint")
    return joined.select(
        "day", "quantity", F.date_sub("day", lag_days).alias("prior_day"), prior_q.alias("prior_quantity"),
        ((ratio_or_null(F.col("quantity"), F.when(prior_q != 0, prior_q)) - F.lit(1.0)) * F.lit(100.0))
        .alias("change_pct"),
    )


def order_remaining_work(progress: DataFrame, orders: DataFrame, cycle: DataFrame) -> DataFrame:
    """Hours of work left per unfinished order: remaining units x the product's minutes per unit.

    Orders with units still to make (remaining > 0), joined to the cycle
    time of their own product code and reference (a NULL reference matches
    the NULL-reference cycle row); orders whose product has no cycle time
    keep a NULL estimate.
    """
    open_orders = (progress.where(F.col("remaining") > 0)
                   .join(orders.select("order_id", "product_ref"), "order_id", "inner"))
    c = cycle.select(F.col("product_code").alias("c_code"), F.col("product_ref").alias("c_ref"),
                     "minutes_per_unit")
    joined = open_orders.join(c, (F.col("product_code") == F.col("c_code"))
                              & F.col("product_ref").eqNullSafe(F.col("c_ref")), "left")
    return joined.select("order_id", "product_code", "planned_quantity", "produced", "remaining",
                         "minutes_per_unit",
                         (F.col("remaining") * F.col("minutes_per_unit") / F.lit(60.0))
                         .alias("expected_hours"))

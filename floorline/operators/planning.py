"""Plans for the open order book, and estimates that the plans rest on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions.parsing import local_date_of_instant, parse_utc_instant
from floorline.functions.text import trailing_number
from floorline.operators.erp import parse_erp_date, planner_to_cell
from floorline.operators.running import running_total


def open_orders(latest: DataFrame) -> DataFrame:
    """Staged orders with a balance to make."""
    return latest.where(F.col("SALDO") > 0)


def cell_backlog_schedule(latest: DataFrame, cycle: DataFrame, products: DataFrame, cell_output: DataFrame, as_of,
                          capacity_days: int = 30) -> DataFrame:
    """When each work cell gets through its open orders, taken by due date, and which will be late.

    ``queue_hours`` is the work of the cell's orders up to this one; orders
    without a due date come last, and equal dates go by order number as text.
    A cell's capacity is its mean daily hours over the ``capacity_days`` before
    ``as_of``; without any, ``days_needed`` and ``late`` are NULL. Orders whose
    product has no cycle time have no row.
    """
    today = F.lit(str(as_of)).cast("date")
    per_unit = cycle.where("minutes_per_unit > 0").select(F.col("product_code").alias("CODIGO"), "minutes_per_unit")
    cell = products.select(F.col("Codigo").alias("CODIGO"), trailing_number(planner_to_cell(F.col("Planejador"))).alias("cell"))
    work = open_orders(latest).join(per_unit, "CODIGO").join(cell, "CODIGO").select(
        F.col("NUMERO").alias("order_id"), "cell", parse_erp_date(F.col("DATA_ENTREGA")).alias("due_on"),
        (F.col("SALDO") * F.col("minutes_per_unit") / 60).alias("hours_left"))
    queue = running_total(work, "cell", [F.asc_nulls_last("due_on"), F.col("order_id")], "hours_left", "queue_hours")
    recent = cell_output.where((F.col("day") < today) & (F.col("day") >= F.date_sub(today, capacity_days)))
    capacity = recent.groupBy("cell").agg((F.sum("hours") / capacity_days).alias("capacity")).where("capacity > 0")
    planned = queue.join(capacity, "cell", "left").withColumn("days_needed", F.col("queue_hours") / F.col("capacity"))
    return planned.select("order_id", "cell", "due_on", "hours_left", "queue_hours", "days_needed",
                          (F.col("days_needed") > F.datediff("due_on", today)).alias("late"))


def delivery_load_plan(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Cartons, volume and weight of the open orders by delivery week (from Monday).

    Orders without a date form a week of their own. An order with an unknown
    carton size, volume or weight counts as ``unmeasured`` and adds what is known.
    """
    size = products.select(F.col("Codigo").alias("CODIGO"), "Produtos_Volume", "Altura", "Largura", "Comprimento", "Peso_Bruto")
    cartons = F.when(F.col("Produtos_Volume") > 0, F.ceil(F.col("SALDO") / F.col("Produtos_Volume")))
    orders = open_orders(latest).join(size, "CODIGO").select(
        F.trunc(parse_erp_date(F.col("DATA_ENTREGA")), "week").alias("week_start"), cartons.alias("cartons"),
        (cartons * F.col("Altura") * F.col("Largura") * F.col("Comprimento") / 1_000_000).alias("volume"),
        (cartons * F.col("Peso_Bruto")).alias("weight"))
    return orders.groupBy("week_start").agg(
        F.count("*").alias("orders"), F.sum("cartons").alias("cartons"), F.sum("volume").alias("volume_m3"),
        F.sum("weight").alias("weight_kg"),
        F.count_if(F.col("cartons").isNull() | F.col("volume").isNull() | F.col("weight").isNull()).alias("unmeasured"))


def forecast_accuracy(cell_output: DataFrame, as_of, half_life_weeks: float = 4.0) -> DataFrame:
    """Each past week's forecast per work cell and day against what was made.

    The forecast is that of ``forecast_daily_output`` at the week's start: the
    mean output on the same weekday, idle days as zero, a week weighing half as
    much as one ``half_life_weeks`` later. A running, fading sum gives those of
    all weeks in one pass over the cell's days, so later entries can't change
    an earlier forecast. Covers every Monday to Sunday that ended before
    ``as_of`` and had any output; a cell takes part from the week after its
    first output. ``cell_output`` has one row per cell and day, so what a task
    gets grows with the calendar, not with the entries.
    """
    fade = 0.5 ** (1 / half_life_weeks)
    today = F.lit(str(as_of)).cast("date")
    daily = cell_output.where("day is not null and cell is not null").select(
        "cell", F.unix_date("day").alias("day"), F.coalesce("quantity", F.lit(0.0)).alias("quantity"))
    monday = F.unix_date(F.trunc(F.date_from_unix_date("day"), "week"))
    weeks = daily.select(monday.alias("week")).distinct().where(F.col("week") + 6 < F.unix_date(today))
    weeks = weeks.agg(F.sort_array(F.collect_list("week")).alias("weeks"))

    def backtest(rows: pd.DataFrame) -> pd.DataFrame:
        made, weeks = dict(zip(rows["day"], rows["quantity"])), [int(week) for week in rows["weeks"].iloc[0]]
        first, result = min(made), []
        for weekday in range(7):
            total, at = 0.0, None  # the fading sum, and the week that it stands at
            past = iter(sorted(day for day in made if weeks and (day - weeks[0]) % 7 == weekday))
            ahead = next(past, None)
            for week in weeks:
                day = week + weekday
                while ahead is not None and ahead < week:
                    total = made[ahead] + (total * fade ** ((ahead - at) // 7) if at is not None else 0.0)
                    at, ahead = ahead, next(past, None)
                if first < week:
                    known = (day - first) // 7  # weekdays since the cell's first output
                    weight = (1 - fade ** known) / (1 - fade)
                    units = total * fade ** ((day - at) // 7 - 1) / weight if at is not None else 0.0
                    result.append((day, int(rows["cell"].iloc[0]), week, max(units, 0.0), made.get(day, 0.0)))
        return pd.DataFrame(result, columns=["day", "cell", "week", "forecast", "actual"])

    tested = daily.join(F.broadcast(weeks)).groupBy("cell").applyInPandas(
        backtest, "day int, cell int, week int, forecast double, actual double")
    return tested.select(F.date_from_unix_date("day").alias("day"), "cell", F.date_from_unix_date("week").alias("week_start"),
                         "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error"))


def late_entry_nowcast(log: DataFrame, as_of, utc_offset_hours: int) -> DataFrame:
    """Each start date's units so far and those to expect once all late entries are in.

    How much days have grown from one day after their work to the next, over
    all dates old enough to tell, is applied to the dates that still have that
    growth ahead. Entries without a readable creation time, or from after
    ``as_of``, are left out.
    """
    today = F.lit(str(as_of)).cast("date")
    created = local_date_of_instant(parse_utc_instant(F.col("created")), utc_offset_hours)
    entries = (log.where("quantity is not null and started_at is not null")
               .select(F.to_date("started_at").alias("day"), created.alias("created_on"), "quantity")
               .where((F.col("created_on") <= today) & (F.col("day") <= today)))
    # One row per date and delay: from here on everything grows with the calendar alone.
    daily = entries.groupBy("day", F.greatest(F.datediff("created_on", "day"), F.lit(0)).alias("delay")).agg(
        F.sum("quantity").alias("units"))
    age = F.datediff(today, F.col("day"))
    longest = daily.agg(F.max("delay").alias("longest"))
    steps = longest.select(F.explode(F.expr("if(longest >= 1, sequence(1, longest), array())")).alias("k"))
    growth = (steps.join(daily.withColumn("age", age), (F.col("delay") <= F.col("k")) & (F.col("age") >= F.col("k")), "left")
              .groupBy("k").agg(F.sum("units").alias("after"), F.sum(F.when(F.col("delay") < F.col("k"), F.col("units"))).alias("before"))
              .select("k", F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth")))
    days = daily.groupBy("day").agg(F.sum("units").alias("reported")).withColumn("age", age)
    return (days.join(growth, F.col("k") > F.col("age"), "left").groupBy("day", "reported")
            .agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("grown"))
            .select("day", "reported", (F.col("reported") * F.col("grown")).alias("expected")))

"""How orders move through the work cells: handoffs, routes and waits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions.text import trailing_number
from floorline.operators.robust import exact_medians
from floorline.operators.running import running_total


def cell_visits(log_with_cell: DataFrame) -> DataFrame:
    """``order_id, cell, started_at, ended_at`` of the entries that name all of the first three; open ones stay."""
    return (log_with_cell.select("order_id", trailing_number(F.col("Celula")).alias("cell"), "started_at", "ended_at")
            .where("order_id is not null and cell is not null and started_at is not null"))


def cell_handoffs(visits: DataFrame) -> DataFrame:
    """Consecutive visits of an order in different cells, with the seconds between them.

    Visits follow each other by start, end (open ones last) and cell. ``gap_seconds``
    is negative where they overlap and NULL where the first one is open. An
    entry recorded twice lies next to its copy and changes nothing.

    An order's visits are searched day by day, so that a blanket order spreads
    over many tasks. What lies between its days is found from the first and
    last visit of each.
    """
    visit = F.struct("started_at", F.col("ended_at").isNull().alias("open"), "ended_at", "cell")
    placed = visits.select("order_id", F.to_date("started_at").alias("day"), visit.alias("visit"))
    within = placed.select("order_id", F.col("visit").alias("left"), F.lead("visit").over(
        Window.partitionBy("order_id", "day").orderBy("visit")).alias("arrived"))
    days = placed.groupBy("order_id", "day").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    between = days.select("order_id", F.col("last").alias("left"), F.lead("first").over(
        Window.partitionBy("order_id").orderBy("day")).alias("arrived"))
    return within.unionByName(between).where("left.cell <> arrived.cell").select(
        "order_id", F.col("left.cell").alias("from_cell"), F.col("arrived.cell").alias("to_cell"),
        F.col("left.ended_at").alias("left_at"), F.col("arrived.started_at").alias("arrived_at"),
        F.timestamp_diff("SECOND", F.col("left.ended_at"), F.col("arrived.started_at")).alias("gap_seconds"))


def order_routes(visits: DataFrame) -> DataFrame:
    """Routes through the cells, how many orders took each and the median days that they needed.

    A route lists an order's cells by their first visit, the lower number first
    if two begin together; later returns don't show. The days run from the
    order's first start to its last end; orders without an end don't count in
    the median.
    """
    cells = visits.groupBy("order_id", "cell").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    # One entry per cell, so an order's list is short however many visits it has.
    orders = cells.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "cell"))).alias("cells"),
        (F.timestamp_diff("SECOND", F.min("first"), F.max("last")) / F.lit(86400.0)).alias("days"),
    ).select("order_id", F.array_join(F.col("cells.cell").cast("array<string>"), ">").alias("route"), "days")
    medians = exact_medians(orders.where("days is not null").withColumn("_id", F.monotonically_increasing_id()), "route", "days")
    return (orders.groupBy("route").agg(F.count("*").alias("orders")).join(medians, "route", "left")
            .select("route", "orders", F.col("median").alias("median_days")))


def waiting_orders(open_orders: DataFrame, visits: DataFrame, handoffs: DataFrame, now: Column,
                   forgotten_after_hours: int = 24) -> DataFrame:
    """Open orders that nobody works on: where they lie, since when, and how unusual that is.

    An order clocked in less than ``forgotten_after_hours`` ago is being worked
    on; older open visits are forgotten clock-outs. The others lie in the cell
    of their latest end. ``longer_than`` is the share of all waits after that
    cell, before the order came to another one, that were shorter.
    ``open_orders`` has ``order_id``.
    """
    busy = F.col("ended_at").isNull() & (F.timestamp_diff("SECOND", F.col("started_at"), now) < forgotten_after_hours * 3600)
    last = F.max(F.when(F.col("ended_at").isNotNull(), F.struct("ended_at", "started_at", "cell")))
    state = visits.groupBy("order_id").agg(F.max(busy).alias("busy"), last.alias("last"))
    waits = (open_orders.join(state, "order_id").where(~F.col("busy") & F.col("last").isNotNull())
             .select("order_id", F.col("last.cell").alias("cell"), F.col("last.ended_at").alias("waiting_since"),
                     F.timestamp_diff("SECOND", F.col("last.ended_at"), now).alias("seconds")))
    known = handoffs.where("gap_seconds >= 0").select(F.col("from_cell").alias("cell"), F.col("gap_seconds").alias("seconds"))
    # Each wait meets the known ones in one order of length, equal ones behind it.
    ranked = running_total(waits.withColumn("is_known", F.lit(0)).unionByName(known.withColumn("is_known", F.lit(1)), True),
                           "cell", [F.col("seconds"), F.col("is_known"), F.col("order_id")], "is_known", "shorter")
    totals = known.groupBy("cell").agg(F.count("*").alias("total"))
    return ranked.where("is_known = 0").join(totals, "cell", "left").select(
        "order_id", "cell", "waiting_since", F.col("seconds").alias("waiting_seconds"),
        (F.col("shorter") / F.col("total")).alias("longer_than"))

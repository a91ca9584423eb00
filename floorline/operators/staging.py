"""Typed work intervals and the intervals of known orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVAL_KEY = ("order_id", "started_at", "ended_at")


def type_work_log(log: DataFrame) -> DataFrame:
    """Typed rows: quantity rounded half to even, duration in whole seconds."""
    return log.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("started_at"),
        F.col("ended_at"),
        F.bround(F.col("quantity"), 0).cast("bigint").alias("quantity"),
        F.round(F.col("hours") * F.lit(3600.0)).cast("bigint").alias("duration_seconds"),
    )


def merge_work_intervals(typed: DataFrame) -> DataFrame:
    """One row per (order_id, started_at, ended_at), NULLs grouping together.

    Quantities and durations are summed, so an entry recorded twice under two
    item IDs counts twice in both. A sum over only NULLs stays NULL. The key
    includes the start time, so even the blanket order's rows spread over
    many reducers; partial aggregation runs before the shuffle.
    """
    return typed.groupBy(*INTERVAL_KEY).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("duration_seconds").alias("duration_seconds"),
    )


def work_intervals(clean_log: DataFrame) -> DataFrame:
    """Clean work log -> typed, merged work intervals."""
    return merge_work_intervals(type_work_log(clean_log))


def known_order_intervals(intervals: DataFrame, orders: DataFrame) -> DataFrame:
    """Intervals whose order_id equals, as text, an order of the order dimension.

    A left semi join: each interval is kept once and a NULL order never
    matches. The order dimension is broadcast by AQE when small enough; when
    it is shuffled instead, the blanket order's skewed partition is split.
    """
    return intervals.join(orders.select("order_id").where(F.col("order_id").isNotNull()),
                          "order_id", "left_semi")

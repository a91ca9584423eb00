"""Sketch-based and single-pass summaries.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which aggregate
map-side and merge per group, so a hot order or product never needs its
rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_distinct_orders(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per start date: exact row count and a HyperLogLog estimate of distinct order numbers."""
    return (log.where(F.col("started_at").isNotNull())
            .groupBy(F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.approx_count_distinct("order_id", relative_sd).alias("distinct_orders")))


def approx_cycle_time_quantiles(produced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: intervals and estimated median and 90th percentile of minutes per unit.

    Over rows with positive quantity and duration; each estimate is a value
    of the product's own rows whose rank is within ``1 / accuracy`` of the
    row count of the exact rank.
    """
    rows = (produced.where((F.col("quantity") > 0) & (F.col("duration_hours") > 0))
            .select("product_code",
                    (F.col("duration_hours") * F.lit(60.0) / F.col("quantity")).alias("m")))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return (rows.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("intervals"), q.alias("_q"))
            .select("product_code", "intervals", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_orders(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Orders holding at least ``share`` of all work-log rows, with their row counts.

    One scan: a hash aggregate with map-side partial counts gives exact
    counts per order, and the total is the sum of those counts (NULL order
    numbers included), so no second pass over the log is needed. Exact
    counts meet any error bound an estimate would have to.
    """
    counts = log.groupBy("order_id").agg(F.count(F.lit(1)).alias("entries_estimate"))
    total = counts.agg(F.sum("entries_estimate").alias("_total"))
    return (counts.where(F.col("order_id").isNotNull())
            .join(F.broadcast(total), F.col("entries_estimate") >= F.lit(share) * F.col("_total"), "inner")
            .select("order_id", F.col("entries_estimate").cast("bigint").alias("entries_estimate")))

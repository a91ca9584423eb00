"""Interval analytics per order: merged busy spans and peak concurrency.

Both are sweeps over clock-in (+1) and clock-out (-1) events in time order.
A per-order window would put every event of an order in one task, and one
blanket order can hold a large share of all entries. The running count is
therefore computed in two levels (:func:`running_total`): events are grouped
into (order, hour) buckets; a window over the buckets of an order (a few per
hour of activity) gives each bucket its starting offset, and a window over
the events of one bucket adds the local running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_UNIT = "hour"


def running_total(events: DataFrame, key: str, order_by: list[Column], value: str,
                  bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``key`` in ``order_by`` order, inclusive.

    ``bucket`` must be non-decreasing in ``order_by`` order within a key. Each
    window holds the events of one (key, bucket) or the buckets of one key,
    never all events of a key.
    """
    tagged = events.withColumn("_bucket", bucket)
    per_bucket = tagged.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket",
                                F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (tagged.join(offsets, [key, "_bucket"], "inner")
            .withColumn(out, F.col("_offset") + F.sum(value).over(within))
            .drop("_offset"))


def _events(log: DataFrame) -> DataFrame:
    """Clock-in and clock-out events of closed entries with a positive length."""
    valid = log.where(F.col("order_id").isNotNull() & (F.col("ended_at") > F.col("started_at")))
    return valid.select(
        "order_id",
        F.explode(F.array(
            F.struct(F.col("started_at").alias("at"), F.lit(1).alias("delta")),
            F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("delta")),
        )).alias("e"),
    ).select("order_id", "e.at", "e.delta")


def order_peak_concurrency(log: DataFrame) -> DataFrame:
    """Per order: intervals, the most half-open intervals overlapping at one instant, and its earliest time.

    At one instant clock-outs are applied before clock-ins, since an interval
    does not contain its end.
    """
    events = _events(log)
    counted = running_total(events, "order_id", [F.col("at"), F.col("delta")], "delta",
                            F.date_trunc(BUCKET_UNIT, F.col("at")), "running")
    return counted.groupBy("order_id").agg(
        F.sum(F.when(F.col("delta") == 1, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("intervals"),
        F.max("running").cast("bigint").alias("peak"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("peak_at"),
    )


def order_busy_spans(log: DataFrame) -> DataFrame:
    """Per order, maximal spans of continuous work; overlapping or touching intervals merge.

    At one instant clock-ins are applied before clock-outs, so an interval
    starting exactly when another ends continues its span. A span opens at a
    clock-in that lifts the count from 0 and closes at the clock-out that
    brings it back to 0; numbering the openings gives each event its span.
    """
    events = _events(log)
    order = [F.col("at"), F.col("delta").desc()]
    bucket = F.date_trunc(BUCKET_UNIT, F.col("at"))
    counted = running_total(events, "order_id", order, "delta", bucket, "running")
    opens = counted.withColumn("_opens", ((F.col("delta") == 1) & (F.col("running") == 1)).cast("int"))
    # Events tied on time and kind were counted in some order; their distinct
    # running counts (rising for clock-ins, falling for clock-outs) restore it.
    replay = order + [F.col("running") * F.col("delta")]
    numbered = running_total(opens.drop("_bucket"), "order_id", replay, "_opens", bucket, "span")
    return (numbered.groupBy("order_id", "span").agg(
        F.min("at").alias("span_start"),
        F.max("at").alias("span_end"),
        F.sum(F.when(F.col("delta") == 1, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("items"))
        .select("order_id", "span_start", "span_end", "items",
                F.timestamp_diff("SECOND", F.col("span_start"), F.col("span_end")).alias("busy_seconds")))

"""The work log over time: every revision of an item with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions.parsing import parse_utc_instant
from floorline.operators.cleaning import judge_items, revision_order
from floorline.sources.worklog import LIST_FIELDS


def revision_history(revisions: DataFrame) -> DataFrame:
    """One row per item and ``Modified``, valid until the item's next revision.

    ``valid_to`` is NULL for the revision that still holds. ``in_log`` tells
    whether the clean work log keeps the revision; the parsed fields are given
    either way, ``hours`` only if it does. Of several revisions with the same
    ``Modified``, the one that wins in the log stands for all. Revisions take
    their place by ``Modified``, so late deliveries, repeated pages and the
    order of arrival don't matter. Those without an ID or a readable
    ``Modified`` have no place and are left out. Rows move once, by item.
    """
    placed = (revisions.where(F.col("ID").isNotNull())
              .select("ID", parse_utc_instant(F.col("Modified")).alias("valid_from"), revision_order(revisions).alias("_rank"))
              .where(F.col("valid_from").isNotNull()).repartition("ID"))
    winners = placed.groupBy("ID", "valid_from").agg(F.max("_rank").alias("_best"))
    periods = winners.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("ID").orderBy("valid_from")))
    items = periods.select("valid_from", "valid_to", *[
        F.col("_best")[f"f_{i:02d}"].alias(name) for i, name in enumerate(LIST_FIELDS)])
    return judge_items(items, ("valid_from", "valid_to")).select(
        "item_id", "valid_from", "valid_to", "in_log", "order_id", "quantity", "started_at", "ended_at", "hours")


def log_at(history: DataFrame, instant) -> DataFrame:
    """The work log as it stood at ``instant`` (a timestamp), one row per item."""
    at = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held & F.col("in_log")).drop("in_log", "valid_to").withColumnRenamed("valid_from", "modified")


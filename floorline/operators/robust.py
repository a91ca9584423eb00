"""Cycle time per product after iterative trimming around the median.

Each round takes the exact median of every product's kept minutes-per-unit
values, drops values below ``median / factor`` or above ``median * factor``
and repeats until a round drops nothing. The median is exact and computed
without gathering a product's values in one task: the kept rows are range
partitioned and sorted on (product, value), each row gets its global
position from per-partition counts, and the middle positions of each
product are looked up by an equi-join. The positioned rows and each round's
state are written as tables in the shared folder, which fixes the sampled
partitioning and the generated ids and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its low 33 bits


def _with_positions(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in (key, value, _id) order."""
    ordered = (rows.repartitionByRange(key, value, "_id")
               .sortWithinPartitions(key, value, "_id")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    ordered = materialize(ordered, "robust/positions")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total over partitions is tiny.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset"))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count)."""
    placed = _with_positions(rows, key, value)
    bounds = placed.groupBy(key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lower = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("bigint")
    upper = (F.col("_first") + F.floor(F.col("_n") / 2)).cast("bigint")
    middles = bounds.select(key, F.explode(F.array_distinct(F.array(lower, upper))).alias("_pos"))
    picked = placed.select("_pos", value).join(middles, "_pos", "inner")
    return picked.groupBy(key).agg(F.avg(value).alias("median"))


def robust_cycle_time(produced: DataFrame, factor: float = 3.0) -> DataFrame:
    """Per product: rounds, kept and dropped rows and minutes per unit of the kept rows.

    A product is settled by the first round that drops none of its rows; only
    the rows of the others go on. Each round drops a row of every product that
    goes on, so the rounds end. With a factor of 2 or more, a middle value
    always stays.
    """
    if factor < 2:
        raise ValueError("the factor must be 2 at least")
    rows = materialize(
        produced.where((F.col("quantity") > 0) & (F.col("duration_hours") > 0))
        .select("product_code", "quantity", "duration_hours",
                (F.col("duration_hours") * F.lit(60.0) / F.col("quantity")).alias("m"))
        .withColumn("_id", F.monotonically_increasing_id()), "robust/rows")
    same_product = F.col("product_code").eqNullSafe(F.col("_product"))
    unsettled, settled, round_number = rows, None, 0
    while True:
        round_number += 1
        medians = exact_medians(unsettled.select("product_code", "m", "_id"), "product_code", "m")
        outside = (F.col("m") < F.col("median") / F.lit(factor)) | (F.col("m") > F.col("median") * F.lit(factor))
        judged = materialize(
            unsettled.join(medians.withColumnRenamed("product_code", "_product"), same_product, "left")
            .select(*rows.columns, F.coalesce(outside, F.lit(False)).alias("_outside")), "robust/judged")
        products = materialize(judged.groupBy("product_code").agg(
            F.max("_outside").alias("_again"), F.count(F.lit(1)).alias("kept"),
            (F.sum("duration_hours") * F.lit(60.0) / F.sum("quantity")).alias("minutes_per_unit")), "robust/products")
        done = products.where(~F.col("_again")).withColumn("rounds", F.lit(round_number)).drop("_again")
        settled = done if settled is None else settled.unionByName(done)
        again = products.where("_again").select(F.col("product_code").alias("_product"))
        if again.isEmpty():
            break
        unsettled = judged.where(~F.col("_outside")).drop("_outside").join(again, same_product, "left_semi")
    started = rows.groupBy(F.col("product_code").alias("_product")).agg(F.count(F.lit(1)).alias("_rows"))
    return settled.join(started, same_product).select(
        "product_code", "rounds", "kept", (F.col("_rows") - F.col("kept")).alias("dropped"), "minutes_per_unit")

"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.session import materialize


def running_total(rows: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row in its group's ``order``.

    Rows are range partitioned on group and order, so a large group spreads
    over many tasks. Each task sums its own rows; what lies before them in
    their group is one number per task and group. ``order`` should leave no
    ties. The partitioned rows are written once, which fixes the sampled range
    borders.
    """
    parted = materialize(rows.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()), "running")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("_part", group).agg(F.sum(value).alias("_sum"))
               .select(F.col("_part").alias("_in"), F.col(group).alias("_group"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    own = F.sum(value).over(Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (parted.withColumn("_own", own)
            .join(offsets, (F.col("_part") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_before") + F.col("_own")).select(*rows.columns, name))

"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.llm.batches import read_table
from floorline.session import materialize


def rendezvous_shard(key, weights: Sequence[float]):
    """The shard in which ``key`` draws the smallest weighted lot.

    Each (key, shard) pair has a fixed uniform draw u; the lot is
    ``-ln(u) / weight``, so a shard wins in proportion to its weight. A further
    shard adds one lot and changes no other: records move only into it. A null
    key is a key like any other.
    """
    lots = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("weights must be positive")
        # 53 bits of the hash, moved off zero, make the draw.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        draw = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        lots.append(F.struct((-F.ln(draw) / F.lit(float(weight))).alias("lot"), F.lit(shard).alias("shard")))
    return (F.least(*lots) if len(lots) > 1 else lots[0])["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot``, gapless from 0 in each shard.

    Rows with equal keys, repeated rows included, share a shard and take slots
    of their own. Slots follow the input's partitions: each is numbered by
    itself and starts after the rows of earlier ones, so no task sorts a whole
    shard. ``df`` should carry only the columns to return; it is stored once.
    """
    placed = materialize(
        df.withColumns({
            "shard": rendezvous_shard(F.col(key), weights),
            "grown_shard": rendezvous_shard(F.col(key), [*weights, added_weight]),
            "_row": F.monotonically_increasing_id(),
        }), "shards")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    starts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).withColumn(
        "_start", F.sum("_rows").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_rows"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return (placed.withColumn("_within", within).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_within"))
            .drop("_row", "_part", "_rows", "_start", "_within"))


def document_shards(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document over equal shards, keyed by ``doc_id``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.col("grown_shard").cast("int"))

"""Find documents that contain passages of benchmark items: a prefix-filtered containment join."""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.llm.batches import free_name, read_table
from floorline.session import materialize

WINDOW_WORDS = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows (about 0.3 kB each) that are broadcast at once; more are joined in blocks of this size.
BLOCK_WINDOWS = 50_000


def words(text):
    """Lower-cased words (A-Z only) of a text column; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, NOT_WORD), "")


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``size`` words of each item; a shorter item that has words is one window."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), F.lit(size)).alias("window")).distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: ``row, doc_id, n_words, n_hit, items`` (sorted ids of items with occurring windows).

    An exact occurrence contains each word of its window, so a prefix of one
    word is enough to find it: the window's rarest in ``documents``. Where that
    word occurs, its offset bounds the position, and the words around it are
    compared in full. Null texts have no words; items without an id count as
    one with an empty id.
    """
    spark = documents.sparkSession
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                        words(F.col("text")).alias("words")), "decontamination")
    windows = item_windows(benchmark, size)
    tokens = windows.select("item", "window", F.posexplode("window").alias("offset", "word"))
    frequency = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # A word that no document has rules its window out.
    rarity = tokens.select("word").distinct().join(frequency, "word", "left").fillna(0, ["n"])
    anchors = materialize(
        tokens.join(rarity, "word").groupBy("item", "window")
        .agg(F.min(F.struct("n", "offset", "word")).alias("rarest")).where("rarest.n > 0")
        .select("item", "window", "rarest.word", "rarest.offset"), "decontamination")
    blocks = max(1, math.ceil(anchors.count() / BLOCK_WINDOWS))
    placed = rows.select("row", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    found = None
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("item", "window"), F.lit(blocks)) == block)
        hits = placed.join(F.broadcast(part.withColumnRenamed("word", "anchor")), (F.col("word") == F.col("anchor"))
                           & (start >= 0) & (start + F.size("window") <= F.size("words"))
                           & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                           ).select("row", "item", start.alias("start"), (start + F.size("window")).alias("end"))
        found = hits if found is None else found.unionAll(hits)
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end", "item")
                               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    hit = found.withColumn("fresh", fresh).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words")).join(hit, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``documents`` that hold no window of an item."""
    row = free_name(documents, "_row")
    found = find_contamination(documents, benchmark).where("n_hit > 0").select(F.col("row").alias(row))
    return documents.withColumn(row, F.monotonically_increasing_id()).join(found, row, "left_anti").drop(row)


def document_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

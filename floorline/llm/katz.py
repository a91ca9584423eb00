"""Katz backoff language model over word pairs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_stream, read_table
from floorline.llm.hashing import WordHashes, lower_words
from floorline.session import new_run_dir

# Counts up to this one are discounted; higher ones are taken as reliable.
RELIABLE_COUNT = 5
HELD_OUT_REMAINDER, FOLDS = 2, 7
START, END = b" start", b" end"  # no word holds a space
DOCUMENTS_AT_ONCE = 500


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training; one without an id trains."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT_REMAINDER


def word_pairs(df: DataFrame) -> DataFrame:
    """``row, previous, word, n, trains``: each text's distinct pairs of word hashes with their counts.

    A text opens with a start mark, which is only ever a context, and closes
    with an end token; an empty or null text has the end token alone.
    """
    def convert(batches: Iterator[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        start, end = (np.array([hashes[mark]], "u8") for mark in (START, END))
        for batch in batches:
            for at in range(0, len(batch["row"]), DOCUMENTS_AT_ONCE):
                part = slice(at, at + DOCUMENTS_AT_ONCE)
                chains = [np.concatenate([start, hashes.of(lower_words(text)), end]) for text in batch["text"][part]]
                pairs = []
                for chain in chains:
                    keys = chain[:-1] * np.uint64(0x9E3779B97F4A7C15) + chain[1:]
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    pairs.append((chain[first], chain[first + 1], n))
                sizes = [len(n) for _, _, n in pairs]
                previous, word, n = (np.concatenate(column) for column in zip(*pairs))
                yield {"row": np.repeat(batch["row"][part], sizes), "previous": previous.view("i8"),
                       "word": word.view("i8"), "n": n.astype("i4"),
                       "trains": np.repeat([not held_out(i) for i in batch["doc_id"][part]], sizes)}

    return map_stream(df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), convert,
                      "row long, previous long, word long, n int, trains boolean")


def good_turing(counts: dict[int, int], reliable: int = RELIABLE_COUNT) -> list[float]:
    """Katz's discount factor for counts 1 to ``reliable``, from how many items have each count.

    Where the counts of counts are too thin for a factor between 0 and 1, the
    item loses half an occurrence instead.
    """
    once = counts.get(1, 0)
    spare = (reliable + 1) * counts.get(reliable + 1, 0) / once if once else 1
    factors = []
    for r in range(1, reliable + 1):
        adjusted = (r + 1) * counts.get(r + 1, 0) / counts[r] / r if counts.get(r) else 0
        factor = (adjusted - spare) / (1 - spare) if spare < 1 else 0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def _discounted(count, factors: list[float]):
    """A count column times its factor."""
    return count * F.coalesce(F.element_at(F.array(*map(F.lit, factors)), F.when(
        count.between(1, len(factors)), count.cast("int"))), F.lit(1.0))


def _counts_of_counts(table: DataFrame) -> dict[int, int]:
    low = table.where(F.col("count").between(1, RELIABLE_COUNT + 1))
    return {r["count"]: r["items"] for r in low.groupBy("count").agg(F.count("*").alias("items")).collect()}


def train(pairs: DataFrame) -> tuple[DataFrame, int, int]:
    """Log probabilities of all pairs that occur, training tokens and distinct training words.

    The tables of counts lie in one folder partitioned by order. A word's own
    probability is its discounted share; what discounting frees is that of all
    unknown words together. A pair seen in training has its discounted share
    of its context; what that frees goes to the words not seen there, in
    proportion to their own probability, so each context sums to one.
    """
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "ngrams")
    count = F.sum(F.when(F.col("trains"), F.col("n")).otherwise(0)).alias("count")
    pairs.groupBy("previous", "word").agg(count).write.parquet(f"{folder}/order=2")
    seen = spark.read.parquet(f"{folder}/order=2")
    seen.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0").write.parquet(f"{folder}/order=1")
    words = spark.read.parquet(f"{folder}/order=1")

    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    single = good_turing(_counts_of_counts(words))
    kept = words.agg(F.sum(_discounted(F.col("count"), single))).first()[0] or 0.0
    unknown = max(1 - kept / max(tokens, 1), 1 / (tokens + 1))
    scale = (1 - unknown) / kept if kept else 0.0
    own = words.select("word", F.col("count").alias("word_count"),
                       (_discounted(F.col("count"), single) * scale).alias("own"))

    known = seen.join(own, "word", "left").fillna({"word_count": 0, "own": unknown})
    share = _discounted(F.col("count"), good_turing(_counts_of_counts(seen)))
    contexts = known.where("count > 0").groupBy("previous").agg(
        F.sum("count").alias("total"), F.sum(share).alias("shares"), F.sum("own").alias("covered"))
    # A context always leaves something to other words, even if all its counts are reliable.
    free = F.greatest(1 - F.col("shares") / F.col("total"), 1 / (F.col("total") + 1))
    contexts = contexts.select("previous", ((1 - free) / F.col("shares")).alias("per_share"),
                               (free / F.greatest(1 - F.col("covered"), F.lit(unknown))).alias("backoff"))
    chance = F.when(F.col("count") > 0, share * F.col("per_share")).otherwise(
        F.col("own") * F.coalesce("backoff", F.lit(1.0)))
    base = F.log10((F.col("word_count") + 1) / F.lit(float(tokens + distinct + 1)))
    return known.join(contexts, "previous", "left").select(
        "previous", "word", F.log10(chance).alias("log_chance"), base.alias("log_base"),
        (F.col("word_count") > 0).alias("known")), tokens, distinct


def score_documents(df: DataFrame) -> DataFrame:
    """Score every row of ``doc_id, text`` with a model of the rows that aren't held out.

    ``score`` is the log10 probability of the whole text, its end included;
    ``base_score`` that of single words with one added to each count.
    """
    pairs = word_pairs(df)
    model, tokens, _ = train(pairs)
    weigh = lambda name: F.sum(F.col("n") * F.col(name))
    scores = pairs.join(model, ["previous", "word"]).groupBy("row").agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        weigh("log_base").alias("base_score"), weigh("log_chance").alias("score"))
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    ids = df.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.coalesce(remainder == HELD_OUT_REMAINDER, F.lit(False)).alias("held_out"))
    return ids.join(scores, "row").select("doc_id", "held_out", "n_tokens", "n_known",
                                          F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark, data_dir: str) -> DataFrame:
    """Model score of every document."""
    return score_documents(read_table(spark, data_dir, "documents"))

"""Mine each language's strongest phrases of two to four words.

A phrase is as strong as its weakest cut: ``2a / (l + r)`` for ``a``
occurrences of the phrase, ``l`` of the words before the cut and ``r`` of those
after it. Counting all longer phrases would be wasteful, so they are grown best
first. No phrase is more frequent than its beginning or its end, which bounds
the score of whatever grows out of either. Each round counts what can still
reach a language's ``least`` score, and lowers that score until the language's
last wanted phrase is settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorline.llm.batches import map_blocks, read_table
from floorline.llm.bitmaps import contained, hash_bitmaps
from floorline.llm.hashing import mix
from floorline.llm.words import BLOCK_BYTES, blocks, split_words
from floorline.session import materialize

BLANKS, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST, LEAST_COUNT, TOP = 4, 30, 2000
#: A phrase goes if a longer one around it is at least this percentage as frequent.
ABSORBED = 80
SCALE = 2_000_000
#: Pairs of a language, best first, whose last one sets the first round's least score; each round takes more.
FRONTIER, WIDER = 2 * TOP, 4

ALL_WORDS = ""  # the phrase under which a language's words are counted together


def _language_hashes(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    return np.array([xxhash.xxh64_intdigest(name) for name in coded.dictionary.to_pylist()], "u8")[coded.indices.to_numpy()]


def count_phrases(df: DataFrame, length: int, wanted: Callable[[Callable[[int, int], np.ndarray]], np.ndarray]) -> DataFrame:
    """``lang, phrase, n`` of the phrases of ``length`` words in ``lang, text``.

    ``wanted`` gets a function from (first word, length) to the hashes of that
    part of every phrase, and says which phrases to count.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks(batches, BLOCK_BYTES // 4):
            words = split_words(block.column("text"), BLANKS, STOPS, lower=True)
            language = _language_hashes(block.column("lang"))
            n = max(len(words) - length + 1, 0)
            start = np.flatnonzero(words.piece[:n] == words.piece[length - 1:])
            own = language[words.text[start]]
            start = start[wanted(lambda first, size: mix(words.run_hashes(start + first, start + first + size) ^ own))]
            keys = mix(words.run_hashes(start, start + length) ^ language[words.text[start]])
            _, one, counts = np.unique(keys, return_index=True, return_counts=True)
            one = start[one]
            if len(one):
                yield {"lang": block.column("lang").take(pa.array(words.text[one])), "phrase": pa.array(
                    words.runs(one, one + length), pa.binary()).cast(pa.string()), "n": counts}
            if length == 1:
                total = np.bincount(words.text, minlength=block.num_rows)
                yield {"lang": block.column("lang"), "phrase": [ALL_WORDS] * block.num_rows, "n": total}

    return map_blocks(df, convert, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).where((F.col("n") >= LEAST_COUNT) | (F.col("phrase") == ALL_WORDS))


def _hashed(phrases: DataFrame) -> DataFrame:
    """Add ``hash``, the hash of the phrase's words in its language."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            words = split_words(batch.column("phrase"), b" ")
            end = np.append(words.first[1:], len(words))
            hashes = mix(words.run_hashes(words.first, end) ^ _language_hashes(batch.column("lang")))
            yield {name: batch.column(name) for name in batch.schema.names} | {"hash": hashes.view("i8")}

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in phrases.schema)
    return map_blocks(phrases, convert, f"{schema}, hash long")


def _score(a: Column, l: Column, r: Column) -> Column:
    """``floor(SCALE * a / (l + r))`` in decimals, whose products don't overflow."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a.cast("decimal(19,0)"), (l + r).cast("decimal(19,0)"))


def score_phrases(phrases: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` by the weakest cut, and the counts of the ``first`` and ``last`` word.

    Phrases with a part that isn't in ``counts`` are left out.
    """
    split = F.split("phrase", " ")
    part = lambda k, side, first, size: F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), F.array_join(
        F.slice(split, first, size), " ").alias("part"))
    parts = [p for k in range(1, length) for p in (part(k, "l", 1, k), part(k, "r", k + 1, length - k))]
    sides = (phrases.select("lang", F.col("phrase").alias("whole"), F.col("n").alias("a"), F.explode(F.array(*parts)).alias("p"))
             .select("lang", "whole", "a", "p.*")
             .join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"]))
    count = lambda k, side: F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("n")))
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, length)]
    whole = (sides.groupBy("lang", F.col("whole").alias("phrase"), "a")
             .agg(F.count("*").alias("found"), *[count(k, side).alias(f"{side}{k}") for k in range(1, length) for side in "lr"])
             .where(F.col("found") == len(parts)))
    return whole.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut"), F.col("l1").alias("first"),
                        F.col(f"r{length - 1}").alias("last")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "first", "last")


def _best_first(*more: Column):
    return Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase", *more)


def grow(texts: DataFrame, words: DataFrame, pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Scored phrases of all lengths that reach their language's ``least`` score and outlive longer ones."""
    reach = lambda end: _score(F.col("a"), F.col("a"), F.col(end)) >= F.col("least")
    counts, level = words.unionByName(pairs.select("lang", "phrase", F.col("a").alias("n"))), pairs
    scored, longer = pairs, None
    known = hash_bitmaps(_hashed(pairs.select("lang", "phrase")), {"known": F.lit(True)})["known"]
    for length in range(3, LONGEST + 1):
        ends = hash_bitmaps(_hashed(level.join(least, "lang").select("lang", "phrase", reach("first").alias("right"), reach("last").alias("left"))),
                            {"right": F.col("right"), "left": F.col("left")})
        right, left = ends["right"], ends["left"]

        def wanted(part, length=length, right=right, left=left):
            chosen = contained(right, part(0, length - 1)) | contained(left, part(1, length - 1))
            for first in range(length - 1):
                chosen &= contained(known, part(first, 2))
            return chosen

        grown = materialize(count_phrases(texts, length, wanted), "phrases")
        inner = [F.array_join(F.slice(F.split("phrase", " "), first, size), " ")
                 for size in range(2, length) for first in range(1, length - size + 2)]
        around = grown.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("n").alias("around"))
        longer = around if longer is None else longer.unionByName(around)
        level = materialize(score_phrases(grown, counts, length), "phrases")
        counts = counts.unionByName(grown)
        scored = scored.unionByName(level)
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return (scored.join(least, "lang").where("score >= least").join(longer, ["lang", "phrase"], "left")
            .where(f"around is null or 100 * around < {ABSORBED} * a"))


def mine_phrases(df: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language of ``lang, text``, best first.

    Text is lower-cased from A to Z and cut into pieces at punctuation and line
    ends; phrases lie within a piece. Rows without a language form the language
    ``und``; null and empty texts hold no words, and repeated rows count each
    time. Ties go to the more frequent phrase, then to the smaller in UTF-8
    order. Other columns are ignored.
    """
    texts = df.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialize(count_phrases(texts, 1, lambda part: np.ones(len(part(0, 1)), bool)), "phrases")
    totals = words.where(F.col("phrase") == ALL_WORDS).select("lang", F.col("n").alias("total"))
    words = words.where(F.col("phrase") != ALL_WORDS)
    frequent = hash_bitmaps(_hashed(words), {"frequent": F.lit(True)})["frequent"]
    pairs = count_phrases(texts, 2, lambda part: contained(frequent, part(0, 1)) & contained(frequent, part(1, 1)))
    pairs = materialize(score_phrases(pairs, words, 2), "phrases")

    open_languages, settled, frontier = totals.select("lang"), None, FRONTIER
    while not open_languages.isEmpty():
        last = pairs.withColumn("rank", F.row_number().over(_best_first())).where(F.col("rank") <= frontier)
        last = last.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("score"))
        least = materialize(open_languages.join(last, "lang", "left").select("lang", F.when(
            F.col("found") == frontier, F.col("score")).otherwise(0).alias("least")), "phrases")
        found = materialize(grow(texts, words, pairs.join(least, "lang", "left_semi"), least)
                            .withColumn("rank", F.row_number().over(_best_first())).where(F.col("rank") <= top), "phrases")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        state = materialize(least.join(enough, "lang", "left").select("lang", F.expr(
            f"least = 0 or coalesce(found, 0) = {top}").alias("done")), "phrases")
        done = found.join(state.where("done"), "lang", "left_semi")
        settled = done if settled is None else settled.unionByName(done)
        open_languages = state.where("not done").select("lang")
        frontier *= WIDER
    if settled is None:
        settled = pairs.withColumn("rank", F.lit(0))
    return settled.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                               F.col("total").alias("n"), F.col("score").cast("long").alias("score"))


def document_phrases(spark, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))

"""Quality rules: repetition inside a text, and lines that many documents of a host share."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import free_name, map_columns, read_table
from floorline.llm.hashing import WordHashes, lower_words, mix
from floorline.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
DIGITS = re.compile(r"[0-9]+")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A line is boilerplate when more than this part of a host's different documents carry it,
MAX_LINE_SHARE = 0.05
# and at least this many.
MIN_LINE_DOCUMENTS = 5
# Neighbouring lines by which copies of a document are told.
MARKS = 7


def repeated_window_words(words: list[str], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first, covered = {}, bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i:i + size] = covered[j:j + size] = b"\1" * size
    return sum(covered)


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line without regard to case, spacing and numbers."""
    normal = DIGITS.sub("0", " ".join(line.lower().split()))
    return xxhash.xxh64_intdigest(normal) - (1 << 63)


def copy_marks(lines: list[str], hashes: WordHashes) -> np.ndarray:
    """Hashes of up to ``MARKS`` pairs of neighbouring lines, the last and the first line being neighbours too.

    A line stands for the smallest hash of its word pairs, and the pairs with
    the smallest hashes are taken, so most marks survive small changes. A line
    that unrelated documents share has other neighbours in each.
    """
    words = [found for found in map(lower_words, lines) if found]
    if not words:
        return np.empty(0, "i8")
    starts = np.cumsum([0] + [len(w) for w in words[:-1]])
    codes = hashes.of([w for line in words for w in line])
    following = np.append(codes[1:], codes[:1])
    ends = np.append(starts[1:], len(codes)) - 1
    pairs = mix(codes + mix(following))
    pairs[ends] = np.where(ends == starts, mix(codes[ends]), np.uint64((1 << 64) - 1))
    smallest = np.minimum.reduceat(pairs, starts)
    return np.unique(mix(smallest + mix(np.roll(smallest, -1))))[:MARKS].view("i8")


def measure(text: str, hashes_of_words: WordHashes) -> dict:
    """The metrics of one text, its lines as (hash, words), and the marks of its copies."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    hashes = {line: line_hash(line) for line in lines}
    counts: dict[int, int] = {}
    for line in lines:
        counts[hashes[line]] = counts.get(hashes[line], 0) + len(WORD.findall(line))
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(hashes), "n_repeat_words": repeated_window_words(words),
        "lines": [{"line": h, "words": n} for h, n in counts.items()], "marks": copy_marks(lines, hashes_of_words),
    }


METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_copies(rows: DataFrame) -> DataFrame:
    """``row, copies`` for each of ``row, host, marks`` that has copies on its host, itself among them.

    A document has as many copies as share its marks, the rarest third left
    out: these may be changes of its own.
    """
    marks = rows.select("row", F.size("marks").alias("all"), F.explode("marks").alias("mark"), "host").select(
        "row", "all", F.xxhash64("host", "mark").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    # Marks that are not shared come first in the order, with one document each.
    at = F.floor((F.col("all") - 1) / 3) - (F.col("all") - F.size("counts"))
    return marks.join(shared, "mark").groupBy("row", "all").agg(F.sort_array(F.collect_list("n")).alias("counts")).where(
        at >= 0).select("row", F.get("counts", at.cast("int")).alias("copies"))


def judge_documents(df: DataFrame) -> DataFrame:
    """Metrics, ``base_failed``, ``boilerplate`` and ``kept`` per row of ``doc_id, source, text``.

    ``source`` is the host; null is a host of its own, and a null text has no
    words. A line counts once per document, and copies of a document, near ones
    included, count as one together, so they neither make its lines boilerplate
    nor protect a line that other documents carry. A document is rejected if the base rules fail, or if
    boilerplate leaves it under ``MIN_WORDS`` words.
    """
    def make():
        hashes = WordHashes()

        def convert(columns: dict) -> dict:
            found = [measure(text or "", hashes) for text in columns["text"]]
            return {name: columns[name] for name in ("row", "doc_id", "source")} | {
                name: [m[name] for m in found] for name in (*METRICS, "lines", "marks")}

        return convert

    rows = materialize(map_columns(
        df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), make,
        "row long, doc_id long, source string, " + ", ".join(f"{m} long" for m in METRICS)
        + ", lines array<struct<line: long, words: long>>, marks array<long>"), "quality")
    hosted = rows.withColumn("host", F.coalesce("source", F.lit("")))
    lines = hosted.select("row", "host", F.inline("lines"))
    # Copies of a document weigh one together.
    weighed = hosted.select("row", "host", "lines.line").join(count_copies(hosted), "row", "left").withColumn(
        "weight", 1 / F.coalesce("copies", F.lit(1)))
    different = weighed.groupBy("host").agg(F.sum("weight").alias("different"))
    frequent = (weighed.select("host", "weight", F.explode("line").alias("line"))
                .groupBy("host", "line").agg(F.sum("weight").alias("carriers"))
                .where(F.round("carriers", 6) >= MIN_LINE_DOCUMENTS).join(different, "host")
                .where(F.round(F.col("carriers") - MAX_LINE_SHARE * F.col("different"), 6) > 0).select("host", "line"))
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("boilerplate"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return rows.drop("lines", "marks").join(removed, "row", "left").withColumns({
        "base_failed": base_failed, "kept": ~base_failed & (left >= MIN_WORDS)})


def keep_good_documents(df: DataFrame) -> DataFrame:
    """Rows of ``df`` that pass, without their boilerplate lines; columns as in ``df``."""
    row, lines = free_name(df, "_row"), free_name(df, "_cut")
    numbered = df.withColumn(row, F.monotonically_increasing_id())
    verdicts = judge_documents(df).where("kept").select(F.col("row").alias(row), F.col("boilerplate").alias(lines))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def without(text, cut):
        if not cut:
            return text
        return "\n".join(line for line in text.split("\n") if not line.strip(SPACE) or line_hash(line) not in cut)

    def make():
        return lambda columns: columns | {"text": [
            without(text, cut and set(cut)) for text, cut in zip(columns["text"], columns[lines])]}

    return map_columns(numbered.join(verdicts, row), make, schema)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Metrics and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", *METRICS, "base_failed", "kept")

"""Remove passages that an earlier document holds already.

A window is a run of 13 words. Consecutive windows whose rarest-ranked run of
four words (their minimiser) is the same form a super-k-mer, which travels as
one packed string to the bucket of its minimiser. Equal windows have equal
minimisers, so they meet there, and sorting a bucket's windows finds the
smallest document that holds each.

* Most passages occur once. Minimisers are counted first, and only super-k-mers
  whose minimiser occurs again travel.
* A minimiser that is found very often would fill one bucket. Its windows
  travel one by one, each to a bucket of its own.
* Equal strings of a block of documents travel once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_blocks, read_table
from floorline.llm.bitmaps import contained, hash_bitmaps
from floorline.llm.words import Words, blocks, split_words

WINDOW, MINIMISER = 13, 4
#: Super-k-mers of one minimiser that a bucket takes; the windows of others get their own buckets.
CROWDED = 50_000
#: Strings that a task compares at once, apart from those of a single bucket.
STRINGS_AT_ONCE = 50_000


def super_kmers(words: Words, window: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of each run of windows that share a minimiser."""
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "u8")
    at = np.arange(len(words) - size + 1)
    runs = words.run_hashes(at, at + size)
    least = runs[:n].copy()
    for shift in range(1, window - size + 1):
        np.minimum(least, runs[shift:n + shift], out=least)
    whole = words.text[:n] == words.text[window - 1:]
    follows = np.concatenate([[False], whole[1:] & whole[:-1] & (least[1:] == least[:-1])
                              & (words.text[1:n] == words.text[:n - 1])])
    start = np.flatnonzero(whole & ~follows)
    ordinal = np.cumsum(whole & ~follows)[whole] - 1
    return start, np.bincount(ordinal, minlength=len(start)), least[start]


def _known(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Documents without an id neither lose words nor take any from others."""
    return batch.filter(batch.column("doc_id").is_valid())


def count_minimisers(df: DataFrame, window: int, size: int) -> DataFrame:
    """``hash, n``: how many super-k-mers have each minimiser."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks(map(_known, batches)):
            _, _, minimisers = super_kmers(split_words(block.column("text")), window, size)
            hashes, n = np.unique(minimisers, return_counts=True)
            yield {"hash": hashes.view("i8"), "n": n}

    return map_blocks(df.select("doc_id", "text"), convert, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _routed(words: Words, window: int, size: int, seen: Broadcast, crowded: Broadcast):
    """Start, end, bucket and key of every string that travels."""
    start, windows, bucket = super_kmers(words, window, size)
    kept = contained(seen, bucket)
    start, windows, bucket = start[kept], windows[kept], bucket[kept]
    split = contained(crowded, bucket)
    single = np.repeat(start[split], windows[split])
    single += np.arange(len(single)) - np.repeat(np.cumsum(windows[split]) - windows[split], windows[split])
    own = words.run_hashes(single, single + window)
    start = np.concatenate([start[~split], single])
    end = start + np.concatenate([windows[~split], np.ones(len(single), "i8")]) + window - 1
    return start, end, np.concatenate([bucket[~split], own]), words.run_hashes(start, end)


def _settle(strings: dict[str, list], window: int) -> dict:
    """For each string, the smallest document that holds each of its windows, where that matters."""
    bucket, key, low, high = (np.concatenate(strings[name]) for name in ("bucket", "key", "low", "high"))
    texts = pa.concat_arrays(strings["text"])
    # Equal strings of several blocks lie together.
    fresh = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (key[1:] != key[:-1])]))
    bucket, key = bucket[fresh], key[fresh]
    low, high = np.minimum.reduceat(low, fresh), np.maximum.reduceat(high, fresh)
    words = split_words(texts.take(pa.array(fresh)))

    n = len(words) - window + 1
    start = np.flatnonzero(words.text[:n] == words.text[window - 1:])
    hashes = words.run_hashes(start, start + window)
    order = np.argsort(hashes, kind="stable")
    ranked = start[order]
    equal = hashes[order][1:] == hashes[order][:-1]
    for shift in range(window):  # windows that share no more than a hash differ in a word
        equal &= words.hashes[ranked[1:] + shift] == words.hashes[ranked[:-1] + shift]
    groups = np.flatnonzero(np.concatenate([[True], ~equal]))
    smallest = np.minimum.reduceat(low[words.text[ranked]], groups)
    first = np.empty(len(start), "i8")
    first[order] = np.repeat(smallest, np.diff(np.append(groups, len(start))))

    owner = words.text[start]
    repeats = np.zeros(len(fresh), bool)
    repeats[owner[first < high[owner]]] = True
    first = first[repeats[owner]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(fresh))[repeats])])
    return {"bucket": bucket[repeats], "key": key[repeats],
            "first": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(first))}


def first_documents(df: DataFrame, window: int, size: int, seen: Broadcast, crowded: Broadcast) -> DataFrame:
    """``bucket, key, first`` of the strings with windows that a smaller document holds."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks(map(_known, batches)):
            words = split_words(block.column("text"))
            start, end, bucket, key = _routed(words, window, size, seen, crowded)
            if not len(start):
                continue
            ids = block.column("doc_id").to_numpy()[words.text[start]]
            order = np.lexsort((key, bucket))
            fresh = np.flatnonzero(np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(bucket[order]) != 0)]))
            one = order[fresh]
            yield {"bucket": bucket[one].view("i8"), "key": key[one].view("i8"), "text": words.runs(start[one], end[one]),
                   "low": np.minimum.reduceat(ids[order], fresh), "high": np.maximum.reduceat(ids[order], fresh)}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        names = ("bucket", "key", "text", "low", "high")
        held, rows = {name: [] for name in names}, 0

        def hold(batch):
            for name in names:
                column = batch.column(name)
                held[name].append(column if name == "text" else column.to_numpy())

        for batch in batches:
            if not batch.num_rows:
                continue
            if rows >= STRINGS_AT_ONCE:
                buckets = batch.column("bucket").to_numpy()
                more = int(np.searchsorted(buckets, held["bucket"][-1][-1], "right"))  # the rest of the last bucket
                hold(batch.slice(0, more))
                batch = batch.slice(more)
                if not batch.num_rows:
                    continue
                yield _settle(held, window)
                held, rows = {name: [] for name in names}, 0
            hold(batch)
            rows += batch.num_rows
        if held["bucket"]:
            yield _settle(held, window)

    packed = map_blocks(df.select("doc_id", "text"), pack, "bucket long, key long, text binary, low long, high long")
    return map_blocks(packed.repartition("bucket").sortWithinPartitions("bucket", "key"), settle,
                      "bucket long, key long, first array<long>")


def repeated_windows(df: DataFrame, window: int = WINDOW, size: int = MINIMISER) -> DataFrame:
    """``row, starts``: per document the word numbers at which windows start that a smaller document holds.

    ``row`` numbers the rows of ``df`` as ``monotonically_increasing_id`` does.
    """
    sets = hash_bitmaps(count_minimisers(df, window, size), {"seen": F.col("n") > 1, "crowded": F.col("n") > CROWDED})
    seen, crowded = sets["seen"], sets["crowded"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks(map(_known, batches)):
            words = split_words(block.column("text"))
            start, _, bucket, key = _routed(words, window, size, seen, crowded)
            text = words.text[start]
            yield {"bucket": bucket.view("i8"), "key": key.view("i8"), "row": block.column("row").to_numpy()[text],
                   "doc_id": block.column("doc_id").to_numpy()[text], "start": start - words.first[text]}

    strings = map_blocks(df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), convert,
                         "bucket long, key long, row long, doc_id long, start int")
    starts = F.expr("filter(transform(first, (d, i) -> if(d < doc_id, start + i, null)), s -> s is not null)")
    found = (strings.join(first_documents(df, window, size, seen, crowded), ["bucket", "key"])
             .select("row", starts.alias("starts")).where(F.size("starts") > 0))
    return found.groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(df: DataFrame, window: int = WINDOW, size: int = MINIMISER) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``doc_id, text``.

    A word goes if one of the windows that cover it also starts in a document
    with a smaller id. ``kept`` holds the other words, joined by one space.
    All windows are judged on the given texts. Rows that share an id count as
    one document. A null or short text has no window and keeps its words; a
    row without an id keeps its words and removes none elsewhere. Other columns
    are ignored. ``df`` must be a stored table or a projection of one.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            starts = block.column("starts")
            counts = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            at = starts.flatten().to_numpy() + np.repeat(words.first, counts)
            change = np.zeros(len(words) + 1, "i8")
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            kept = np.cumsum(change[:-1]) == 0
            bytes_kept = np.repeat(kept, np.diff(words.at))
            data = words.data[bytes_kept].tobytes()
            sizes = np.bincount(words.text, np.diff(words.at) * kept, block.num_rows).astype("i8")
            ends = np.cumsum(sizes).tolist()
            n = np.bincount(words.text, minlength=block.num_rows)
            yield {"doc_id": block.column("doc_id"), "n_words": n,
                   "n_removed": n - np.bincount(words.text, kept, block.num_rows).astype("i8"),
                   "kept": [data[a:max(a, b - 1)] for a, b in zip([0, *ends], ends)]}

    texts = df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    joined = texts.join(repeated_windows(df, window, size), "row", "left").select("doc_id", "text", "starts")
    return map_blocks(joined, convert, "doc_id long, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string"))


def document_repeats(spark, data_dir: str) -> DataFrame:
    """Words that each document loses to smaller ones, and a digest of what it keeps."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

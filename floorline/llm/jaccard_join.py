"""Group documents whose word-shingle sets are similar: T-occurrence search over inverted lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import free_name, map_stream, read_table
from floorline.llm.components import connected
from floorline.llm.hashing import WordHashes, lower_words, mix
from floorline.session import materialize
from floorline.sources.marks import marked, marks_of

SHINGLE_WORDS = 3
PERCENT = 90
# Slots over which shingles are counted to tell common from rare ones, 4 MB of levels; see shingle_levels.
LEVEL_BITS = 22
LEVEL_SHIFT = np.uint64(64 - LEVEL_BITS)
# Ranges of slots whose counts are summed in separate tasks.
LEVEL_RANGES = 32
# Sets searched together; larger groups are searched in pairs of such blocks.
BLOCK_SETS = 1000
# Entries of inverted lists counted at once.
ENTRIES_AT_ONCE = 500_000
# Keys that a task sorts at once, before the shuffle and after it.
KEYS_AT_ONCE = 4_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                        0x85EBCA77C2B2AE63], "u8")


def shingle_set(words: list[bytes], hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; fewer words are one shingle, none are none."""
    if not words:
        return np.empty(0, "u8")
    size, codes = min(size, len(words)), hashes.of(words)
    total = np.full(len(words) - size + 1, size, "u8")
    for i in range(size):
        total = mix(total + codes[i:len(codes) - size + 1 + i] * MULTIPLIERS[i % 5])
    return np.unique(total)


def family(shingles: np.ndarray) -> int:
    """A number of 40 bits that near copies mostly share: it follows from the smallest and the largest shingle."""
    return int(mix(shingles[:1] * MULTIPLIERS[0] + shingles[-1:])[0]) >> 24


def candidate_keys(shingles: np.ndarray, levels: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two different sets of the given similarity share one at least.

    Shingles are dealt over m parts by their hash. Similar sets differ in at
    most k shingles, k following from their sizes, so m - k parts or more are
    equal. In any fixed order of parts, the first equal one therefore lies among
    the first k + 1 of either set; the hashes of these are the keys. Parts come
    in the order of their rarest shingle, told by ``levels``, so those
    that hold nothing but a passage found in many texts are left out, as are
    empty ones. An inexact level costs time, never a link. Sizes are cut
    into steps so narrow that similar sets lie in the same or in neighbouring
    ones, and every set has keys for its own step and the next.
    """
    if not len(shingles):
        return np.empty(0, "i8")
    ratio, keys = 100 / percent, []
    own = math.floor(math.log(len(shingles)) / math.log(ratio))
    for step in (own, own + 1):
        differing = int((100 - percent) * 2 * ratio ** (step + 1) / (100 + percent))
        if not differing:
            continue  # only equal sets are similar
        parts = differing + 1 + max(2, differing // 2)
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, starts, sizes = np.unique(part[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(mix(shingles[order]), starts)
        rarest = np.minimum.reduceat(levels[shingles[order] >> LEVEL_SHIFT], starts)
        first = np.lexsort((sums, -sizes, rarest))[:differing + 1]
        filled, sums = filled[first], sums[first]
        if len(first) <= differing:
            empty = np.setdiff1d(np.arange(parts, dtype="u8"), part)[:differing + 1 - len(first)]
            filled, sums = np.concatenate([filled, empty]), np.concatenate([sums, np.zeros(len(empty), "u8")])
        keys.append(mix(sums + mix(filled * MULTIPLIERS[0] + np.uint64(step))))
    return np.concatenate(keys).view("i8") if keys else np.empty(0, "i8")


def link_equal_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order with one owner each, and links ``a, b`` from the other owners of a key to that one."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    low = owners[first][np.cumsum(first) - 1]
    linked = owners != low
    pairs = np.unique(np.stack([owners[linked], low[linked]], axis=1), axis=0) if linked.any() else np.empty((0, 2), "i8")
    return keys[first], owners[first], pairs[:, 0], pairs[:, 1]


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: ordered or small values compress well so."""
    return values.view("u1").reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def slot_counts(counts: np.ndarray) -> dict:
    """A task's counts by range of slots, as columns."""
    return {"part": list(range(LEVEL_RANGES)), "counts": [_planes(part) for part in np.split(counts, LEVEL_RANGES)]}


def shingle_levels(counted: DataFrame) -> Broadcast:
    """How common the shingles of each slot are, in steps of an eighth of a doubling, from ``part, counts`` of all tasks."""
    def add(batches: Iterator[dict]) -> Iterator[dict]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                totals[part] = totals.get(part, 0) + _from_planes(counts, "u4").astype("u8")
        for part, total in totals.items():
            yield {"part": [part], "levels": [np.minimum(8 * np.log2(total + 1.0), 255).astype("u1").tobytes()]}

    levels = np.zeros((LEVEL_RANGES, (1 << LEVEL_BITS) // LEVEL_RANGES), "u1")
    for row in map_stream(counted.repartition("part"), add, "part int, levels binary").collect():
        levels[row["part"]] = np.frombuffer(row["levels"], "u1")
    return counted.sparkSession.sparkContext.broadcast(levels.reshape(-1))


def candidate_links(texts: DataFrame, levels: Broadcast, keys: int, percent: int, size: int) -> DataFrame:
    """Links ``a, b`` that connect the families of all texts with a common candidate key; ``keys`` is their rough number.

    Near copies share many keys, which lie in many ranges, and each range would
    link them anew; most are of one family and need no link. A task first links
    the families that it holds itself and sends each key on with one of them, so
    a key common to many documents reaches the next task only a few times. Keys
    travel in packed ranges, once.
    """
    spark = texts.sparkSession
    ranges = np.uint64(max(int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEYS_AT_ONCE + 1))
    half = np.uint64(32)

    def pack(families: list[int], found: list[np.ndarray]) -> dict:
        owners = np.repeat(np.array(families, "i8"), [len(k) for k in found])
        values, owners, a, b = link_equal_keys(np.concatenate(found).view("u8"), owners)
        place = ((values >> half) * ranges) >> half
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        spans = list(zip(cuts, cuts[1:]))
        return {"place": [int(place[i]) for i, _ in spans],
                "keys": [_planes(values[i:j]) for i, j in spans], "owners": [_planes(owners[i:j]) for i, j in spans],
                "a": np.array_split(a, len(spans)), "b": np.array_split(b, len(spans))}

    def send(batches: Iterator[dict]) -> Iterator[dict]:
        hashes, families, found, held = WordHashes(), [], [], 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(lower_words(text), hashes, size)
                own = candidate_keys(shingles, levels.value, percent)
                if len(own):
                    families.append(family(shingles))
                    found.append(own)
                    held += len(own)
                if held >= KEYS_AT_ONCE:
                    yield pack(families, found)
                    families, found, held = [], [], 0
        if held:
            yield pack(families, found)

    def link(batches: Iterator[dict]) -> Iterator[dict]:
        packs = (pack for b in batches for pack in zip(b["place"], b["keys"], b["owners"], b["a"], b["b"]))
        for _, group in groupby(packs, key=lambda p: p[0]):
            _, values, owners, a, b = zip(*group)
            _, _, more_a, more_b = link_equal_keys(np.concatenate([_from_planes(v, "u8") for v in values]),
                                                   np.concatenate([_from_planes(o, "i8") for o in owners]))
            yield {"a": np.concatenate([*a, more_a]).astype("i8"), "b": np.concatenate([*b, more_b]).astype("i8")}

    packed = map_stream(texts, send, "place long, keys binary, owners binary, a array<long>, b array<long>")
    return map_stream(packed.repartition("place").sortWithinPartitions("place"), link, "a long, b long")


class InvertedLists:
    """Which of some sets hold each shingle: the lists of all shingles, one after the other."""

    def __init__(self, sets: dict[int, np.ndarray]):
        self.members, self.sizes = list(sets), np.array([len(s) for s in sets.values()])
        shingles = np.concatenate(list(sets.values()))
        order = np.argsort(shingles, kind="stable")
        self.entries = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)

    def similar(self, query: np.ndarray, percent: int) -> list[int]:
        """Sets that share enough with ``query``: those on at least T of its lists, by a count of all their entries."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        if 100 * len(at) < percent * len(query):
            return []
        shared = np.zeros(len(self.members), "i8")
        for part in np.array_split(at, min(len(at), self.lengths[at].sum() // ENTRIES_AT_ONCE + 1)):
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.starts[part] - ends + lengths, lengths)
            shared += np.bincount(self.entries[places], minlength=len(self.members))
        return [self.members[i] for i in np.flatnonzero(100 * shared >= percent * (len(query) + self.sizes - shared))]


def link_sets(sets: dict[int, np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """``(set, first set)`` for each set linked, over any number of links, with an earlier one.

    Sets already reached leave the search; the lists are built anew whenever
    half of their sets are gone, so a large group of near copies costs little
    more than one search.
    """
    waiting, links = dict(sorted(sets.items())), []
    index = InvertedLists(waiting) if waiting else None
    while waiting:
        first, shingles = next(iter(waiting.items()))
        del waiting[first]
        reached = [shingles]
        while reached and waiting:
            if 2 * len(waiting) < len(index.members):
                index = InvertedLists(waiting)
            for member in index.similar(reached.pop(), percent):
                if member in waiting:
                    reached.append(waiting.pop(member))
                    links.append((member, first))
    return links


def similar_groups(df: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``row, doc_id, n_shingles, root, component_id`` per row of ``doc_id, text``.

    Documents link when ``percent`` of the union of their shingle sets is
    shared; ``component_id`` is the smallest doc_id reachable over links, and
    ``root`` tells groups apart where ids repeat. Texts without words link with
    nothing and have no root. Equal sets are searched once. Sets that
    share a key or a family gather in candidate groups, whose sets are then compared by
    T-occurrence search; null ids take part, and a group of them alone has a
    null component_id.
    """
    numbered = df.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")

    def describe(batches: Iterator[dict]) -> Iterator[dict]:
        hashes, counts = WordHashes(), np.zeros(1 << LEVEL_BITS, "u4")
        for batch in batches:
            sets = [shingle_set(lower_words(text), hashes, size) for text in batch["text"]]
            for shingles in sets:
                np.add.at(counts, shingles >> LEVEL_SHIFT, 1)
            none = [None] * len(sets)
            yield {"row": batch["row"], "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                   "family": [family(s) if len(s) else None for s in sets],
                   "set_id": [int(mix(s).sum(dtype="u8").view("i8")) if len(s) else None for s in sets],
                   "part": none, "counts": none}
        if counts.any():
            none = [None] * LEVEL_RANGES
            yield {"row": none, "doc_id": none, "n_shingles": none, "family": none, "set_id": none} | slot_counts(counts)

    # One pass over the texts gives a row per document and, after them, the task's counts.
    described = materialize(map_stream(
        numbered, describe, "row long, doc_id long, n_shingles long, family long, set_id long, part int, counts binary"), "jaccard")
    rows = described.where("row is not null").select("row", "doc_id", "n_shingles", "family", "set_id")
    levels = shingle_levels(described.where("part is not null").select("part", "counts"))
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    groups = connected(candidate_links(numbered.select("text"), levels, shingles, percent, size))

    # Equal sets share all keys; the first row of each takes part in the search.
    firsts = materialize(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("row").alias("row"), F.min("family").alias("family")).join(groups, F.col("family") == F.col("node"), "left")
        .select("row", "set_id", F.coalesce("root", "family").alias("root")), "jaccard")
    sizes = firsts.groupBy("root").agg(F.count("*").alias("sets")).where("sets > 1")
    blocks = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    chosen = materialize(firsts.join(sizes, "root").select("row", "set_id", "root", blocks.alias("blocks")), "jaccard")
    # Only texts that may take part are shuffled.
    texts = marked(numbered.select("row", "text"), marks_of(chosen, F.col("row")), F.col("row"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # A set meets every block of its group once, in the task of the two blocks.
    dealt = (texts.join(chosen, "row")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "text")
             .repartition("root", "i", "j").sortWithinPartitions("root", "i", "j"))

    def search(batches: Iterator[dict]) -> Iterator[dict]:
        hashes = WordHashes()
        members = ((task, set_id, text) for b in batches
                   for *task, set_id, text in zip(b["root"], b["i"], b["j"], b["set_id"], b["text"]))
        for _, group in groupby(members, key=lambda m: m[0]):
            links = link_sets({set_id: shingle_set(lower_words(text), hashes, size)
                               for _, set_id, text in group}, percent)
            if links:
                yield {"a": [a for a, _ in links], "b": [b for _, b in links]}

    links = connected(map_stream(dealt, search, "a long, b long"))
    placed = rows.select("row", "doc_id", "n_shingles", "set_id").join(
        links, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "row", "doc_id", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(df: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of ``df`` without the similar ones of another: the first row of the smallest doc_id stays."""
    row = free_name(df, "_row")
    groups = similar_groups(df, percent, size)
    alone = F.when(F.col("root").isNull(), F.col("row"))
    kept = groups.groupBy("root", alone.alias("alone")).agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row")).getField("row").alias(row))
    return df.withColumn(row, F.monotonically_increasing_id()).join(kept.select(row), row, "left_semi").drop(row)


def document_groups(spark, data_dir: str) -> DataFrame:
    """Every document with its set size and its group of similar documents."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")

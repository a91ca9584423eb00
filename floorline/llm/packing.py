"""Pack token streams into fixed windows by order-preserving dynamic programming."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_stream, read_table

WINDOW = 2048
END_ID = 1
# What a cut costs, in tokens of padding, when it falls inside a document.
SENTENCE_CUT = 8
OTHER_CUT = 64
# Inside long sentences a cut is possible after every so many tokens.
CUT_STEP = 64
BLOCK_TOKENS = 256 * WINDOW
# The tokenizer cuts a text into short forms, runs of letters, single digits and runs of other characters.
LETTERS = "a-zß-öø-įı-ſа-џ"
OTHERS = r"!-/:-@\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞"
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{OTHERS}]+")
PLAIN_TEXT = re.compile(rf"[ \t-\r0-9{LETTERS}{OTHERS}]*+")
CACHED_PARTS = 1_000_000
PARTS_AT_ONCE = 5_000
CHARS_AT_ONCE = 4_000_000


def best_cuts(positions: list[int], penalties: list[int], window: int = WINDOW) -> list[int]:
    """Cuts (the last position included) that minimise padding plus penalties.

    ``positions`` ascend from above 0 and lie at most ``window`` apart. The
    cost of a window from i to j is its padding plus the penalty at j, so the
    best i minimises cost(i) + position(i) among those within reach: the head
    of a queue whose keys ascend.
    """
    queue, before, costs = deque([(0, 0, -1)]), [], []
    for j, (at, penalty) in enumerate(zip(positions, penalties)):
        while at - queue[0][1] > window:
            queue.popleft()
        key, _, i = queue[0]
        cost = key + window - at + penalty
        before.append(i)
        costs.append(cost)
        while queue and queue[-1][0] >= cost + at:
            queue.pop()
        queue.append((cost + at, at, j))
    cuts, j = [], len(positions) - 1
    while j >= 0:
        cuts.append(positions[j])
        j = before[j]
    return cuts[::-1]


class PartEncoder:
    """Texts to ids (little-endian, 32 bits) for the word tokenizer, which lower-cases and drops white space.

    The parts into which it cuts a text are coded once each; new ones go
    through it together in one string, and the ids that end a part tell them
    apart. That holds for common scripts. Words with other characters or with
    a special token go through it whole, one by one. The cache is emptied when
    full.
    """

    def __init__(self, tokenizer, cache_size: int = CACHED_PARTS):
        self.tokenizer, self.size = tokenizer, cache_size
        self.known: dict[str, bytes] = {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.ends_part = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self.ends_part[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _plain_parts(self, text: str) -> list[str] | None:
        lower = text.lower()
        if PLAIN_TEXT.fullmatch(lower) and not any(token in text for token in self.special):
            return PARTS.findall(lower)
        return None

    def _parts(self, text: str) -> list[str]:
        parts = self._plain_parts(text)
        if parts is None:
            parts = []
            for word in text.replace("\n", " ").split(" "):
                found = self._plain_parts(word)
                parts.extend([word] if found is None else found)
        return parts

    def _learn(self, new: list[str]) -> None:
        whole = [part for part in new if not PARTS.fullmatch(part)]
        for part, coded in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[part] = np.array(coded.ids, "<u4").tobytes()
        plain = [part for part in new if part not in self.known] if whole else new
        for at in range(0, len(plain), PARTS_AT_ONCE):
            some = plain[at:at + PARTS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_part[ids]) + 1)).tolist()
            coded = ids.tobytes()
            self.known.update((part, coded[a:b]) for part, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._parts(text) for text in texts]
        if len(self.known) > self.size:
            self.known.clear()
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]


def _text_groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in order, in groups of about ``CHARS_AT_ONCE``; a null text is empty."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= CHARS_AT_ONCE:
            yield group
            group, held = [], 0
    yield group


def _pack_block(items: list[tuple], sentence_ends: np.ndarray, last: bool, window: int):
    """Windows of pieces over ``items`` (doc_id, ids, start, doc_tokens), and what is left for the next block."""
    ids = np.concatenate([item[1] for item in items])
    ends = np.cumsum([len(item[1]) for item in items])
    penalty = np.full(len(ids) + 1, -1, "int64")
    penalty[CUT_STEP::CUT_STEP] = OTHER_CUT
    penalty[1:][np.isin(ids, sentence_ends)] = SENTENCE_CUT
    penalty[ends] = 0
    positions = np.flatnonzero(penalty >= 0)
    cuts = best_cuts(positions.tolist(), penalty[positions].tolist(), window)
    windows, current, k, at, begin = [], [], 0, 0, 0  # begin: where item k starts
    for cut in cuts:
        while at < cut:
            doc_id, tokens, start, total = items[k]
            upto = min(cut, int(ends[k]))
            current.append((doc_id, tokens[at - begin:upto - begin], start + at - begin, total))
            at = upto
            if at == ends[k]:
                begin, k = at, k + 1
        windows.append(current)
        current = []
    return (windows, []) if last else (windows[:-1], windows[-1])


def pack_documents(df: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of token windows from rows of ``doc_id, text``.

    Every document's ids, with ``end_id`` after them, appear once and in
    order. A null or empty text has the end id alone. Each task packs its own
    partition in blocks and carries the open window over to the next block, so
    padding beyond that of the cuts arises once per partition. ``ids`` holds
    little-endian unsigned 32-bit ids; windows are implicitly padded to
    ``window``.
    """
    if window < CUT_STEP:
        raise ValueError(f"a window holds {CUT_STEP} tokens at least")

    def convert(batches: Iterator[dict]) -> Iterator[dict]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        encoder = PartEncoder(tokenizer)
        ends = [tokenizer.token_to_id(mark + suffix) for mark in ".!?" for suffix in ("", "</w>")]
        ends = np.array([i for i in ends if i is not None], "u4")
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()

        def emit(windows: list[list[tuple]]) -> dict:
            nonlocal sequence
            out = {name: [] for name in ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")}
            for pieces in windows:
                offset = 0
                for doc_id, tokens, start, total in pieces:
                    for name, value in zip(out, (doc_id, start, tokens.tobytes(), total, sequence, offset)):
                        out[name].append(value)
                    offset += len(tokens)
                sequence += 1
            return out

        items, held = [], 0
        for batch in batches:
            coded = (ids for group in _text_groups(batch["text"]) for ids in encoder.encode(group))
            for doc_id, ids in zip(batch["doc_id"], coded):
                tokens = np.frombuffer(ids + end, "<u4")
                items.append((doc_id, tokens, 0, len(tokens)))
                held += len(tokens)
                if held >= BLOCK_TOKENS:
                    windows, items = _pack_block(items, ends, False, window)
                    held = sum(len(item[1]) for item in items)
                    yield emit(windows)
        if items:
            yield emit(_pack_block(items, ends, True, window)[0])

    return map_stream(df.select("doc_id", "text"), convert,
                      "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_packing_of(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of ``doc_id, text`` packed with the 49k word tokenizer."""
    return pack_documents(df, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def document_packing(spark, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    return document_packing_of(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

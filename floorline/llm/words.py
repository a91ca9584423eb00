"""Split whole columns of texts into hashed words with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorline.llm.hashing import mix

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

# Polynomial hashes modulo 2^64: bytes and words are weighted by the powers of an odd number.
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = mix(np.arange(1, 257, dtype="u8"))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 1 << 64), None, None

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.up is None or len(self.up) < n:
            size = max(n, 1024)
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, "u8"), np.full(size - 1, base, "u8")])) for base in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WORD_BASE)


def _range_hashes(values: np.ndarray, powers: _Powers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, wherever it lies."""
    up, down = powers.upto(len(values) + 1)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(values * up[:-1], dtype="u8")])
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """The words of several texts, in order.

    ``data`` holds them with one space after each; word ``i`` starts at
    ``at[i]`` and the one after it at ``at[i + 1]``. ``text`` is the number of
    each word's text and ``piece`` that of its piece, ``first`` the number of
    each text's first word.
    """

    data: np.ndarray
    at: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.text)

    def run_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the words ``start`` to ``end`` (exclusive) of each run."""
        return _range_hashes(self.hashes, _WORD_POWERS, start, end)

    def runs(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The words ``start`` to ``end`` (exclusive) of each run, joined by one space."""
        blob = self.data.tobytes()
        return [blob[a:b] for a, b in zip(self.at[start].tolist(), (self.at[end] - 1).tolist())]


def split_words(texts: pa.Array, blanks: bytes = WHITE_SPACE, stops: bytes = b"", lower: bool = False) -> Words:
    """Words between ``blanks`` and ``stops``, which also end a piece, as every text's end does.

    A null text has no words. ``lower`` turns A to Z into lower case.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, "u1")[offsets[0]:offsets[-1]] if values else np.empty(0, "u1")
    offsets = offsets - offsets[0]
    kinds = np.zeros(256, "u1")
    kinds[list(blanks)], kinds[list(stops)] = 1, 2
    kind = kinds[data]
    inside = kind == 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]]))) + 1

    sizes = ends - begins
    at = np.concatenate([[0], np.cumsum(sizes + 1)])
    clean = np.full(at[-1], 0x20, "u1")
    letters = data[inside]
    if lower:
        letters = np.where((letters >= 0x41) & (letters <= 0x5A), letters + np.uint8(32), letters)
    clean[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
    text = np.searchsorted(offsets, begins, "right") - 1
    stopped = np.cumsum(kind == 2)[begins] if stops and len(begins) else np.zeros(len(begins), "i8")
    return Words(clean, at, text, stopped + text, np.searchsorted(text, np.arange(len(texts))),
                 _range_hashes(_BYTE_VALUES[clean], _BYTE_POWERS, at[:-1], at[1:]))


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each block hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        filled = np.cumsum(lengths.astype("i8")) // size
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)

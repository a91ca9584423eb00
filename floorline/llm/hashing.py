"""Word hashes shared by the operators on word sequences."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hash per word (bytes), kept for repeated words; emptied when full."""

    def __init__(self, size: int = 500_000):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.size:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), "u8", len(words))


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case; null has none."""
    return (text or "").encode().lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

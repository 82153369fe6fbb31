"""Words of a text as 64-bit hashes, and hashes of word n-grams."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np

WORD = re.compile(r"\w+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the hash of each word it has met; forgets them all when it holds ``most`` words."""

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word.encode("utf-8"), digest_size=8).digest(), "little")
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the lower-cased words of ``text``, in order."""
        words = WORD.findall(text.lower()) if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    count = len(hashes) - n + 1
    out = hashes[:count].copy()
    for i in range(1, n):
        out *= _FACTOR
        out += hashes[i : i + count]
    out ^= out >> np.uint64(32)
    out *= _FACTOR
    return out ^ (out >> np.uint64(29))

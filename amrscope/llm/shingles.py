"""Sets of hashed word shingles, computed for many documents at once."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 150_000


class _Hashes(defaultdict):
    """64-bit hash of each word; emptied when it has grown."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different ones stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of all words, one text after the other."""
    return np.fromiter(chain.from_iterable(map(_hashes.__getitem__, w) for w in words), np.uint64, sum(map(len, words)))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending 64-bit hashes.

    A-Z count as a-z; words end at ASCII white space. A text with fewer than
    ``width`` words has its whole sequence as one shingle, one without words
    has none."""
    words = [t.lower().split() for t in texts]
    flat = word_hashes(words)
    shingles = np.full(len(flat), np.uint64(width), np.uint64)
    for i in range(width):
        # what runs over a text's end is left out below
        shingles[:len(flat) - i] = mixed(shingles[:len(flat) - i] * FACTOR + flat[i:])
    out, start = [], 0
    for own in words:
        n = len(own)
        if n >= width:
            out.append(np.unique(shingles[start:start + n - width + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(own))] if n else [], np.uint64))
        start += n
    return out

"""Finds stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with a period, at least four times
and over six words, as far as it goes. Periods are searched scale by scale: at
scale b, those from b to 2b - 1. A run with such a period holds two blocks in a
row, of b words each, that occur again one period later. The distance of a
block to every place of the next window is a sum of squared differences; all
of them come from one number-theoretic transform per block, in exact integers.
Blocks without any difference give the distances from which runs are extended.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amrscope.llm.text import map_documents

# 15 * 2**27 + 1, with 31 as a generator: transforms of up to 2**27 words.
PRIME = np.uint64(2013265921)
GENERATOR = 31
# Numbers in one table of transforms.
TABLE = 1 << 17
REPEATS, SHORTEST = 4, 6

RESULT = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, collapsed string")


def _reduced(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of order 2 * half, as a column."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // (2 * half), prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done:2 * done] = _reduced(powers[:done] * np.uint64(pow(root, done, prime)))
        done *= 2
    return powers[:, None]


def _transform(table: np.ndarray) -> np.ndarray:
    """Transform every column; frequencies come out in bit-reversed order."""
    size, columns = table.shape
    half = size // 2
    while half:
        parts = table.reshape(-1, 2, half, columns)
        low, high = parts[:, 0], parts[:, 1]
        parts[:, 1], parts[:, 0] = _reduced((low + (PRIME - high)) * _roots(half, False)), _reduced(low + high)
        half //= 2
    return table


def _inverse(table: np.ndarray) -> np.ndarray:
    size, columns = table.shape
    half = 1
    while half < size:
        parts = table.reshape(-1, 2, half, columns)
        low, high = parts[:, 0], _reduced(parts[:, 1] * _roots(half, True))
        parts[:, 1], parts[:, 0] = _reduced(low + (PRIME - high)), _reduced(low + high)
        half *= 2
    return _reduced(table * np.uint64(pow(size, -1, int(PRIME))))


@cache
def _negated(size: int) -> np.ndarray:
    """Where each bit-reversed frequency has its negative."""
    place = np.zeros(1, np.int64)
    while len(place) < size:
        place = np.concatenate([2 * place, 2 * place + 1])
    back = np.empty(size, np.int64)
    back[place] = np.arange(size)
    return back[-place % size]


def _repeating_blocks(words: np.ndarray, block: int) -> np.ndarray:
    """(distance - block, number of block): blocks that occur again at that
    distance, from ``block`` to ``2 * block - 1``, and so does the next block."""
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(words * words))])
    count = len(words) // block - 2
    # sum of squares of the words that start anywhere, one column per block
    norms = _reduced(squares[block:] - squares[:-block])[:(count + 1) * block].reshape(-1, block).T
    columns = words[:(count + 2) * block].reshape(-1, block).T
    sign = np.where(np.arange(2 * block) < block, 1, int(PRIME) - 1).astype(np.uint64)[:, None]
    step = max(64, TABLE // (2 * block))
    found = []
    for start in range(0, count, step):
        stop = min(start + step + 1, count)
        table = np.zeros((2 * block, stop - start + 2), np.uint64)
        table[:block] = columns[:, start:stop + 2]
        table = _transform(table)
        # the next window is the next two blocks
        window = _reduced(table[:, 1:-1] + sign * table[:, 2:])
        products = _inverse(_reduced(table[_negated(2 * block), :-2] * window))[:block]
        same = _reduced(norms[0, start:stop] + norms[:, start + 1:stop + 1]) == _reduced(products * np.uint64(2))
        distance, number = np.nonzero(same[:, :-1] & same[:, 1:])
        found.append(np.stack([distance, number + start]))
    found = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return found[:, np.lexsort((found[1], found[0]))]


def _extended(words: np.ndarray, places: np.ndarray, distance: np.ndarray, limit: int, step: int) -> np.ndarray:
    """How many words from each place on, up to ``limit``, equal the word at
    the distance; ``step`` is the direction."""
    out = np.zeros(len(places), np.int64)
    rows = max(1, (1 << 20) // limit)
    for start in range(0, len(places), rows):
        part = slice(start, start + rows)
        at = np.maximum(places[part, None] + step * np.arange(limit), 0)
        differs = words[at] != words[at + distance[part, None]]
        out[part] = np.where(differs.any(1), differs.argmax(1), limit)
    return out


def find_runs(codes: list[np.ndarray]) -> np.ndarray:
    """(text, start, length, period) of all runs, one column each, ordered by
    these. Each text is an array of numbers; equal numbers are equal words."""
    runs = np.zeros((4, 0), np.int64)
    sizes = np.array([len(c) for c in codes], np.int64)
    highest = max((int(c.max()) for c in codes if len(c)), default=0)
    block = 1
    while len(long := np.flatnonzero(sizes >= max(SHORTEST, REPEATS * block))):
        # every text is preceded by a number of its own, so no match leaves it
        own = iter(range(highest + 1, highest + 2 + len(long) + 5 * block))
        pieces = [piece for k in long for piece in ([next(own)], codes[k])]
        words = np.concatenate([*pieces, list(own)]).astype(np.uint64)
        offsets = np.full(len(codes), -1, np.int64)
        offsets[long] = np.cumsum(sizes[long] + 1) - sizes[long]
        distance, number = _repeating_blocks(words, block)
        distance = distance + block
        # inside a run of a shorter period, only its multiples are found again
        reach = np.zeros(len(words), np.int64)
        known = runs[:, offsets[runs[0]] >= 0]
        begin = offsets[known[0]] + known[1]
        np.maximum.at(reach, begin, begin + known[2])
        new = np.maximum.accumulate(reach)[number * block] < (number + 2) * block + distance
        distance, number = distance[new], number[new]
        follows = (np.diff(distance, prepend=-1) == 0) & (np.diff(number, prepend=-2) == 1)
        first = np.flatnonzero(~follows)
        last = np.append(first[1:], len(number))[:len(first)] - 1
        distance, begin, end = distance[first], number[first] * block, (number[last] + 2) * block
        begin = begin - _extended(words, begin - 1, distance, block, -1)
        end = end + _extended(words, end, distance, block, 1) + distance
        whole = end - begin >= np.maximum(SHORTEST, REPEATS * distance)
        begin, end, distance = begin[whole], end[whole], distance[whole]
        text = long[np.searchsorted(offsets[long], begin, side="right") - 1]
        runs = np.concatenate([runs, np.stack([text, begin - offsets[text], end - begin, distance])], axis=1)
        block *= 2
    return runs[:, np.lexsort((runs[3], runs[1], runs[0]))]


def _kernel(ids: list, texts: list[bytes]) -> dict:
    words = [text.split() for text in texts]
    sizes = [len(w) for w in words]
    flat = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(np.split(flat, np.cumsum(sizes)[:-1]))
    out = {name.split()[0]: [] for name in RESULT.split(", ")}
    bounds = np.searchsorted(runs[0], np.arange(len(texts) + 1))
    for k, (doc_id, own) in enumerate(zip(ids, words, strict=True)):
        _, start, length, period = runs[:, bounds[k]:bounds[k + 1]]
        longest = [None] * 4
        if len(start):
            best = np.lexsort((period, start, -length))[0]
            longest = [int(v[best]) for v in (start, length, period)]
            longest.append(1000 * longest[1] // longest[2])
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in zip(start, length, period, strict=True))
        collapsed = b" ".join(own)
        values = [doc_id, len(start), *longest, hashlib.sha256(listed.encode()).hexdigest(),
                  hashlib.sha256(collapsed).hexdigest(), collapsed.decode()]
        for column, value in zip(out.values(), values, strict=True):
            column.append(value)
    # a batch without runs has columns of nulls only
    longest = ("start", "length", "period", "exponent_milli")
    return out | {name: pa.array(out[name], pa.int64()) for name in longest}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of repeated words and keep the first period of each.

    Words end at ASCII white space and are numbered from 0. Per document: the
    number of runs; start, length, period and thousandths of repeats of the
    longest (of the first, then the shorter period, on ties; null without a
    run); checksums of the list of runs and of the text that is left, its words
    joined by one space; that text.

    A null text counts as empty. Repeated rows and rows without an id are
    treated one by one; other columns are ignored."""
    return map_documents(docs, _kernel, RESULT)

"""Byte-level BPE encoding and decoding with array-based pre-tokenisation.

Texts are split the way the byte-level pattern splits them (contractions,
words, numbers and other runs with one leading space, white space), without
running a regular expression: code points are mapped to classes, an
associative scan over per-character transition functions carries the state of
contractions, and the boundaries follow from arrays. Each distinct slice is
merged once and cached; offsets are kept, so ids decode to the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amrscope.llm.text import map_documents

OTHER, LETTER, NUMBER, SPACE, END = range(5)
CACHED_PIECES = 400_000
# Slices with more bytes are merged with a heap and not cached.
LONG_PIECE = 100
# White space beyond the categories Zs, Zl and Zp.
CONTROL_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85)
# What may follow an apostrophe, by length.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")


@lru_cache(maxsize=1)
def codepoint_classes() -> np.ndarray:
    """Class of every code point; one past the last marks a text's end."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table = np.append(table, np.uint8(END))
    table[list(CONTROL_SPACES)] = SPACE
    return table


# States of the contraction automaton: no contraction, one or two letters of
# one still to come, just behind one. A transition function over the four
# states is packed into a byte, two bits for each state's successor.
FREE, ONE_LEFT, TWO_LEFT, BEHIND = range(4)


def _pack(successors: tuple[int, int, int, int]) -> int:
    return sum(s << (2 * i) for i, s in enumerate(successors))


PLAIN = _pack((FREE, BEHIND, ONE_LEFT, FREE))
OPENS_ONE = _pack((ONE_LEFT, BEHIND, ONE_LEFT, ONE_LEFT))
OPENS_TWO = _pack((TWO_LEFT, BEHIND, ONE_LEFT, TWO_LEFT))


@lru_cache(maxsize=1)
def compositions() -> np.ndarray:
    """``table[f, g]``: first f, then g."""
    f, g = np.arange(256)[:, None], np.arange(256)[None, :]
    out = np.zeros((256, 256), np.int64)
    for state in range(4):
        out |= ((g >> (2 * ((f >> (2 * state)) & 3))) & 3) << (2 * state)
    return out.astype(np.uint8)


def scan_states(functions: np.ndarray, width: int = 256) -> np.ndarray:
    """State before each character: rows are composed side by side, then the
    row results one after another."""
    table = compositions()
    identity = _pack((0, 1, 2, 3))
    rows = -(-len(functions) // width)
    grid = np.full(rows * width, identity, np.uint8)
    grid[:len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for j in range(1, width):
        grid[j] = table[grid[j - 1], grid[j]]
    start, entry = FREE, np.empty(rows, np.uint8)
    for i, whole in enumerate(grid[-1].tolist()):
        entry[i] = start
        start = (whole >> (2 * start)) & 3
    after = ((grid >> (2 * entry)) & 3).T.reshape(-1)
    return np.concatenate(([FREE], after[:len(functions) - 1])).astype(np.uint8)


def boundaries(points: np.ndarray) -> np.ndarray:
    """Where slices start in code points that end with an end mark."""
    kind = codepoint_classes()[points]
    before = np.concatenate(([END], kind[:-1])).astype(np.uint8)
    after = np.append(kind[1:], np.uint8(END))
    blank = points == 32
    attached = np.concatenate(([False], blank[:-1])) & (kind != SPACE) & (kind != END)
    start = (kind != before) & ~attached
    # the last space of a run belongs to, or stands before, what follows
    start |= (kind == SPACE) & (after != SPACE) & (after != END)
    quotes = np.flatnonzero((points == 39) & start & (after == LETTER))
    if len(quotes):
        functions = np.full(len(points), PLAIN, np.uint8)
        first = points[quotes + 1]
        second = points[np.minimum(quotes + 2, len(points) - 1)]
        one = np.isin(first, [ord(c) for c in ONE_LETTER])
        two = np.zeros(len(quotes), bool)
        for a, b in TWO_LETTERS:
            two |= (first == ord(a)) & (second == ord(b))
        functions[quotes[one]] = OPENS_ONE
        functions[quotes[two]] = OPENS_TWO
        state = scan_states(functions)
        start = (start & (state != ONE_LEFT) & (state != TWO_LEFT)) | (state == BEHIND)
    return np.flatnonzero(start | (kind == END))


def split_texts(texts: list[str]) -> list[list[str]]:
    """Slices of each text; joined they give the text back."""
    whole = "\0".join(texts) + "\0"
    points = np.frombuffer(whole.encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    points[ends] = sys.maxunicode + 1
    starts = boundaries(points)
    stops = np.searchsorted(starts, ends)
    offsets = starts.tolist()
    out, first = [], 0
    for stop in stops.tolist():
        out.append([whole[a:b] for a, b in zip(offsets[first:stop], offsets[first + 1:stop + 1])])
        first = stop + 1
    return out


class ByteBpe:
    """Ids of a rank file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.encoded: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank until none can be joined."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONG_PIECE:
            return self.merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        far = len(ranks)
        costs = [ranks.get(a + b, far) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < far:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = ranks.get(parts[i - 1] + parts[i], far)
            if i < len(costs):
                costs[i] = ranks.get(parts[i] + parts[i + 1], far)
        return [ranks[p] for p in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same joins in n log n steps: a heap of (rank, start, stop) of
        neighbours; entries whose parts have changed since are skipped."""
        ranks, n = self.ranks, len(piece)
        stops, starts = list(range(1, n + 1)), list(range(-1, n))  # of the part at, and before, a start
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = stops[start]
            if not middle or middle == n or stops[middle] != stop:
                continue
            stops[start], stops[middle], starts[stop] = stop, 0, start
            for a, b in ((starts[start], stop), (start, stops[stop] if stop < n else 0)):
                if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                    heapq.heappush(heap, (rank, a, b))
        out, at = [], 0
        while at < n:
            out.append(ranks[piece[at:stops[at]]])
            at = stops[at]
        return out

    def piece_ids(self, piece: str) -> str:
        """Decimal ids of a slice, joined by commas; cached."""
        if len(piece) > LONG_PIECE:
            return ",".join(map(str, self.merge(piece.encode())))
        try:
            return self.encoded[piece]
        except KeyError:
            if len(self.encoded) >= CACHED_PIECES:
                self.encoded.clear()
            ids = ",".join(map(str, self.merge(piece.encode())))
            return self.encoded.setdefault(piece, ids)

    def piece_bytes(self, ids: str) -> bytes:
        """The bytes of ids joined by commas; cached."""
        if len(ids) > 6 * LONG_PIECE:
            return self.decode(map(int, ids.split(",")))
        try:
            return self.decoded[ids]
        except KeyError:
            if len(self.decoded) >= CACHED_PIECES:
                self.decoded.clear()
            return self.decoded.setdefault(ids, self.decode(map(int, ids.split(","))))

    def encode(self, text: str) -> list[int]:
        return [int(i) for piece in split_texts([text])[0] for i in self.piece_ids(piece).split(",")]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again. One row per document:
    ``n_tokens``, and sha256 digests of the ids (decimal, joined by commas) and
    of the decoded bytes; ``with_ids`` adds the ids. Null and empty texts have
    no tokens.

    ``path`` names the rank file as the executors see it."""
    path = path or rank_file()

    def kernel(ids, texts):
        bpe = load_bpe(path)
        counts, digests, decoded, numbers = [], [], [], []
        for pieces in split_texts([t.decode() for t in texts]):
            parts = list(map(bpe.piece_ids, pieces))
            joined = ",".join(parts)
            counts.append(joined.count(",") + 1 if joined else 0)
            digests.append(hashlib.sha256(joined.encode()).hexdigest())
            decoded.append(hashlib.sha256(b"".join(map(bpe.piece_bytes, parts))).hexdigest())
            if with_ids:
                numbers.append(np.array(joined.split(",") if joined else [], np.int32))
        out = {"doc_id": ids, "n_tokens": counts, "ids_sha256": digests, "decoded_sha256": decoded}
        return out | {"ids": pa.array(numbers, pa.list_(pa.int32()))} if with_ids else out

    return map_documents(docs, kernel, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                         + ", ids array<int>" * with_ids)

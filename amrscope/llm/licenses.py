"""Licence scan: finds text blocks that contain known licence notices.

A block is a line of a document or, as notices are often wrapped, a window of
words across lines that is little longer than the notice. A notice is a set of
words, found where a block contains at least the threshold share of them. As in a
prefix-filtered set join, words are ordered from the rarest in the corpus, and
a line is compared only if it holds one of the notice's first words, is long
enough, and still can reach the threshold from the position of the first
common word. The notices are a fixed list; the blocks are never paired with
each other.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.llm.text import map_documents, slices

CONTAINMENT = 0.9
# Label and wording of short notices and opening sentences of public licences.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
)
# Consecutive words that name a licence, and the label they give.
PHRASES = (
    (b"mit license", "mit"),
    (b"apache license", "apache"),
    (b"general public license", "gpl"),
)
# Words are runs of letters and digits in ASCII and of anything beyond it.
KEPT = re.compile(rb"[0-9a-z\x80-\xff]")
TO_SPACE = bytes(c if KEPT.match(bytes([c])) else 32 for c in range(256))


def notice_words(notices=NOTICES) -> list[bytes]:
    return sorted({w.encode() for _, text in notices for w in text.split()})


def word_frequencies(docs: DataFrame, vocabulary: list[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs."""
    wanted = frozenset(vocabulary)

    def count(batches):
        found = dict.fromkeys(vocabulary, 0)
        for _, texts in slices(batches):
            for text in texts:
                for word in wanted.intersection(text.lower().translate(TO_SPACE).split()):
                    found[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(found), "n": pa.array(found.values(), pa.int64())})

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {w: 0 for w in vocabulary} | {bytes(r.word): r.n for r in rows}


def most_together(words: list[bytes], notice: frozenset[bytes], reach: int) -> int:
    """Most distinct words of the notice among ``reach`` consecutive words."""
    held: deque[tuple[int, bytes]] = deque()
    times: Counter[bytes] = Counter()
    most = 0
    for i, word in enumerate(words):
        if word in notice:
            held.append((i, word))
            times[word] += 1
            while held[0][0] <= i - reach:
                gone = held.popleft()[1]
                times[gone] -= 1
                if not times[gone]:
                    del times[gone]
            most = max(most, len(times))
    return most


class NoticeIndex:
    """Notices by their prefix words under the corpus-wide frequency order."""

    def __init__(self, frequencies: dict[bytes, int], notices=NOTICES, containment: float = CONTAINMENT):
        rank = {w: i for i, (w, _) in enumerate(sorted(frequencies.items(), key=lambda x: (x[1], x[0])))}
        self.by_word: dict[bytes, list[tuple[int, int]]] = {}
        self.notices = []
        self.windows = []
        for k, (label, text) in enumerate(notices):
            words = sorted({w.encode() for w in text.split()}, key=rank.__getitem__)
            least = math.ceil(containment * len(words) - 1e-9)
            self.notices.append((label, words, least))
            self.windows.append((label, frozenset(words), least, math.ceil(len(text.split()) / containment)))
            for position, word in enumerate(words[:len(words) - least + 1]):
                self.by_word.setdefault(word, []).append((k, position))
        self.prefixes = frozenset(self.by_word)

    def scan(self, block: list[bytes]) -> list[tuple[str, float]]:
        """(label, containment) of every notice the block contains."""
        words = set(block)
        out = []
        seen = set()
        for prefix in self.prefixes & words:
            for k, position in self.by_word[prefix]:
                label, notice, least = self.notices[k]
                if k in seen or len(words) < least or len(notice) - position < least:
                    continue
                seen.add(k)
                common = len(words.intersection(notice))
                if common >= least:
                    out.append((label, common / len(notice)))
        return out

    def scan_windows(self, words: list[bytes], present: set[bytes]) -> list[tuple[str, float]]:
        """(label, containment) of every notice that a window of the text
        contains; ``present`` are the text's distinct words."""
        out = []
        for label, notice, least, reach in self.windows:
            if len(notice & present) >= least and (common := most_together(words, notice, reach)) >= least:
                out.append((label, common / len(notice)))
        return out


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand one after another."""
    n = len(phrase)
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i:i + n] == phrase]


def scan_licenses(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: ``n_words``; places of the naming phrases
    (``n_base``, ``first_word``, ``last_word``, ``base_labels``); ``labels``
    with those of contained notices added; ``score``, the largest containment
    (1 where a phrase stands). Null and empty texts have no words or labels."""
    index = NoticeIndex(word_frequencies(docs, notice_words()), containment=containment)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES]
    ends = {phrase[-1] for phrase, _ in phrases}

    def kernel(ids, texts):
        rows = []
        for text in texts:
            text = text.lower()
            words = text.translate(TO_SPACE).split()
            starts, base, labels, score = [], set(), set(), 0.0
            present = set(words)
            if ends & present:
                for phrase, label in phrases:
                    if found := phrase_starts(words, phrase):
                        starts += found
                        base.add(label)
                        score = 1.0
            if index.prefixes & present:
                found = index.scan_windows(words, present)
                for line in text.split(b"\n"):
                    found += index.scan(line.translate(TO_SPACE).split())
                for label, share in found:
                    labels.add(label)
                    score = max(score, share)
            rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | labels)), score))
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        columns = dict(zip(names, map(list, zip(*rows))))
        for name in ("first_word", "last_word"):
            columns[name] = pa.array(columns[name], pa.int64())
        return {"doc_id": ids, **columns}

    return map_documents(docs, kernel, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                         "base_labels string, labels string, score double")

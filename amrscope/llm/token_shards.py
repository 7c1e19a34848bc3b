"""Token ids of whole documents, stored as grammar-compressed shards.

Documents in ascending order of id are encoded and cut into shards. Within a
shard, Re-Pair rounds replace frequent neighbouring ids by new symbols; a
shard stores the rules, the length each symbol expands to and the offset of
each document, so one document is decoded without the others.

A stored table has one row per shard: ``part`` and ``before`` (tokens before
the shard within its part) give its place in the whole sequence.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from amrscope.llm.text import slices

END_ID = 1
END_BYTES = END_ID.to_bytes(2, "little")
# Symbols are stored in two bytes: ids below the first, rules from it on.
FIRST_RULE, MAX_SYMBOLS = 49_408, 65_536
ROUNDS = 4
MIN_TIMES = 16
SLOTS = 1 << 20
CACHED_WORDS = 1_000_000
# Words of letters that are encoded as one text.
JOINED_WORDS = 500
PUNCTUATION = string.punctuation.encode()
SHARD_COLUMNS = ("part long, before long, n_tokens long, doc_ids array<long>, offsets binary, rules binary, "
                 "lengths binary, symbols binary")


class WordEncoder:
    """Encodes texts word by word: white space always separates tokens in the
    tokenizer, so a text's ids are those of its words, which are cached."""

    def __init__(self, path: str):
        # a task has one core; more threads would only take others' time
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.closing = np.zeros(FIRST_RULE, bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each followed by the end id, and
        where each text starts; the last offset is the number of ids."""
        words = pc.ascii_split_whitespace(pa.array([t + b" \x00" for t in texts], pa.large_binary()).cast(pa.large_string()))
        places = words.flatten().dictionary_encode()
        _, bounds, data = places.dictionary.buffers()
        raw, bounds = data.to_pybytes(), np.frombuffer(bounds, np.int64, len(places.dictionary) + 1).tolist()
        distinct = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        self.learn(distinct)
        # a zero byte closes each text and stands for the end id
        last = words.offsets.to_numpy()[1:] - 1
        index = places.indices.to_numpy().copy()
        index[last] = len(distinct)
        found = [*map(self.known.__getitem__, distinct), END_BYTES]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 2
        starts, counts = np.cumsum(lengths) - lengths, lengths[index]
        ends = np.cumsum(counts)
        source = np.repeat(starts[index] - ends + counts, counts) + np.arange(ends[-1])
        return np.frombuffer(b"".join(found), "<u2")[source], np.concatenate(([0], ends[last]))

    def learn(self, words: list[bytes]) -> None:
        """Put all these words into the cache."""
        if len(self.known) >= CACHED_WORDS:
            self.known = {b"": b""}
        known = self.known
        parts = {w: word_parts(w) for w in words if w not in known}
        new = [w.decode() for w in {p for pair in parts.values() for p in pair} if w not in known]
        plain = [w for w in new if w.isalpha()]
        for at in range(0, len(plain), JOINED_WORDS):
            self.learn_plain(plain[at:at + JOINED_WORDS])
        self.learn_each([w for w in new if not w.isalpha()])
        known.update([(w, known[core] + known[tail]) for w, (core, tail) in parts.items()])

    def learn_plain(self, words: list[str]) -> None:
        """Words of letters, encoded as one text. Each has one closing token at
        least, so where their numbers agree, these part the words."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u2")
        ends = (2 * (np.flatnonzero(self.closing[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return self.learn_each(words)
        raw = ids.tobytes()
        self.known.update([(w.encode(), raw[a:b]) for w, a, b in zip(words, [0] + ends, ends)])

    def learn_each(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update([(w.encode(), array("H", e.ids).tobytes()) for w, e in zip(words, encoded)])


def word_parts(word: bytes) -> tuple[bytes, bytes]:
    """A word without the punctuation behind it, and that punctuation. The
    tokenizer ignores case and always parts the two behind an ASCII letter or
    digit, so both are encoded once for many words."""
    core = word.rstrip(PUNCTUATION)
    if not core[-1:].isalnum():
        core = word
    return core.lower() if core.isascii() else core, word[len(core):]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def word_vocabulary(folder: str | None = None) -> str:
    """The word-end BPE file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pair_slots(keys: np.ndarray) -> np.ndarray:
    """A hash of each pair key, below SLOTS."""
    return ((keys * np.uint32(2654435761)) >> np.uint32(12)).astype(np.int32)


def frequent_pairs(keys: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pair keys, at most ``room`` and one for each slot,
    and a table from slots to them."""
    pairs, counts = np.unique(keys, return_counts=True)
    often = np.flatnonzero(counts >= MIN_TIMES)
    often = often[np.argsort(counts[often], kind="stable")[-room:]]
    # the most frequent pair of a slot is written last; others wait for the next round
    table, slots = np.zeros(SLOTS, np.int32), pair_slots(pairs[often])
    table[slots] = np.arange(len(often))
    pairs = pairs[often[table[slots] == np.arange(len(often))]]
    table[pair_slots(pairs)] = np.arange(len(pairs))
    return pairs, table


def compress(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one shard: (rules, lengths, symbols, offsets).

    ``offsets`` hold each document's start and the end; no pair reaches over
    them. Every round replaces its frequent pairs from left to right."""
    symbols, offsets = ids.astype(np.uint16), offsets.copy()
    rules = np.zeros((0, 2), np.uint16)
    lengths = np.ones(FIRST_RULE, np.int64)
    for _ in range(ROUNDS):
        room = MAX_SYMBOLS - FIRST_RULE - len(rules)
        if len(symbols) < 2 or not room:
            break
        keys = (symbols[:-1].astype(np.uint32) << 16) | symbols[1:]
        inside = np.ones(len(keys), bool)
        ends = offsets[1:-1] - 1
        inside[ends[(ends >= 0) & (ends < len(keys))]] = False
        # half of the room is left to later rounds, which see longer symbols
        pairs, table = frequent_pairs(keys[inside], max(1, room // 2))
        if not len(pairs):
            break
        rule = table[pair_slots(keys)]
        at = np.flatnonzero((pairs[rule] == keys) & inside)
        # of neighbouring hits, every second is taken
        fresh = np.concatenate(([True], np.diff(at) > 1))
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols[at] = FIRST_RULE + len(rules) + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        symbols = symbols[keep]
        new = np.stack([pairs >> 16, pairs & 0xFFFF], axis=1).astype(np.uint16)
        lengths = np.concatenate([lengths, lengths[new[:, 0]] + lengths[new[:, 1]]])
        rules = np.concatenate([rules, new])
    return rules, lengths[FIRST_RULE:], symbols, offsets


class Shard:
    """Random access to the documents of a stored shard."""

    def __init__(self, rules: bytes, lengths: bytes, symbols: bytes, offsets: bytes):
        pairs = np.frombuffer(rules, "<u2").reshape(-1, 2)
        self.symbols, self.offsets = np.frombuffer(symbols, "<u2"), np.frombuffer(offsets, "<i8")
        self.lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), np.frombuffer(lengths, "<i4")])
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))[:-1]
        # rules refer to earlier symbols only, so one pass expands them all
        self.expanded = np.empty(int(self.lengths.sum()), np.uint16)
        self.expanded[:FIRST_RULE] = np.arange(FIRST_RULE)
        starts, lens = self.starts.tolist(), self.lengths.tolist()
        for k, (a, b) in enumerate(pairs.tolist(), FIRST_RULE):
            middle = starts[k] + lens[a]
            self.expanded[starts[k]:middle] = self.expanded[starts[a]:starts[a] + lens[a]]
            self.expanded[middle:middle + lens[b]] = self.expanded[starts[b]:starts[b] + lens[b]]

    def document(self, k: int) -> np.ndarray:
        """All ids of the shard's k-th document."""
        symbols = self.symbols[self.offsets[k]:self.offsets[k + 1]]
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        source = np.repeat(self.starts[symbols] - ends + lengths, lengths) + np.arange(ends[-1])
        return self.expanded[source]


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str | None = None) -> str:
    """Encode every whole text, append the end id, and write the shards to
    ``folder`` in ascending order of id (nulls first; equal ids by text). Null
    and empty texts hold the end id alone."""
    tokenizer = tokenizer or word_vocabulary()

    def run(batches):
        encoder, before, part = load_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for ids, texts in slices(batches):
            tokens, offsets = encoder.encode(texts)
            n = len(tokens)
            rules, lengths, symbols, offsets = compress(tokens, offsets)
            yield pa.RecordBatch.from_pydict({
                "part": [part], "before": [before], "n_tokens": [n], "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "offsets": [offsets.astype("<i8").tobytes()], "rules": [rules.astype("<u2").tobytes()],
                "lengths": [lengths.astype("<i4").tobytes()], "symbols": [symbols.astype("<u2").tobytes()]})
            before += n

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, SHARD_COLUMNS).write.option("compression", "zstd").parquet(folder))
    return folder


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over its ids as 32-bit numbers."""
    shards = spark.read.parquet(folder)
    # one row per written part, as many as the write had tasks
    totals = sorted((r.part, r.n) for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    starts = dict(zip([p for p, _ in totals], np.cumsum([0] + [n for _, n in totals]).tolist()))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["rules"], row["lengths"], row["symbols"], row["offsets"])
                start, out = starts[row["part"]] + row["before"], []
                for k in range(len(row["doc_ids"])):
                    ids = shard.document(k)
                    out.append((start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                columns = dict(zip(("start", "n_tokens", "ids_crc32"), map(list, zip(*out))))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_ids"], pa.int64()), **columns})

    return (shards.select("part", "before", "doc_ids", "offsets", "rules", "lengths", "symbols")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))

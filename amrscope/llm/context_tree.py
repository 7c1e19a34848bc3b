"""Language-model scores by context-tree weighting.

A text is a sequence of words, each closed by a space, and an end. Every byte
is predicted bit by bit from up to ``DEPTH`` bytes before it, across the ends
of words.
For each node of the bit tree, the Krichevsky-Trofimov estimates of all
context lengths are mixed with the weights that context-tree weighting gives
them after the training texts.

The corpus is written once as blocks of word numbers. Each block lists its
distinct strings of a context and the byte after it; these are counted and
priced in groups with the same two nearest context bytes, and the prices return
to the blocks. Strings travel as packed arrays, one row per block and group,
without the two bytes that name the group. Tasks take their groups in order and
hold some at a time, however many there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.llm.text import SLICE_BYTES, remainder, slices

DEPTH = 5
BLOCK_BYTES = 16 << 20
# Bits of a string below its two nearest context bytes.
GROUP_SHIFT = 8 * (DEPTH - 1)
# Strings of one task that wait until equal ones are added up.
HELD_STRINGS = 1_000_000
# Strings whose trees are in memory at once; a larger group comes alone.
TREE_STRINGS = 60_000
# Listed strings of a block that are added up at once, about.
ADDED_STRINGS = 500_000


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series above 8, reached by the recurrence."""
    shift = sum(np.log(x + i) for i in range(8))
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to the counted bits."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def text_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(strings, lengths): for each byte of each text, that byte in the lowest
    position and its context above, the nearest byte highest; and the number
    of strings of each text. Before a text stand zeros."""
    pad = b"\0" * DEPTH
    data = np.frombuffer(b"".join(pad + t for t in texts), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    out = data.copy()
    for d in range(1, DEPTH + 1):
        out[d:] |= data[:-d] << (8 * (DEPTH + 1 - d))
    inside = np.ones(len(data), bool)
    inside[((np.cumsum(lengths + DEPTH) - lengths - DEPTH)[:, None] + np.arange(DEPTH)).ravel()] = False
    return out[inside], lengths


def add_up(strings: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings in ascending order and their summed counts."""
    own, at = np.unique(np.concatenate(strings), return_inverse=True)
    return own, np.bincount(at, np.concatenate(times), len(own)).astype(np.int64)


def add_up_groups(strings: list[np.ndarray], times: list[np.ndarray], limit: int = ADDED_STRINGS
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for lists that are each in ascending order, some whole groups at
    a time: about ``limit`` strings, or one group with more."""
    longest = max(strings, key=len)
    step = max(1, limit * len(longest) // max(1, sum(map(len, strings))))
    edges = np.unique(longest[step::step] >> GROUP_SHIFT << GROUP_SHIFT)
    cuts = [np.concatenate(([0], np.searchsorted(own, edges), [len(own)])) for own in strings]
    for k in range(len(edges) + 1):
        parts = [slice(c[k], c[k + 1]) for c in cuts]
        yield add_up([own[p] for own, p in zip(strings, parts)], [n[p] for n, p in zip(times, parts)])


def packed(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second bytes and so on: the high
    ones are mostly equal, so shuffles compress them to little."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def by_group(strings: np.ndarray, values: np.ndarray) -> dict[str, list]:
    """Sorted strings and their values as packed rows, one per group."""
    group = strings >> GROUP_SHIFT
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(starts[1:], len(group))
    # the bytes below the group's own fill 32 bits
    lower = strings.astype(np.uint32)
    return {"near": group[starts], "strings": pa.array([packed(lower[a:b]) for a, b in zip(starts, ends)], pa.binary()),
            "packed": pa.array([packed(values[a:b]) for a, b in zip(starts, ends)], pa.binary())}


def group_strings(near: int, data: bytes) -> np.ndarray:
    """The strings of a packed row."""
    return unpacked(data, np.uint32).astype(np.int64) | (near << GROUP_SHIFT)


def looked_up(known: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked string; ``known`` is sorted and has all of them.
    In order, they are found several times faster."""
    order = np.argsort(asked)
    out = np.empty(len(asked), values.dtype)
    out[order] = values[np.searchsorted(known, asked[order])]
    return out


class BitTrees:
    """Context trees of all bit nodes over a set of strings, from contexts of
    ``top`` bytes down to ``DEPTH`` bytes."""

    def __init__(self, strings: np.ndarray, times: np.ndarray, top: int):
        self.top = top
        symbol = strings & 255
        bits = np.arange(7, -1, -1)
        node = (symbol[:, None] | 256) >> (bits + 1)
        self.bit = (symbol[:, None] >> bits) & 1
        self.levels = {}
        children = None
        for depth in range(DEPTH, top - 1, -1):
            context = strings >> (8 * (DEPTH + 1 - depth)) if depth else np.zeros_like(strings)
            keys, at = np.unique((context[:, None] << 8) | node, return_inverse=True)
            at = at.reshape(node.shape)
            ones = np.bincount(at.ravel(), (self.bit * times[:, None]).ravel(), len(keys))
            zeros = np.bincount(at.ravel(), np.repeat(times, 8), len(keys)) - ones
            own = log_estimate(zeros, ones)
            if children is None:
                weighted, below = own, None
            else:
                # every child is added once to the node above it
                deeper, deeper_at = children
                parent = np.zeros(len(deeper), np.int64)
                parent[deeper_at.ravel()] = at.ravel()
                below = np.bincount(parent, deeper, len(keys))
                weighted = np.logaddexp(own, below) - math.log(2)
            self.levels[depth] = (keys, at, zeros, ones, own, below, weighted)
            children = (weighted, at)

    def chance_of_one(self) -> np.ndarray:
        """Mixed probability of a one at each string's eight bit nodes, as
        seen from contexts of ``top`` bytes."""
        mixed = None
        for depth in range(DEPTH, self.top - 1, -1):
            _, at, zeros, ones, own, below, _ = self.levels[depth]
            estimate = ((ones + 0.5) / (zeros + ones + 1.0))[at]
            if mixed is None:
                mixed = estimate
            else:
                share = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))[at]
                mixed = share * estimate + (1 - share) * mixed
        return mixed


def upper_levels(rows: pa.Table) -> dict[int, tuple[float, float]]:
    """For each bit node below a two-byte context: (a, b) such that its mixed
    probability p becomes a + b * p once contexts of one and no byte are mixed
    in."""
    keys = rows["node"].to_numpy()
    zeros, ones, weighted = (rows[c].to_numpy() for c in ("zeros", "ones", "weighted"))
    a, b = np.zeros(len(keys)), np.ones(len(keys))
    at_key, at = keys, np.arange(len(keys))
    for _ in range(2):
        # drop the farther context byte
        upper, inverse = np.unique((at_key >> 16 << 8) | (at_key & 255), return_inverse=True)
        zeros, ones, below = (np.bincount(inverse, x, len(upper)) for x in (zeros, ones, weighted))
        own = log_estimate(zeros, ones)
        weighted = np.logaddexp(own, below) - math.log(2)
        at, at_key = inverse[at], upper
        share = (1 / (1 + np.exp(np.clip(below - own, -700, 700))))[at]
        a = share * ((ones + 0.5) / (zeros + ones + 1.0))[at] + (1 - share) * a
        b = (1 - share) * b
    return dict(zip(keys.tolist(), zip(a.tolist(), b.tolist())))


def group_trees(batches: Iterator[pa.RecordBatch], limit: int = TREE_STRINGS) -> Iterator[tuple[np.ndarray, BitTrees]]:
    """Strings and their trees, some whole groups at a time: up to ``limit``
    strings, or one group with more."""
    strings, times, held = [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            own = group_strings(row["near"], row["strings"])
            if held and held + len(own) > limit:
                yield np.concatenate(strings), BitTrees(np.concatenate(strings), np.concatenate(times), 2)
                strings, times, held = [], [], 0
            strings.append(own)
            times.append(unpacked(row["packed"], np.int64).astype(float))
            held += len(own)
    if held:
        yield np.concatenate(strings), BitTrees(np.concatenate(strings), np.concatenate(times), 2)


def string_costs(counted: DataFrame) -> DataFrame:
    """(near, strings, packed): natural log probability of each string's last
    byte, from the counts of all groups.

    Strings with the same two nearest bytes are handled together: a group
    holds distinct strings, never their occurrences."""
    def tops(batches):
        for _, tree in group_trees(batches):
            keys, _, zeros, ones, _, _, weighted = tree.levels[2]
            yield pa.RecordBatch.from_pydict({"node": keys, "zeros": zeros, "ones": ones, "weighted": weighted})

    upper = upper_levels(counted.mapInArrow(tops, "node long, zeros double, ones double, weighted double").toArrow())

    def costs(batches):
        for own, tree in group_trees(batches):
            keys, at = tree.levels[2][:2]
            a, b = np.array([upper[k] for k in keys.tolist()]).T
            chance = a[at] + b[at] * tree.chance_of_one()
            cost = np.log(np.where(tree.bit == 1, chance, 1 - chance)).sum(1)
            order = np.argsort(own)
            yield pa.RecordBatch.from_pydict(by_group(own[order], cost[order].astype(np.float32)))

    return counted.mapInArrow(costs, "near long, strings binary, packed binary")


def block_texts(words: list[bytes], numbers: np.ndarray, n_tokens: list[int]):
    """(index of the first text, texts) of a block, a slice at a time."""
    closed = [w + b" " if w else b"\0" for w in words]
    texts, size, start, first = [], 0, 0, 0
    for k, n in enumerate(n_tokens):
        text = b"".join(map(closed.__getitem__, numbers[start:start + n].tolist()))
        start += n
        if texts and size + len(text) > SLICE_BYTES:
            yield first, texts
            texts, size, first = [], 0, k
        texts.append(text)
        size += len(text)
    yield first, texts


def block_strings(blocks: DataFrame, modulus: int, held_out: int) -> DataFrame:
    """(block, near, strings, packed): each block's distinct strings with
    their counts in the training texts."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                trained = np.array([remainder(i, modulus) != held_out for i in row["doc_ids"]])
                strings, times = [], []
                for first, texts in block_texts(row["words"], unpacked(row["numbers"], np.int32), row["n_tokens"]):
                    found, lengths = text_strings(texts)
                    counted = np.repeat(trained[first:first + len(texts)], lengths)
                    own, n = np.unique(found[counted], return_counts=True)
                    other = np.unique(found[~counted])
                    strings += [own, other]
                    times += [n.astype(np.int32), np.zeros(len(other), np.int32)]
                for own, n in add_up_groups(strings, times):
                    out = by_group(own, n.astype(np.int32))
                    yield pa.RecordBatch.from_pydict({"block": np.full(len(out["near"]), row["block"])} | out)

    return (blocks.select("block", "doc_ids", "n_tokens", "words", "numbers")
            .mapInArrow(run, "block long, near long, strings binary, packed binary"))


def count_strings(listed: DataFrame) -> DataFrame:
    """(near, strings, packed): the distinct strings of all blocks with their
    counts, one row per group."""
    def run(batches):
        strings, times, held, least, last = [], [], 0, HELD_STRINGS, None
        for batch in batches:
            for near, own, n in zip(*(batch.column(c).to_pylist() for c in ("near", "strings", "packed"))):
                if held > least:
                    merged = add_up(strings, times)
                    if near == last:
                        strings, times = ([x] for x in merged)
                        held = len(merged[0])
                        least = max(HELD_STRINGS, 2 * held)
                    else:
                        yield pa.RecordBatch.from_pydict(by_group(*merged))
                        strings, times, held, least = [], [], 0, HELD_STRINGS
                strings.append(group_strings(near, own))
                times.append(unpacked(n, np.int32))
                held += len(strings[-1])
                last = near
        if strings:
            yield pa.RecordBatch.from_pydict(by_group(*add_up(strings, times)))

    return (listed.select("near", "strings", "packed").repartition("near").sortWithinPartitions("near")
            .mapInArrow(run, "near long, strings binary, packed binary"))


def return_costs(listed: DataFrame, costs: DataFrame) -> DataFrame:
    """(block, near, strings, packed): the cost of each string of each block."""
    def run(batches):
        known = values = None
        for batch in batches:
            blocks, groups, asked, found = [], [], [], []
            for near, block, strings, cost in zip(*(batch.column(c).to_pylist() for c in ("near", "block", "strings", "packed"))):
                own = unpacked(strings, np.uint32)
                if block < 0:
                    known, values = own, unpacked(cost, np.float32)
                else:
                    blocks.append(block)
                    groups.append(near)
                    asked.append(strings)
                    found.append(packed(values[np.searchsorted(known, own)]))
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int64()), "near": pa.array(groups, pa.int64()),
                                              "strings": pa.array(asked, pa.binary()), "packed": pa.array(found, pa.binary())})

    # a group's costs come before the blocks that ask for them
    rows = costs.select("near", F.lit(-1).cast("long").alias("block"), "strings", "packed").union(
        listed.select("near", "block", "strings", F.lit(None).cast("binary")))
    return (rows.repartition("near").sortWithinPartitions("near", "block")
            .mapInArrow(run, "block long, near long, strings binary, packed binary"))


def write_blocks(docs: DataFrame, folder: str, modulus: int, held_out: int) -> None:
    """One row per block of documents: their ids and token counts, the
    block's words with their training counts, and the texts as word numbers."""
    def run(batches):
        part = TaskContext.get().partitionId() << 32
        for k, (ids, texts) in enumerate(slices(batches, BLOCK_BYTES)):
            number: defaultdict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            number[b""]
            coded = [np.fromiter(map(number.__getitem__, [*t.lower().split(), b""]), np.int32) for t in texts]
            trained = [c for c, i in zip(coded, ids) if remainder(i, modulus) != held_out]
            times = np.bincount(np.concatenate(trained), minlength=len(number)) if trained else np.zeros(len(number), int)
            yield pa.RecordBatch.from_pydict({
                "block": [part | k], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "n_tokens": [list(map(len, coded))],
                "words": pa.array([list(number)], pa.list_(pa.binary())), "times": pa.array([times], pa.list_(pa.int64())),
                "numbers": [packed(np.concatenate(coded))]})

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(run, "block long, doc_ids array<long>, n_tokens array<long>, words array<binary>, times array<long>, "
                 "numbers binary").write.option("compression", "zstd").parquet(folder))


def score_documents(spark: SparkSession, docs: DataFrame, folder: str, modulus: int = 5, held_out: int = 1) -> DataFrame:
    """One row per document, A-Z taken as a-z: ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the context
    tree), both log10 of the text's probability. Null texts are empty."""
    write_blocks(docs, f"{folder}/blocks", modulus, held_out)
    blocks = spark.read.parquet(f"{folder}/blocks")
    listed = (blocks.select("block", F.posexplode(F.arrays_zip("words", "times")).alias("number", "entry"))
              .select("block", "number", F.col("entry.words").alias("word"), F.col("entry.times").alias("times")))
    listed.groupBy("word").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_train, n_distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()

    block_strings(blocks, modulus, held_out).write.option("compression", "zstd").parquet(f"{folder}/block-strings")
    strings = spark.read.parquet(f"{folder}/block-strings")
    count_strings(strings).write.parquet(f"{folder}/strings")
    string_costs(spark.read.parquet(f"{folder}/strings")).write.parquet(f"{folder}/costs")
    none = F.lit(None)
    returned = (listed.select("block", "number", "word").join(words, "word")
                .select(F.col("block").alias("of_block"), "number", "times", none.cast("long").alias("near"),
                        none.cast("binary").alias("strings"), none.cast("binary").alias("packed"))
                .union(return_costs(strings, spark.read.parquet(f"{folder}/costs"))
                       .select("block", none.cast("int"), none.cast("long"), "near", "strings", "packed")))
    total = n_train + 0.5 * (n_distinct + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return left.select([])
        counted = right.filter(pc.is_valid(right["number"]))
        times = counted["times"].to_numpy()[np.argsort(counted["number"].to_numpy())]
        # a group comes once and in order, so with the groups in order all strings are
        priced = right.filter(pc.is_valid(right["strings"])).select(["near", "strings", "packed"]).sort_by("near")
        known = np.concatenate([group_strings(n.as_py(), s.as_py()) for n, s in zip(priced["near"], priced["strings"])])
        cost = np.concatenate([unpacked(c.as_py(), np.float32) for c in priced["packed"]])
        row = left.to_pylist()[0]
        numbers = unpacked(row["numbers"], np.int32)
        starts = np.concatenate(([0], np.cumsum(row["n_tokens"])))[:-1]
        per_text = lambda values: np.add.reduceat(values[numbers], starts)
        ids, scores = row["doc_ids"], []
        for _, texts in block_texts(row["words"], numbers, row["n_tokens"]):
            found, lengths = text_strings(texts)
            scores.append(np.add.reduceat(looked_up(known, cost, found).astype(float), np.cumsum(lengths) - lengths))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "held_out": [remainder(i, modulus) == held_out for i in ids],
            "n_tokens": pa.array(row["n_tokens"], pa.int64()), "n_known": per_text((times > 0).astype(np.int64)),
            "train_tokens": np.full(len(ids), n_train), "base_score": per_text(np.log10((times + 0.5) / total)),
            "score": np.concatenate(scores) / math.log(10)})

    return (blocks.select("block", "doc_ids", "n_tokens", "words", "numbers").groupBy("block").cogroup(returned.groupBy("of_block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double"))

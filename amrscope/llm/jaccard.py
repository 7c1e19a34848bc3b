"""Documents linked by the Jaccard similarity of their word shingles.

The shingles of a set are dealt into parts by their hash. Sets that are similar
enough differ in so few shingles that some part is the same in both, so each set
is looked up by the contents of its largest parts. Unrelated documents hardly
ever share a whole part, even where they share frequent phrases. What meets in
this way is grouped, and whole sets are compared inside groups, in blocks of
bounded size; only links that join documents leave a block, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrscope.llm.shingles import FACTOR, mixed, shingle_sets
from amrscope.llm.text import slices
from amrscope.operators.components import connected_components

BLOCK = 512
# Text whose shingles are in memory at once.
TEXT_BYTES = 1 << 20
# Documents to compare up to this number travel to the texts; beyond, both shuffle.
BROADCAST_MEMBERS = 2_000_000
NO_ID = -(1 << 63)
LARGEST_SET = 1 << 40


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys."""
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


class Parts:
    """Lookup keys of sets; any two sets whose intersection has at least
    ``percent`` hundredths of their union have one in common.

    Sets of similar size are dealt into the same number of parts: each set
    within the band of its own size, and within the next band if that holds
    sets it can be similar to."""

    def __init__(self, percent: int):
        self.percent = percent
        ratio, edges = max(1.2, (100 / percent) ** 2), [1.0]
        while edges[-1] < LARGEST_SET:
            edges.append(edges[-1] * ratio)
        self.edges = np.unique(np.ceil(edges).astype(np.int64))
        most = self.differing(self.edges[1:] - 1)
        # some more parts than can differ, so that the smallest are not needed
        self.parts = most + 1 + most // 8

    def differing(self, size: np.ndarray) -> np.ndarray:
        """Shingles in which a set of this size can differ from a similar one."""
        return size * (100 - self.percent) // self.percent

    def band(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, size, "right") - 1

    def lookup_keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(index of the set, key) of all lookup keys. No set is empty."""
        size = np.array([len(s) for s in sets], np.int64)
        own = self.band(size)
        reaches = np.flatnonzero(self.band(size * 100 // self.percent) > own)
        found = [self._in_band(sets, size, own)]
        if len(reaches):
            index, keys = self._in_band([sets[i] for i in reaches], size[reaches], own[reaches] + 1)
            found.append((reaches[index], keys))
        return np.concatenate([i for i, _ in found]), np.concatenate([k for _, k in found])

    def _in_band(self, sets: list[np.ndarray], size: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, differing = self.parts[band], self.differing(size)
        start = np.cumsum(parts) - parts
        owner = np.repeat(np.arange(len(sets)), size)
        scattered = mixed(np.concatenate(sets) * FACTOR)
        part = start[owner] + (scattered % parts[owner].astype(np.uint64)).astype(np.int64)

        # a part's content: its size and the sum of its shingles' hashes, in halves that floats add exactly
        scattered = mixed(scattered + FACTOR)
        count = np.bincount(part, minlength=parts.sum())
        low, high = (np.bincount(part, half.astype(np.float64), len(count)).astype(np.uint64)
                     for half in (scattered & np.uint64(0xFFFFFFFF), scattered >> np.uint64(32)))
        of_set = np.repeat(np.arange(len(sets)), parts)
        salt = mixed(band.astype(np.uint64) + FACTOR)
        content = mixed(mixed(low * FACTOR + high) + salt[of_set])

        # Of the equal parts, the first in this order is among the first of both sets.
        order = np.lexsort((content, -count, of_set))
        place = np.arange(len(order)) - start[of_set[order]]
        order = order[(place <= differing[of_set[order]]) & (count[order] > 0)]
        index, keys = [of_set[order]], [content[order]]

        # If so few parts are filled that all can differ, the equal ones may be
        # empty. Such sets also share one of their first shingles.
        filled = np.bincount(of_set[count > 0], minlength=len(sets))
        for i in np.flatnonzero(filled <= differing):
            first = np.sort(mixed(sets[i] + salt[i]))[:size[i] - (self.percent * size[i] + 99) // 100 + 1]
            index.append(np.full(len(first), i))
            keys.append(first)
        return np.concatenate(index), np.concatenate(keys).view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from the shingles that two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [low, low + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], token[a:b] - low] = 1
        out += present @ present.T
    return out.astype(np.int64)


def compare_block(table: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of one pair of blocks: for each set its number
    of links and the smallest key it is joined with."""
    keys, first = np.unique(table["node"].to_numpy(), return_index=True)
    table = table.take(first)
    side = table["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    if table["block"][0] != table["other"][0]:
        # pairs inside a block are compared where it meets itself
        linked &= side[:, None] != side[None, :]
    lowest = keys.copy()
    a, b = np.nonzero(linked)
    while True:
        least = lowest.copy()
        np.minimum.at(least, a, lowest[b])
        if (least == lowest).all():
            break
        lowest = least
    return pa.table({"node": keys, "lowest": lowest, "links": linked.sum(1)})


def link_documents(spark: SparkSession, docs: DataFrame, folder: str, width: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, itself included) and ``n_links`` (linked sets of other
    shingles). Documents link when their sets' intersection has at least
    ``percent`` hundredths of the union.

    Null and empty texts have no shingles and link with nothing; a null id
    counts as the smallest; rows with the same id are one document."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    parts = Parts(percent)

    # equal sets are one node, named by their key
    def describe(batches):
        for ids, whole in slices(batches, TEXT_BYTES):
            sets = shingle_sets(whole, width)
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_shingles": sizes,
                                              "node": pa.array(set_keys(sets), mask=sizes == 0)})

    def look_up(batches):
        for _, whole in slices(batches, TEXT_BYTES):
            sets = [s for s in shingle_sets(whole, width) if len(s)]
            nodes, first = np.unique(set_keys(sets), return_index=True)
            if len(nodes):
                index, keys = parts.lookup_keys([sets[i] for i in first])
                yield pa.RecordBatch.from_pydict({"key": keys, "node": nodes[index]})

    texts.mapInArrow(describe, "doc_id long, n_shingles long, node long").write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    met = (texts.mapInArrow(look_up, "key long, node long")
           .select("node", F.min("node").over(Window.partitionBy("key")).alias("first")).where("node != first"))
    cluster = (connected_components(spark, met.select(F.col("node").alias("a"), F.col("first").alias("b")), f"{folder}/met")
               .withColumnRenamed("component", "cluster"))

    # members of a cluster in blocks; every pair of blocks is one group
    sizes = cluster.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = cluster.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # one document of each set is read again
    wanted = described.join(cluster, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    wanted.write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    small = wanted.count() <= BROADCAST_MEMBERS

    def whole_sets(batches):
        for _, whole in slices(batches, TEXT_BYTES):
            sets = shingle_sets(whole, width)
            yield pa.RecordBatch.from_pydict({"node": set_keys(sets), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (texts.join(F.broadcast(wanted) if small else wanted, "doc_id")
                .mapInArrow(whole_sets, "node long, shingles binary")
                .join(F.broadcast(members) if small else members, "node")
                .withColumn("other", others)
                .groupBy("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                .applyInArrow(lambda t: compare_block(t, percent), "node long, lowest long, links long"))
    compared.write.parquet(f"{folder}/links")
    compared = spark.read.parquet(f"{folder}/links")

    # sets of rows with the same id belong together
    same_id = (described.where("node is not null").groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last"))
               .where("b != last").join(described, "doc_id").where("node is not null"))
    joined = connected_components(spark, compared.select(F.col("node").alias("a"), F.col("lowest").alias("b"))
                                  .union(same_id.select("node", "b")), f"{folder}/components")
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = (described.join(joined, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    real_id = lambda c: F.when(c != NO_ID, c)
    return (named.join(smallest, "component", "left")
            .select(real_id(F.col("doc_id")).alias("doc_id"), "n_shingles",
                    real_id(F.coalesce("smallest", "doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))

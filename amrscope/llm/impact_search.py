"""Exact search for the vectors with the largest inner products, in an
impact-ordered index.

A posting is a vector that has a given integer in a given component; its
impact is that integer. Postings are kept in blocks of vectors, in segments of
one component and one impact, the greatest impacts first. A search adds up
segment after segment for many queries at once. What the remaining postings of
a vector can still add is at most their length times the query's length, so a
search ends as soon as few vectors can reach a query's k-th best score; these
are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4096
# Queries sent to all tasks at once, and those that share one table of sums.
BATCH = 1 << 16
GROUP = 128
# Larger components could bring a sum of products beyond a long.
MOST = 1 << 24
# Shares of a block's postings after which a search looks whether it may end,
# and the share of vectors that may then be left to score.
STOPS = (0.5, 0.65, 0.8)
LEFT = 0.06

INDEX = "ids array<long>, width long, vectors binary, components binary, impacts binary, sizes binary, postings binary"


def quantised(embedding: str, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is
    null or has a null, non-finite or very large component."""
    values = F.transform(F.col(embedding), lambda x: x.cast("double") * scale)
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False)))
    return F.when(sound, F.transform(values, lambda x: F.floor(x).cast("int")))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Lists as rows, the shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), sizes.max(initial=0)), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _index_block(ids: pa.Array, vectors: np.ndarray) -> dict:
    n, width = vectors.shape
    place = np.flatnonzero(vectors)
    owner, component = np.divmod(place, max(width, 1))
    impact = vectors.ravel()[place].astype(np.int64)
    key = (2 * (MOST - np.abs(impact)) + (impact > 0)) * max(width, 1) + component
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return {"ids": [ids.to_pylist()], "width": [width], "vectors": [vectors.tobytes()],
            "components": [component[order][first].astype(np.int32).tobytes()],
            "impacts": [impact[order][first].astype(np.int32).tobytes()],
            "sizes": [np.diff(first, append=len(order)).astype(np.int32).tobytes()],
            "postings": [owner[order].astype(np.uint16).tobytes()]}


def build_index(vectors: DataFrame, folder: str) -> str:
    """Write the index of ``vectors`` (vec_id, values array<int>) to ``folder``.

    Rows without an id or values are left out. A repeated row is indexed as
    often as it stands there. Shorter vectors count as filled up with zeros."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                yield pa.RecordBatch.from_pydict(_index_block(part.column(0), _matrix(part.column(1))))

    known = vectors.where("vec_id is not null and values is not null").select(F.col("vec_id").cast("long"), "values")
    known.mapInArrow(build, INDEX).write.parquet(folder)
    return folder


class _Block:
    """One block of the index, with what is left of each vector at the stops."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), row["width"])
        self.components, self.impacts, sizes = (np.frombuffer(row[c], np.int32) for c in ("components", "impacts", "sizes"))
        ends = np.cumsum(sizes)
        postings = np.frombuffer(row["postings"], np.uint16).astype(np.int64)
        self.segments = np.split(postings, ends[:-1])
        total = len(postings)
        self.stops = [int(np.searchsorted(ends, share * total)) for share in STOPS] + [len(sizes)]
        squares = np.repeat(self.impacts.astype(float) ** 2, sizes)
        self.rests = []
        for stop in self.stops:
            after = ends[stop - 1] if stop else 0
            self.rests.append(np.sqrt(np.bincount(postings[after:], squares[after:], len(self.ids))))

    def search(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all pairs that reach the query's floor."""
        width = min(queries.shape[1], self.vectors.shape[1])
        weights = np.zeros((self.vectors.shape[1], len(queries)), np.int64)
        weights[:width] = queries[:, :width].T
        most = np.abs(weights).max(initial=0) * int(np.abs(self.vectors).max(initial=0)) * max(width, 1)
        weights = weights.astype(np.int32 if most < 1 << 31 else np.int64)
        lengths = np.sqrt((weights.astype(float) ** 2).sum(0))
        sums = np.zeros((len(self.ids), len(queries)), weights.dtype)
        start = 0
        for stop, rest in zip(self.stops, self.rests, strict=True):
            for k in range(start, stop):
                sums[self.segments[k]] += self.impacts[k] * weights[self.components[k]]
            start = stop
            # scores are integers, so half a point covers the rounding here
            possible = sums + rest[:, None] * lengths * (1 + 1e-12) >= floors - 0.5
            if stop == len(self.segments):
                vector, query = np.nonzero(possible)
                return query, vector, sums[vector, query].astype(np.int64)
            if np.count_nonzero(possible) <= LEFT * possible.size:
                vector, query = np.nonzero(possible)
                scores = np.einsum("ij,ij->i", self.vectors[vector].astype(np.int64), weights.T[query].astype(np.int64))
                reached = scores >= floors[query]
                return query[reached], vector[reached], scores[reached]
        raise AssertionError("the last stop is the end")


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each query, by score, then id."""
    order = np.lexsort((vec_id, -score, query))
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


def _first_floors(block: _Block, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score that ``k`` vectors of one block reach, for each query."""
    floors = np.full(len(queries), -np.inf)
    width = min(queries.shape[1], block.vectors.shape[1])
    if len(block.ids) > k:
        vectors = block.vectors[:, :width].T.astype(float)
        for start in range(0, len(queries), 1024):
            part = slice(start, start + 1024)
            scores = queries[part, :width].astype(float) @ vectors
            scores[ids[part, None] == block.ids] = -np.inf
            floors[part] = np.partition(scores, -k, axis=1)[:, -k]
    return floors


def search_index(spark: SparkSession, index: str, queries: DataFrame, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with the vectors of the
    index: query_id, rank, vec_id, score; ties go to the smaller id.

    ``queries`` has the columns of the indexed vectors. A query does not find
    vectors with its own id. Repeated queries are answered once; different
    vectors under one id are answered apart. An empty index finds nothing.

    Queries go out in batches of bounded size, each a pass over the index, so
    no vector of the index is shuffled. Results are written below ``folder``."""
    blocks = spark.read.parquet(index)
    first = blocks.limit(1).collect()
    asked = queries.where("vec_id is not null and values is not null").select(F.col("vec_id").cast("long"), "values").distinct()
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    batches = math.ceil(asked.count() / BATCH) if first else 0
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found/batch=-1")
    for batch in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("vec_id", "values"), F.lit(batches)) == batch).toArrow().combine_chunks()
        if not len(rows):
            continue
        ids = rows.column(0).to_numpy()
        vectors = _matrix(rows.column(1).combine_chunks())
        sent = spark.sparkContext.broadcast((ids, vectors, _first_floors(_Block(first[0].asDict()), ids, vectors, k)))

        def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors, floors = sent.value
            floors = floors.copy()
            found = [(np.zeros(0, np.int64),) * 3] * math.ceil(len(ids) / GROUP)
            for row in (row for part in parts for row in part.to_pylist()):
                block = _Block(row)
                for g, before in enumerate(found):
                    start = g * GROUP
                    query, vector, score = block.search(vectors[start:start + GROUP], floors[start:start + GROUP])
                    query, vec_id = query + start, block.ids[vector]
                    other = vec_id != ids[query]
                    query, vec_id, score = (np.concatenate([a, b[other]]) for a, b in
                                            zip(before, (query, vec_id, score), strict=True))
                    keep = _best(query, vec_id, score, k)
                    found[g] = query, vec_id, score = query[keep], vec_id[keep], score[keep]
                    full = np.flatnonzero(np.bincount(query - start, minlength=1) == k)
                    last = np.searchsorted(query, full + start, side="right") - 1
                    floors[full + start] = np.maximum(floors[full + start], score[last])
            for query, vec_id, score in found:
                yield pa.RecordBatch.from_pydict({"query": query, "query_id": ids[query], "vec_id": vec_id, "score": score})

        place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        (blocks.mapInArrow(search, "query long, query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/found/batch={batch}"))
        sent.unpersist()
    return spark.read.schema(schema).parquet(f"{folder}/found").select("query_id", "rank", "vec_id", "score")

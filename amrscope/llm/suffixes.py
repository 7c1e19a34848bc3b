"""Removal of byte strings that already occur in an earlier document.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Suffixes are sampled where the hash of the next
``SEED`` bytes is the smallest of its surroundings, so any two equal strings
of that length have a sampled suffix at the same offset. Suffixes with the
same seed meet in one partition, in ascending order of document, one seed after
the other. There each new batch becomes a sorted suffix array, is merge-scanned
against the arrays of the levels below, and joins them; levels of equal size are
merged, so their number stays logarithmic. Arrays are dropped once their seeds
are done.

A sampled suffix stands for a run of window starts. Equal runs are settled by
the arrays; runs that share a seed but differ further out are compared window
by window in a second step.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from amrscope.llm.text import slices

LENGTH = 50
SEED = 16
SCAN_BYTES = 1 << 20
# Suffixes that make up one batch of a partition's arrays.
BATCH_ROWS = 100_000
# Contested runs whose windows are compared at once, about.
COMPARED_ROWS = 20_000
NO_ID = -(1 << 63)
MASK = (1 << 64) - 1
FACTOR = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position, by doubling."""
    piece, size, power = data.astype(np.uint64) + np.uint64(1), 1, FACTOR
    out, done = None, 0
    while width:
        if width & 1:
            if out is None:
                out, done = piece, size
            else:
                n = len(data) - done - size + 1
                out, done = out[:n] * np.uint64(power) + piece[done:done + n], done + size
        width >>= 1
        if width:
            piece = piece[:-size] * np.uint64(power) + piece[size:]
            size, power = 2 * size, power * power & MASK
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def sampled_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text index, first window start, windows, seed, key) of each sampled
    suffix: ``seed`` hashes its first bytes, ``key`` all windows of the run.

    ``ends`` are the texts' ends in ``data``."""
    none = (np.zeros(0, np.int64),) * 5
    if len(data) < LENGTH:
        return none
    seeds = rolling_hashes(data, SEED)
    place = np.uint64((1 << 32) - 1)
    least = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64)
    width, reach = LENGTH - SEED + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    starts = np.arange(len(least))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    starts, text, at = starts[inside], text[inside], (least[inside] & place).astype(np.int64)
    if not len(starts):
        return none
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(starts) != 1))))
    windows = np.diff(np.append(first, len(starts)))
    # windows weigh by their distance from the seed, so their order counts
    whole = rolling_hashes(data, LENGTH)
    summed = np.add.reduceat(whole[starts] * ((at - starts).astype(np.uint64) * np.uint64(2) + np.uint64(1)), first)
    key = (summed ^ (summed >> np.uint64(31))) * np.uint64(FACTOR)
    return text[first], starts[first], windows, seeds[at[first]].view(np.int64) >> 32, key.view(np.int64)


class SuffixLevels:
    """Sorted arrays of suffix keys with the seed, the earliest document and the
    place of each; batches come in ascending order of document. Further places
    in the earliest document are kept beside them."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.further: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, seeds: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The earliest document of each row's key, then index the batch."""
        order = np.argsort(keys, kind="stable")
        new, at = np.unique(keys[order], return_index=True)
        seed, first, place = (column[order][at] for column in (seeds, docs, places))
        known = np.zeros(len(new), bool)
        for level_keys, _, level_docs, _ in self.levels:
            spot = np.minimum(np.searchsorted(level_keys, new), len(level_keys) - 1)
            hit = level_keys[spot] == new
            first = np.where(hit, level_docs[spot], first)
            known |= hit
        earliest = first[np.searchsorted(new, keys)]
        further = earliest == docs
        further[order[at[~known]]] = False
        if further.any():
            self.further.append((keys[further], seeds[further], docs[further], places[further]))
        if not known.all():
            self.levels.append((new[~known], seed[~known], first[~known], place[~known]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            self._merge()
        return earliest

    def _merge(self) -> None:
        upper, lower = self.levels.pop(), self.levels.pop()
        merged = [np.concatenate(pair) for pair in zip(lower, upper)]
        order = np.argsort(merged[0], kind="stable")
        self.levels.append(tuple(x[order] for x in merged))

    def contested(self) -> tuple[np.ndarray, ...]:
        """(seed, document, place) of all suffixes whose seed has others."""
        while len(self.levels) > 1:
            self._merge()
        if not self.levels:
            return (np.zeros(0, np.int64),) * 3
        _, seed, times = np.unique(self.levels[0][1], return_inverse=True, return_counts=True)
        found = [tuple(column[times[seed] > 1] for column in self.levels[0])]
        for rows in self.further:
            wanted = np.isin(rows[0], found[0][0])
            found.append(tuple(column[wanted] for column in rows))
        return tuple(map(np.concatenate, zip(*found)))[1:]


def _sample(batches):
    for ids, texts in slices(batches, SCAN_BYTES):
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        text, start, windows, seed, key = sampled_runs(data, ends)
        begin = np.concatenate(([0], ends[:-1]))
        tags = np.fromiter((zlib.crc32(t) & 0xFFFFF for t in texts), np.int64, len(texts))
        # tag of the text, offset in it and number of windows in one number
        place = (tags[text] << 43) | ((start - begin[text]) << 6) | windows
        yield pa.RecordBatch.from_pydict({"key": key, "seed": seed.astype(np.int32), "doc_id": np.array(ids, np.int64)[text],
                                          "place": place})


def _index(batches):
    """Rows come in order of their seeds, then of documents. The arrays hold some
    whole seeds at a time, or a part of one with very many suffixes."""
    levels = SuffixLevels()

    def settle(rows: pa.Table):
        keys, seeds, docs, places = (column.to_numpy() for column in rows.columns)
        repeated = levels.add(keys, seeds, docs, places) < docs
        return pa.RecordBatch.from_pydict({"seed": seeds[repeated].astype(np.int32), "doc_id": docs[repeated],
                                           "place": places[repeated], "settled": np.ones(int(repeated.sum()), bool)})

    def contested():
        seed, doc, place = levels.contested()
        return pa.RecordBatch.from_pydict({"seed": seed.astype(np.int32), "doc_id": doc, "place": place,
                                           "settled": np.zeros(len(seed), bool)})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH_ROWS:
            rows = pa.Table.from_batches(held)
            seeds = rows["seed"].to_numpy()
            whole = int(np.searchsorted(seeds, seeds[-1]))
            if whole:
                yield settle(rows.slice(0, whole))
                yield contested()
                levels = SuffixLevels()
                held = rows.slice(whole).to_batches()
            else:
                yield settle(rows)
                held = []
    if held:
        yield settle(pa.Table.from_batches(held))
    yield contested()


def _cut_out(batches):
    """The bytes of contested runs, from the texts."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text = row["text"]
            for run in row["runs"]:
                start, windows = (run["place"] >> 6) & ((1 << 37) - 1), run["place"] & 63
                out.append((run["seed"], row["doc_id"], run["place"], text[start:start + windows + LENGTH - 1]))
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["seed", "doc_id", "place", "bytes"])


def _compare_windows(batches):
    """Windows of contested runs that an earlier document has too, as runs.
    Rows come in order of their seeds; some whole seeds are compared at once."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= COMPARED_ROWS:
            seeds = held["seed"].to_numpy()
            whole = int(np.searchsorted(seeds, seeds[-1]))
            if whole:
                yield from _repeated_windows(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and len(held):
        yield from _repeated_windows(held)


def _repeated_windows(rows: pa.Table):
    docs, places, parts = rows["doc_id"].to_numpy(), rows["place"].to_numpy(), rows["bytes"].to_pylist()
    hashes = rolling_hashes(np.frombuffer(b"".join(parts), np.uint8), LENGTH)
    windows = places & 63
    begin = np.cumsum(windows + LENGTH - 1) - windows - LENGTH + 1
    row = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    keys = hashes[begin[row] + offset]
    order = np.lexsort((docs[row], keys))
    new = np.concatenate(([True], np.diff(keys[order]) != 0))
    first = docs[row[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), bool)
    repeated[order] = first < docs[row[order]]
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return
    head = np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(row[hit]) != 0)))
    at = np.flatnonzero(head)
    lengths = np.diff(np.append(at, len(hit)))
    owner = row[hit[at]]
    yield pa.RecordBatch.from_pydict({"doc_id": docs[owner],
                                      "place": ((places[owner] >> 6) + offset[hit[at]] << 6) | lengths})


def covered_spans(places: list[int]) -> list[tuple[int, int]]:
    """Byte ranges covered by runs of windows; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for place in sorted(((p >> 6) & ((1 << 37) - 1), p & 63) for p in places):
        start, end = place[0], place[0] + place[1] + LENGTH - 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, widened to take in the UTF-8 characters that they cut apart."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        while start and text[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        out.append((max(start, out[-1][1]) if out else start, end))
    return out


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str, carry: bool = False,
                   torn: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` (UTF-8 bytes), ``spans``
    (start and end of each removed range) and ``kept`` (what remains).

    ``folder`` takes the suffixes found in several places. Null texts are
    empty; a null id counts as the smallest; documents with equal ids do not
    shorten each other. With ``carry``, a struct ``document`` holds the other
    columns. Without ``torn``, characters that a range cuts apart go whole."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")] if carry else []
    whole = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
                        *([F.struct(*others).alias("document")] if others else []))
    extra = whole.columns[2:]
    suffixes = whole.select("doc_id", "text").mapInArrow(_sample, "key long, seed int, doc_id long, place long")
    (suffixes.repartition("seed").sortWithinPartitions("seed", "doc_id")
     .mapInArrow(_index, "seed int, doc_id long, place long, settled boolean").write.parquet(folder))
    found = spark.read.parquet(folder)

    tagged = whole.withColumn("tag", F.crc32("text").bitwiseAND(F.lit(0xFFFFF)))
    tag = F.shiftright("place", 43).alias("tag")
    runs = (found.where("not settled").groupBy("doc_id", tag)
            .agg(F.collect_set(F.struct("seed", "place")).alias("runs")))
    compared = (tagged.join(runs, ["doc_id", "tag"]).select("doc_id", "text", "runs")
                .mapInArrow(_cut_out, "seed int, doc_id long, place long, bytes binary")
                .repartition("seed").sortWithinPartitions("seed").mapInArrow(_compare_windows, "doc_id long, place long"))
    cover = (found.where("settled").select("doc_id", "place").union(compared)
             .groupBy("doc_id", tag).agg(F.collect_set("place").alias("places")))

    def cut(batches):
        for batch in batches:
            texts, kept, spans = batch.column(1).to_pylist(), [], []
            for text, places in zip(texts, batch.column(2).to_pylist()):
                ranges = covered_spans(places or [])
                ranges = ranges if torn else whole_characters(text, ranges)
                edges = [0, *(x for r in ranges for x in r), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in ranges])
            ids = [None if i == NO_ID else i for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch.column(1),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary()), *batch.columns[3:]], names=["doc_id", "text", "spans", "kept", *extra])

    schema = StructType.fromDDL("doc_id long, text binary, spans array<struct<start:long,end:long>>, kept binary")
    for name in extra:
        schema = schema.add(whole.schema[name])
    return (tagged.join(cover, ["doc_id", "tag"], "left").select("doc_id", "text", "places", *extra)
            .mapInArrow(cut, schema))


def shorten_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with what :func:`remove_repeats` leaves of their texts;
    ``n_chars``, where there is one, is counted anew. Characters that a cut goes
    through go whole, and so do documents without any text left."""
    others = [F.col(f"document.{c}").alias(c) for c in docs.columns if c not in ("doc_id", "text")]
    rows = remove_repeats(spark, docs, folder, carry=bool(others), torn=False).select(
        "doc_id", F.col("kept").cast("string").alias("text"), *others).where("text != ''")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)

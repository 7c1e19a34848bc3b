"""SimHash fingerprints and a search for all fingerprints within a Hamming
radius, in DataFrame functions only.

Every word votes with its hash, weighted by its length so that short function
words hardly count; a fingerprint bit is set where the votes for it outweigh
those against. For the search, the 64 bits are cut into three blocks: where two
fingerprints differ in at most seven bits, they differ in at most two bits of
one block. Each searched fingerprint looks up all such variants of its
blocks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
# Of different texts that share four fifths of their five-word shingles, 92 to 95
# in a hundred differ in at most seven bits; with six it was 90.
RADIUS = 7
BLOCKS = 3
MAX_WEIGHT = 16
# Documents of one ordering range, about, and the most ranges.
RANGE_ROWS = 2000
MAX_RANGES = 4096


def signed(value: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return value - (1 << 64) if value >> 63 else value


def block_variants(radius: int = RADIUS, blocks: int = BLOCKS) -> list[tuple[int, list[int]]]:
    """(mask, flips) of each block. Two fingerprints within ``radius`` bits
    agree in at least one block after one of its flips."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    out = []
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        # the blocks' shares of radius + 1 cannot all be reached
        most = (radius + 1 + blocks - 1 - i) // blocks - 1
        flips = [signed(sum(1 << k for k in chosen)) for n in range(most + 1) for chosen in combinations(range(a, b), n)]
        if flips:
            out.append((signed((1 << b) - (1 << a)), flips))
    return out


def fingerprints(rows: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of each row; ``keys`` are unique.

    Two 32-bit counters share a long, so 32 sums carry the 64 votes. A text
    without words has fingerprint 0."""
    words = rows.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+")).alias("word"))
    pair = F.lit((1 << 32) | 1)
    votes = (words.select(*keys, F.xxhash64("word").alias("h"),
                          F.least(F.length("word"), F.lit(MAX_WEIGHT)).cast("long").alias("w")))
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair) * F.col("w")).alias(f"v{i}") for i in range(32)]
    total = votes.groupBy(*keys).agg(F.sum("w").alias("w"), *sums)
    fingerprint: Column = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{i}", 32)
        for votes_for, bit in ((low, i), (high, i + 32)):
            fingerprint = fingerprint.bitwiseOR(F.when(2 * votes_for > F.col("w"), F.lit(signed(1 << bit))).otherwise(0))
    return total.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, all_rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, fingerprint, n, distance): every distinct fingerprint of
    ``all_rows`` within ``radius`` bits of each distinct one of ``queries``,
    itself included, and the number of rows that have it."""
    variants = block_variants(radius)
    numbers = lambda values: f"array({', '.join(f'bigint({v})' for v in values)})"
    masks = F.expr(numbers(m for m, _ in variants))
    flips = F.expr(f"array({', '.join(numbers(f) for _, f in variants)})")
    searched = (queries.select(F.col("fingerprint").alias("query")).distinct()
                .select("query", F.posexplode(flips).alias("table", "flips"))
                .select("query", "table", F.explode("flips").alias("flip"))
                .select("query", "table", F.col("query").bitwiseXOR(F.col("flip")).bitwiseAND(masks[F.col("table")]).alias("block")))
    listed = (all_rows.groupBy("fingerprint").agg(F.count("*").alias("n"))
              .select("fingerprint", "n", F.posexplode(masks).alias("table", "mask"))
              .select("fingerprint", "n", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    # both sides grow with the corpus, so neither may be broadcast
    return (searched.hint("merge").join(listed.hint("merge"), ["table", "block"])
            .select("query", "fingerprint", "n", distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def with_ranges(docs: DataFrame) -> DataFrame:
    """Adds ``range`` and ``place``: documents in ascending order of id are
    cut into ranges of similar size and numbered within them, so that a
    neighbour can be found without sorting all rows in one task."""
    n = docs.count()
    ranges = max(1, min(MAX_RANGES, n // RANGE_ROWS))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5],
                                        10 * ranges).alias("cuts")).first().cuts or []
    bounds = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts)))) if ranges > 1 else F.array().cast("array<long>")
    of = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    within = Window.partitionBy("range").orderBy("doc_id", "text")
    return docs.withColumn("range", of).withColumn("place", F.row_number().over(within))


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``: ``column`` of the next row in the order of ``range`` and
    ``place``; the last row is followed by the first."""
    within = Window.partitionBy("range").orderBy("place")
    firsts = rows.where("place = 1").select("range", F.col(column).alias("first"))
    around = Window.orderBy("range")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("range", F.when(F.lead("range").over(around).isNull(), F.first("first").over(whole))
                              .otherwise(F.lead("first").over(around)).alias("after_range"))
    last = F.lead("place").over(within).isNull()
    return (rows.withColumn(name, F.lead(column).over(within)).withColumn("is_last", last)
            .join(following, "range")
            .withColumn(name, F.when(F.col("is_last"), F.col("after_range")).otherwise(F.col(name)))
            .drop("is_last", "after_range"))


def edited_texts(ordered: DataFrame) -> DataFrame:
    """(range, place, doc_id, n_chars, text, edited): in ``edited`` the last
    half of the code points is replaced by the next document's first ones."""
    half = F.floor(F.col("n_chars") / 2).cast("int")
    paired = with_next(ordered, "text", "next_text").withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    return paired.select("range", "place", "doc_id", "n_chars", "text", edited.alias("edited"))

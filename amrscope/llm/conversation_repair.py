"""Repairs the order of turns in conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
in pairs. Each turn becomes one symbol: the role it has and whether it is to be
deleted or cut off. For a symbol, a min-plus matrix holds the cheapest edits
that lead from one state of the pattern to another; the matrix of two symbols
in a row is the product of theirs. Frequent pairs of symbols become rules
(Re-Pair), so what conversations have in common is worked out once: one matrix
for each rule, its edits kept as ropes that share their parts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Symbols whose grammar is learned together.
BATCH = 1 << 18

# States: nothing yet, after system, after user, after assistant.
STATES, ENDS = range(4), (0, 3)
STEPS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class Rope:
    """Two texts one after the other, each a string or a rope."""

    __slots__ = ("left", "right")

    def __init__(self, left, right):
        self.left, self.right = left, right


def joined(left, right):
    if not left or not right:
        return left or right
    return Rope(left, right)


def _pieces(text) -> Iterator[str]:
    stack = [text]
    while stack:
        top = stack.pop()
        if isinstance(top, Rope):
            stack += (top.right, top.left)
        else:
            yield top


def written(text) -> str:
    return "".join(_pieces(text))


def comes_before(a, b) -> bool:
    """Whether text ``a`` is less than ``b``; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, Rope) or isinstance(y, Rope):
            for stack, top in ((left, x), (right, y)):
                stack += (top.right, top.left) if isinstance(top, Rope) else (top,)
            continue
        common = min(len(x), len(y))
        if x[:common] != y[:common]:
            return x < y
        if len(x) > common:
            left.append(x[common:])
        if len(y) > common:
            right.append(y[common:])
    return not left and bool(right)


def cheaper(new, old) -> bool:
    """Whether (cost, edits) ``new`` is better than ``old``, which may be None.

    Edits of equal cost for the same turns are never the start of one another,
    so the better part also makes the better whole."""
    return old is None or new[0] < old[0] or (new[0] == old[0] and comes_before(new[1], old[1]))


def product(a: list, b: list) -> list:
    """The min-plus product: first the edits of ``a``, then those of ``b``."""
    out = [[None] * len(STATES) for _ in a]
    for row, best in zip(a, out, strict=True):
        for middle, first in enumerate(row):
            if first is None:
                continue
            for end, second in enumerate(b[middle]):
                if second is None or (best[end] and first[0] + second[0] > best[end][0]):
                    continue
                new = first[0] + second[0], joined(first[1], second[1])
                if cheaper(new, best[end]):
                    best[end] = new
    return out


def _insertions() -> list:
    """Cheapest insertions from each state to each other."""
    table = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for i in STATES:
        state, edits = i, ""
        while table[i][state := STEPS[state].get("u") or STEPS[state]["a"]] is None:
            edits += INSERT
            table[i][state] = (INSERT_COST * len(edits), edits)
    return table


INSERTIONS = _insertions()


def symbol_matrix(symbol: str) -> list:
    """Insertions, then one turn. ``symbol``: x for a turn that has to go, else
    the initial of its role (o: another), in capitals if its text is cut off."""
    role, extra = symbol.lower(), TRUNCATED_COST * symbol.isupper()
    table = [[None] * len(STATES) for _ in STATES]
    for i in STATES:
        table[i][i] = (DELETE_COST, DELETE)
        if symbol == "x":
            continue
        for letter, j in STEPS[i].items():
            ways = [(extra, KEEP)] if letter == role else []
            ways += [(REROLE_COST + extra, REROLE)] if letter != "s" else []
            for way in ways:
                if cheaper(way, table[i][j]):
                    table[i][j] = way
    return product(INSERTIONS, table)


def compress(texts: list[str]) -> tuple[dict, list[list]]:
    """Re-Pair: replace the most frequent pair of symbols by a rule, until no
    pair is left twice. Returns the rules, in the order they were made, and
    the texts as lists of symbols and rules."""
    symbols = [s for text in texts for s in (*text, None)]
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places = defaultdict(set)

    def pair(i: int):
        if i < 0 or symbols[i] is None or symbols[after[i]] is None:
            return None
        return symbols[i], symbols[after[i]]

    for i in range(len(symbols) - 1):
        if key := pair(i):
            places[key].add(i)
    key_order = lambda key: tuple(map(str, key))
    heap = [(-len(found), key_order(key), key) for key, found in places.items()]
    heapify(heap)
    rules = {}
    while heap:
        times, _, key = heappop(heap)
        if -times != len(places[key]):
            if len(places[key]) > 1:
                heappush(heap, (-len(places[key]), key_order(key), key))
            continue
        if -times < 2:
            break
        rule = len(rules)
        rules[rule] = key
        changed = set()
        for i in sorted(places.pop(key)):
            if pair(i) != key:
                continue  # overlapped the one before
            j = after[i]
            for spot in (before[i], j):
                if (old := pair(spot)) and old != key:
                    places[old].discard(spot)
            symbols[i], symbols[j] = rule, None
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for spot in (before[i], i):
                if new := pair(spot):
                    places[new].add(spot)
                    changed.add(new)
        for new in changed:
            heappush(heap, (-len(places[new]), key_order(new), new))
    out, i = [], 0
    for _ in texts:
        out.append([])
        while symbols[i] is not None:
            out[-1].append(symbols[i])
            i = after[i]
        i += 1
    return rules, out


def cheapest_edits(texts: list[str]) -> dict[str, tuple[int, str]]:
    """(cost, edits) of each distinct sequence of symbols: the initials of the
    edits, the least in ASCII among the cheapest."""
    texts = sorted(set(texts))
    rules, short = compress(texts)
    matrices = {s: symbol_matrix(s) for s in "xosuaOSUA"}
    for rule, (left, right) in rules.items():
        matrices[rule] = product(matrices[left], matrices[right])
    out = {}
    for text, parts in zip(texts, short, strict=True):
        row = [[(0, ""), None, None, None]]
        for part in parts:
            row = product(row, matrices[part])
        best = None
        for end in ENDS:
            way = product(row, INSERTIONS)[0][end]
            if way is not None and cheaper(way, best):
                best = way
        out[text] = best[0], written(best[1])
    return out


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with nulls as one blank, and a checksum of role and text."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                filled("role").alias("role"), filled("text").alias("text"))
    return rows.withColumn("mark", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order of conversation and turn in, one row each out."""
    done, size = [], 0

    def finished() -> pa.RecordBatch:
        ways = cheapest_edits([c["symbols"] for c in done])
        rows = []
        for c in done:
            turns, (cost, audit) = c["turns"], ways[c["symbols"]]
            rows.append({"conv_id": c["conv_id"], "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0, "blank": c["b"],
                         "duplicate": c["d"], "truncated": c["t"], "illegal": c["illegal"], "cost": cost, "audit": audit})
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPAIR.split(", ")]))

    now = None
    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now["conv_id"] != conv_id:
                if now is not None:
                    now["symbols"] = "".join(now["symbols"])
                    done.append(now)
                    size += len(now["symbols"]) + 1
                if size > BATCH:
                    yield finished()
                    done, size = [], 0
                now = {"conv_id": conv_id, "symbols": [], "turns": None, "b": 0, "d": 0, "t": 0, "illegal": 0, "last": None}
            if initial is None:
                continue  # only says that there is such a conversation
            if turn is not None:
                first, last, n = now["turns"] or (turn, None, 0)
                now["turns"] = first, turn, n + (turn != last)
            if fault:
                now[fault] += 1
            if now["last"] is not None and now["last"] + initial not in ("su", "ua", "au"):
                now["illegal"] += 1
            now["last"] = initial
            symbol = initial if initial in ("s", "u", "a") else "o"
            now["symbols"].append("x" if fault in ("b", "d") else symbol.upper() if fault else symbol)
    if now is not None:
        now["symbols"] = "".join(now["symbols"])
        done.append(now)
        yield finished()


class _Writer:
    """Applies edits to the turns of one conversation as they pass by."""

    def __init__(self, edits: str):
        self.edits, self.at, self.next = edits, 0, "user"
        self.digest, self.empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _paired(self, text: str) -> None:
        self._write(self.next, text)
        self.next = "assistant" if self.next == "user" else "user"

    def insert(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == INSERT:
            self._paired("")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == REROLE:
            self._paired(text)
        elif edit == KEEP:
            self._write(role, text)
            self.next = "assistant" if role[0] == "u" else "user"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs, each followed by its turns in order, in; repairs with the
    checksum of the repaired conversation out."""
    names = [field.split()[0] for field in REPAIR.split(", ")]
    out, repair, writer = [], None, None

    def end() -> None:
        writer.insert()
        out.append(repair | {"repaired_sha256": writer.digest.hexdigest()})

    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field(n) for n in names] + [pa.field("repaired_sha256", pa.string())])
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if repair is not None:
                    end()
                repair, writer = {n: row[n] for n in names}, _Writer(row["audit"])
            else:
                writer.turn(row["role"], row["text"])
        yield pa.RecordBatch.from_pylist(out, schema=schema)
        out.clear()
    if repair is not None:
        end()
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(spark: SparkSession, conversations: DataFrame, folder: str,
                         known: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``conversations``
    (conv_id, turn, role, text; other columns are ignored).

    Turns are taken in order, those without a number first, equal numbers by
    role. A turn's first fault counts: ``blank`` text, ``duplicate`` of an
    earlier turn, ``truncated`` text, which does not end in a full stop,
    question or exclamation mark. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles do not follow each other.

    Blank and duplicate turns are deleted (cost 3), others are kept (0), given
    the role user or assistant (2) or deleted; empty turns may be inserted (2);
    a truncated turn that stays costs 1. ``audit`` has the initials of the
    edits in order. ``repaired_sha256`` is the checksum of the repaired turns,
    written as ``role:text`` lines.

    Null roles and texts count as one blank; rows without a conv_id form one
    conversation. Conversations of ``known`` (conv_id) that have no turns get a
    row of zeros. No task holds the texts of a conversation, only one letter
    for each turn. Repairs are written below ``folder``."""
    rows = _turns(conversations)
    words = F.rtrim("text", F.lit(BLANKS))
    copies = Window.partitionBy("conv_id", "mark").orderBy("turn")
    slim = rows.select("conv_id", "turn", "role", "mark", F.substring("role", 1, 1).alias("initial"), (words == "").alias("blank"),
                       (~F.substring(words, -1, 1).isin(".", "!", "?")).alias("cut"))
    fault = (F.when(F.col("blank"), "b").when(F.row_number().over(copies) > 1, "d").when(F.col("cut"), "t"))
    slim = slim.select("conv_id", "turn", "role", "mark", "initial", fault.alias("fault"))
    if known is not None:
        slim = slim.unionByName(known.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    # of equal turns, the first is the one that counts
    slim = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark", F.expr("fault = 'd'"))
    slim.select("conv_id", "turn", "initial", "fault").mapInArrow(_solve, REPAIR).write.parquet(f"{folder}/repairs")
    repairs = spark.read.parquet(f"{folder}/repairs")
    return (repairs.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "mark").drop("mark")
            .mapInArrow(_apply, f"{REPAIR}, repaired_sha256 string"))

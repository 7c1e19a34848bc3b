"""Repairs of conversations against a search through all edits. All turns are
made up for the tests, faulty ones included."""

import hashlib
import itertools
import random

from amrscope.llm import conversation_repair as repair


def plain_edits(symbols):
    """The best edits by dynamic programming over turns, with whole strings."""
    best = {0: (0, "")}

    def insert(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                for target in repair.STEPS[state].items():
                    if target[0] != "s":
                        new = (cost + 2, edits + "I")
                        ways[target[1]] = min(ways.get(target[1], new), new)
        return ways

    for symbol in symbols:
        new = []
        for state, (cost, edits) in insert(best).items():
            new.append((state, cost + 3, edits + "D"))
            if symbol != "x":
                cost += symbol.isupper()
                for letter, target in repair.STEPS[state].items():
                    new += [(target, cost, edits + "K")] * (letter == symbol.lower())
                    new += [(target, cost + 2, edits + "R")] * (letter != "s")
        best = {}
        for state, cost, edits in new:
            best[state] = min(best.get(state, (cost, edits)), (cost, edits))
    return min(insert(best)[state] for state in (0, 3) if state in best)


def test_edits_equal_plain_search():
    rng = random.Random(2)
    texts = ["".join(t) for n in range(4) for t in itertools.product("xosuaOSUA", repeat=n)]
    texts += ["".join(rng.choice("uaUAxso") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["ua" * 3000 + "x" + "au" * 500, "s" * 40]
    got = repair.cheapest_edits(texts)
    assert {t: got[t] for t in texts} == {t: plain_edits(t) for t in texts}


def test_rules_restore_the_texts():
    texts = ["uauaua", "suauaua", "", "aaaaaaa", "uaua"]
    rules, short = repair.compress(texts)
    assert rules

    def spelled(symbol):
        return symbol if isinstance(symbol, str) else "".join(map(spelled, rules[symbol]))

    assert ["".join(map(spelled, t)) for t in short] == texts
    assert sum(map(len, short)) < sum(map(len, texts)) / 2


def test_repaired_conversations(spark, workdir):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "assistant", "Hi.", 0), (1, 2, "assistant", "Hi.", 0),
            (2, 0, "user", "Yes.", 0), (2, 5, "user", "and", 0), (3, None, None, None, 0), (3, 4, "tool", "7.", 0),
            (None, 1, "user", "A.", 0), (None, 2, "assistant", "B.", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    known = spark.createDataFrame([(9,), (1,), (9,)], "conv_id int")
    got = {r.conv_id: r for r in repair.repair_conversations(spark, table.repartition(4), f"{workdir}/a", known).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        1: (0, 0, 1, 0, 1, 3, "KKKD", digest("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        2: (4, 0, 0, 1, 1, 3, "KR", digest("user:Yes.\nassistant:and")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A.\nassistant:B."))}
    assert repair.repair_conversations(spark, table.limit(0), f"{workdir}/b").collect() == []

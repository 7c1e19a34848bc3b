"""Only repeated text goes. Texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from amrscope.llm import suffixes


def test_texts_around_one_seed_stay(spark, workdir):
    # these two once lost bytes: they share 16 bytes, and half of a hash
    texts = ["fslzxyajvnsysxhzybxvsjguppixqmtzfhxhpgswyttbvglihmbskmwjwlesybyyplwkrvxowemptktdefifhofxhtwyjfin",
             "nnugoxhiooadbqjtdlhariifoxtnbdzgdeekkmvjyttbvglihmbskmwjvutvgqjwotswprlgbgmxkswlnaidvvmxqtmejbmv"]
    rng = random.Random(1)
    letters = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40))
    texts += [f"{letters()}yttbvglihmbskmwj{letters()}" for _ in range(60_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert suffixes.remove_repeats(spark, docs, f"{workdir}/a").where("size(spans) > 0").count() == 0


def test_only_characters_at_a_cut_go(spark, workdir):
    passage = "".join(random.Random(2).choices("abcdefghij ", k=60))
    texts = ["a�b", f"é{passage}é one �", f"two è{passage}ê �", f"é{passage}é three"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in suffixes.shorten_documents(spark, docs, f"{workdir}/a").collect()}
    # accented letters begin with the same byte, so one of them is cut in two
    assert got == {0: ("a�b", 3), 1: (texts[1], len(texts[1])), 2: ("two è �", 7), 3: ("three", 5)}


def test_arrays_hold_a_few_seeds_at_a_time(monkeypatch):
    monkeypatch.setattr(suffixes, "BATCH_ROWS", 100)
    held, add = [], suffixes.SuffixLevels.add

    def watched(levels, *columns):
        out = add(levels, *columns)
        held.append(sum(len(level[0]) for level in levels.levels))
        return out

    monkeypatch.setattr(suffixes.SuffixLevels, "add", watched)
    # every seed has four suffixes, the last of which repeats the first; one seed has 300 more
    seed = np.sort(np.concatenate([np.repeat(np.arange(1000), 4), np.full(300, 500)])).astype(np.int32)
    doc = np.arange(len(seed)) - np.searchsorted(seed, seed)
    key = seed * 1000 + np.where((seed != 500) & (doc == 3), 0, doc)
    rows = pa.RecordBatch.from_pydict({"key": key, "seed": seed, "doc_id": doc, "place": np.arange(len(seed))})
    out = pa.Table.from_batches(suffixes._index(rows.slice(i, 70) for i in range(0, len(seed), 70)))
    settled = out.filter(out["settled"])
    assert settled["seed"].to_pylist() == [s for s in range(1000) if s != 500]
    assert set(settled["doc_id"].to_pylist()) == {3}
    assert len(out) - len(settled) == 999 * 3 + 304
    assert max(held) < 600

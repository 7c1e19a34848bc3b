"""The impact-ordered index against scores of all vectors. Vectors are made up."""

import numpy as np

from amrscope.llm import impact_search
from amrscope.llm.impact_search import build_index, quantised, search_index

SCHEMA = "vec_id long, embedding array<float>, score string"


def search(spark, rows, folder, k=20, every=7):
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(3)
    vectors = table.select("vec_id", quantised("embedding").alias("values"))
    index = build_index(vectors, f"{folder}/index")
    return sorted(map(tuple, search_index(spark, index, vectors.where(f"vec_id % {every} = 0"), folder, k).collect()))


def plain_search(rows, k=20, every=7):
    known = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for query, vector in known:
        if query % every == 0:
            scores = sorted((-int(vector @ other), i) for i, other in known if i != query)[:k]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(out)


def test_search_equals_all_scores(spark, workdir, monkeypatch):
    monkeypatch.setattr(impact_search, "GROUP", 10)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.13, (900, 24)) + rng.normal(0, 0.2, (5, 24))[np.arange(900) % 5])]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # many ties
    rows += [(2001, None), (2002, [None] * 24), (2003, [float("nan")] * 24), (None, rows[0][1]), (2009, [0.0] * 24)]
    assert search(spark, rows, workdir) == plain_search(rows)


def test_few_rows_and_odd_lengths(spark, workdir):
    rows = [(7, [1.0, 2.0]), (8, [3.0, 1.0]), (9, [-1.0, 0.5])]
    assert search(spark, rows, f"{workdir}/a") == plain_search(rows)
    mixed = [(7, [1.0]), (8, [1.0, 5.0]), (9, [])]
    assert search(spark, mixed, f"{workdir}/b") == [(7, 1, 8, 4096), (7, 2, 9, 0)]
    assert search(spark, [], f"{workdir}/c") == []
    large = [(0, [2.0 ** 17] * 3), (1, [2.0 ** 17] * 3), (2, [2.0 ** 19] * 3)]
    assert search(spark, large, f"{workdir}/d") == [(0, 1, 1, 3 * 2 ** 46)]

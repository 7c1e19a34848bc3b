"""Similar sets of shingles meet, others hardly do. Shingles are random numbers."""

import numpy as np
import pytest

from amrscope.llm.jaccard import Parts, link_documents


def _keys(percent, sets):
    index, keys = Parts(percent).lookup_keys(sets)
    return [set(keys[index == i].tolist()) for i in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    new = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    sets = []
    for size in [*range(1, 60)] * 4 + [200, 1000, 5000]:
        most = size * (100 - percent) // percent
        gone = int(rng.integers(0, most + 1))
        one = new(size)
        other = np.concatenate([one[gone:], new(int(rng.integers(0, most - gone + 1)))])
        if 100 * (size - gone) >= percent * (size + len(other) - size + gone):
            sets += [np.sort(one), np.sort(other)]
    keys = _keys(percent, sets)
    assert len(sets) > 200
    assert all(a & b for a, b in zip(keys[::2], keys[1::2]))


def test_frequent_shingles_do_not_bring_sets_together():
    rng = np.random.default_rng(3)
    frequent = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    sets = [np.sort(np.concatenate([frequent, rng.integers(0, 1 << 63, 160, dtype=np.uint64)])) for _ in range(200)]
    keys = _keys(90, sets)
    met = sum(bool(keys[i] & keys[j]) for i in range(200) for j in range(i))
    assert met < 20


def test_links_count_other_sets_once(spark, workdir):
    words = [f"w{i}" for i in range(100)]
    near = lambda last: " ".join(words + [last])
    rows = [(1, near("a")), (1, near("a")), (2, near("a")), (3, near("b")), (3, near("b")), (4, near("c")), (5, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in link_documents(spark, docs, f"{workdir}/a", width=5, percent=80).collect()}
    assert got == {(1, 97, 1, 2), (2, 97, 1, 2), (3, 97, 1, 2), (4, 97, 1, 2), (5, 1, 5, 0)}

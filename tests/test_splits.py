"""Laws of the stratified splits on a built table of genomes."""

from collections import Counter

from pyspark.sql import functions as F

from amrscope.operators import splits as sp


def _matrix(spark, n_pos=37, n_neg=64):
    rows = [(f"G{i:05d}", 1, ["g1"]) for i in range(n_pos)] + [(f"H{i:05d}", 0, []) for i in range(n_neg)]
    return spark.createDataFrame(rows, "assembly_accession string, y int, features array<string>")


def test_holdout_quota_disjoint_complete_and_order_free(spark):
    m = _matrix(spark)
    out = {r.assembly_accession: (r.y, r.split) for r in sp.stratified_holdout(m, 0.2, 42).collect()}
    assert len(out) == 101
    held = Counter(y for y, s in out.values() if s == "held_out")
    assert abs(held[1] - 0.2 * 37) <= 1 and abs(held[0] - 0.2 * 64) <= 1
    assert abs(sum(held.values()) - 0.2 * 101) <= 1
    shuffled = m.orderBy(F.rand(5)).repartition(7)
    again = {r.assembly_accession: (r.y, r.split) for r in sp.stratified_holdout(shuffled, 0.2, 42).collect()}
    assert again == out
    other_seed = {r.assembly_accession: r.split for r in sp.stratified_holdout(m, 0.2, 7).collect()}
    assert other_seed != {k: v[1] for k, v in out.items()}


def test_subset_and_train_shares(spark):
    pool = _matrix(spark, 50, 80)
    out = sp.benchmark_subset(pool, 0.6, 0.7, 42).collect()
    per = Counter((r.y, r.part) for r in out)
    sub1, sub0 = per[(1, "train")] + per[(1, "test")], per[(0, "train")] + per[(0, "test")]
    assert abs(sub1 - 30) <= 1 and abs(sub0 - 48) <= 1
    assert abs(per[(1, "train")] - 0.7 * sub1) <= 1 and abs(per[(0, "train")] - 0.7 * sub0) <= 1


def test_fold_sizes_differ_by_at_most_one(spark):
    out = sp.stratified_folds(_matrix(spark), 5, 42).collect()
    for cls in (0, 1):
        sizes = Counter(r.fold for r in out if r.y == cls)
        assert set(sizes) == set(range(5))
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_group_split_keeps_groups_whole(spark):
    m = _matrix(spark)
    countries = ["A", "B", "C", "D", "E", None]
    groups = spark.createDataFrame(
        [(r.assembly_accession, countries[i % 6]) for i, r in enumerate(m.collect())],
        "assembly_accession string, value string")
    out = sp.group_split(m, groups, 0.2, 42).collect()
    assert len(out) == 101
    sides = {}
    for r in out:
        sides.setdefault(r.group_value, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    # a group stays on its side when other groups are missing
    fewer = sp.group_split(m, groups.where("value in ('A', 'D')"), 0.2, 42).where("group_value is not null").collect()
    assert fewer and all({r.split} == sides[r.group_value] for r in fewer)
    # over many groups, about the wanted share is held out
    many = spark.range(2000).selectExpr("concat('g', id) as assembly_accession", "1 as y")
    named = many.selectExpr("assembly_accession", "assembly_accession as value")
    assert 320 < sp.group_split(many, named, 0.2, 42).where("split = 'test'").count() < 480

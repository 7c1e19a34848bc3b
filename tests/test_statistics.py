"""MIC statistics against brute-force computations on small built tables."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from amrscope.functions import stats
from amrscope.operators import mic_stats as ms

SCHEMA = ("biosample string, antibiotic string, resistance_phenotype string, isolation_type string, "
          "measurement_sign string, mic_mg_l double")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _pair(spark, df, a="da", b="db"):
    profiles = ms.drug_profiles(ms.clinical_rows(df))
    return ms.profile_pairs(profiles, ms.parameter_pair(spark, a, b))


def _brute_u(xs, ys):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in xs for y in ys)


def _exact_p(xs, ys):
    pooled = xs + ys
    n_a = len(xs)
    u_obs = _brute_u(xs, ys)
    us = []
    for idx in itertools.combinations(range(len(pooled)), n_a):
        a = [pooled[i] for i in idx]
        b = [pooled[i] for i in range(len(pooled)) if i not in idx]
        us.append(_brute_u(a, b))
    mu = n_a * len(ys) / 2
    extreme = sum(1 for u in us if abs(u - mu) >= abs(u_obs - mu) - 1e-12)
    return extreme / len(us)


def test_exact_mann_whitney_matches_enumeration():
    xs, ys = [1, 4, 6, 9, 11], [2, 3, 5, 7]
    u = _brute_u(xs, ys)
    assert stats.exact_mann_whitney_p(u, 5, 4) == pytest.approx(_exact_p(xs, ys), abs=1e-12)


def test_distribution_tails_known_values():
    assert stats.normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    # Student t: two-sided p of t = 2.228138851986 with 10 dof is 0.05.
    assert stats.student_t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert stats.student_t_two_sided_p(0.0, 7) == pytest.approx(1.0)


def test_mann_whitney_small_exact_and_large_normal(spark):
    # Small samples without ties: exact p.  Bins are powers of two so the
    # bin is the log2 of the MIC.
    a = [1, 4, 6, 9, 11]
    b = [2, 3, 5, 7]
    rows = [(f"s{i}", "da", "resistant", "clinical", "=", 2.0 ** v) for i, v in enumerate(a)]
    rows += [(f"t{i}", "db", "susceptible", "clinical", "==", 2.0 ** v) for i, v in enumerate(b)]
    rows += [("x", "da", "resistant", "environmental/other", "=", 2.0 ** 30), ("y", "db", None, "clinical", "=", None)]
    got = ms.mann_whitney(_pair(spark, _rows(spark, rows))).collect()[0]
    assert got.n_a == 5 and got.n_b == 4
    assert got.u == _brute_u(a, b)
    assert got.p_value == pytest.approx(_exact_p(a, b), abs=1e-12)
    assert got.r == pytest.approx(abs(1 - 2 * got.u / 20))

    rnd = random.Random(7)
    a = [rnd.randint(-3, 5) for _ in range(40)]
    b = [rnd.randint(-1, 7) for _ in range(33)]
    rows = [(f"s{i}", "da", "resistant", "clinical", "=", 2.0 ** v) for i, v in enumerate(a)]
    rows += [(f"t{i}", "db", "resistant", "clinical", "=", 2.0 ** v) for i, v in enumerate(b)]
    df = _rows(spark, rows)
    got = ms.mann_whitney(_pair(spark, df)).collect()[0]
    u = _brute_u(a, b)
    n = len(a) + len(b)
    counts = {}
    for v in a + b:
        counts[v] = counts.get(v, 0) + 1
    tie = sum(t ** 3 - t for t in counts.values())
    sd = math.sqrt(len(a) * len(b) / 12 * ((n + 1) - tie / (n * (n - 1))))
    z = (abs(u - len(a) * len(b) / 2) - 0.5) / sd
    assert got.u == u
    assert got.p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), rel=1e-9)
    swapped = ms.mann_whitney(_pair(spark, df, "db", "da")).collect()[0]
    assert got.u + swapped.u == len(a) * len(b)


def test_mann_whitney_needs_three_values(spark):
    rows = [("s1", "da", "resistant", "clinical", "=", 1.0), ("s2", "da", "resistant", "clinical", "=", 2.0),
            ("t1", "db", "resistant", "clinical", "=", 1.0), ("t2", "db", "resistant", "clinical", "=", 4.0),
            ("t3", "db", "resistant", "clinical", "=", 8.0)]
    got = ms.mann_whitney(_pair(spark, _rows(spark, rows))).collect()[0]
    assert (got.n_a, got.n_b) == (2, 3)
    assert got.u is None and got.p_value is None and got.magnitude is None


def test_small_drugs_that_pass_every_check_merge_with_one_flag(spark):
    rows = []
    for drug in ("da", "db"):
        for i in range(10):
            rows.append((f"{drug}{i}", drug, "resistant" if i % 2 else "susceptible", "clinical", "=",
                         2.0 ** (i % 4)))
    got = ms.pooling_verdict(_pair(spark, _rows(spark, rows))).collect()[0]
    assert got.flags == ["insufficient_n"]
    assert got.verdict == "MERGE"


def test_drug_without_mic_is_not_merged(spark):
    rows = [(f"a{i}", "da", "resistant", "clinical", "=", 1.0) for i in range(40)]
    rows += [(f"b{i}", "db", "resistant", "clinical", None, None) for i in range(40)]
    got = ms.pooling_verdict(_pair(spark, _rows(spark, rows))).collect()[0]
    assert "no_mic" in got.flags and got.verdict == "DO NOT MERGE"
    assert got.p_value is None and got.pooled_balance is None


def _mid_ranks(values):
    order = sorted(values)
    return [order.index(v) + (order.count(v) + 1) / 2 for v in values]


def _pearson(x, y):
    mx, my = sum(x) / len(x), sum(y) / len(y)
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    return sxy / math.sqrt(sxx * syy)


def test_mic_correlation_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        base = rnd.randint(-2, 4)
        rows.append((f"s{i}", "da", "resistant", "clinical", "=", 2.0 ** base))
        if i % 3:
            rows.append((f"s{i}", "db", "resistant", "clinical", "<=", 2.0 ** (base + rnd.randint(-1, 1))))
        if i % 2:
            # a repeated test of the same isolate: its bins are averaged
            rows.append((f"s{i}", "db", "resistant", "clinical", "=", 2.0 ** rnd.randint(-2, 4)))
    rows.append(("only", "dc", "resistant", "clinical", "=", 1.0))
    got = {(r.antibiotic_a, r.antibiotic_b): r for r in ms.mic_correlation(_rows(spark, rows)).collect()}
    vals = {}
    for s, d, _, _, sign, mic in rows:
        shift = -1 if sign in ("<", "<=") else 0
        vals.setdefault((s, d), []).append(round(math.log2(mic)) + shift)
    mean = {k: sum(v) / len(v) for k, v in vals.items()}
    common = sorted(s for (s, d) in mean if d == "da" and (s, "db") in mean)
    x = [mean[(s, "da")] for s in common]
    y = [mean[(s, "db")] for s in common]
    rho = _pearson(_mid_ranks(x), _mid_ranks(y))
    r = got[("da", "db")]
    assert r.n_pairs == len(common)
    assert r.rho == pytest.approx(rho, abs=1e-12)
    assert got[("db", "da")].rho == pytest.approx(rho, abs=1e-12)
    t = rho * math.sqrt((len(common) - 2) / (1 - rho * rho))
    assert r.p_value == pytest.approx(stats.student_t_two_sided_p(t, len(common) - 2), rel=1e-12)
    assert (got[("da", "da")].rho, got[("da", "da")].p_value) == (1.0, 0.0)
    assert ("dc", "da") not in got


def test_error_rates_multiply_before_they_divide(spark):
    from amrscope.operators.evaluation import metric_columns

    one = spark.range(1).select(*metric_columns(*(F.lit(n) for n in (137, 100, 0, 23)))).first()
    assert one.vme_pct == 14.38  # 23 of 160 is 14.375


def test_drugs_that_share_two_classes_get_one_row_for_each(spark, root, workdir):
    from amrscope.plans.statistics import pooling_verdicts_by_class

    tests = spark.read.parquet(f"{root}/sf0.001/ast_records.parquet").where("antibiotic in ('gentavir', 'tobraxin')")
    tests.write.parquet(f"{workdir}/ast_records.parquet")
    classes = [(d, c) for d in ("gentavir", "tobraxin") for c in ("one", "two")]
    spark.createDataFrame(classes, "antibiotic string, antibiotic_class string").write.parquet(f"{workdir}/drug_classes.parquet")
    got = pooling_verdicts_by_class(spark, workdir).collect()
    assert sorted((r.antibiotic_class, r.antibiotic_a, r.antibiotic_b) for r in got) == [
        ("one", "gentavir", "tobraxin"), ("two", "gentavir", "tobraxin")]

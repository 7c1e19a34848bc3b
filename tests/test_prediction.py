"""Antibiograms, drivers and passengers, and unfamiliar genomes. Genomes, genes
and tests are made up, resistance markers included."""

import datetime as dt
import math
import os
import random

import pytest

from amrscope.models.grouped_bayes import PSEUDO_CARRIERS, grouped_scores
from amrscope.operators.evaluation import auc_from_scores
from amrscope.plans import prediction

GENES = [f"g{i}" for i in range(12)]


def plain_probability(rows, carried, own):
    """Naive Bayes from one list of (genome, label), for the genes of ``own``."""
    sizes = [sum(y == k for _, y in rows) for k in (0, 1)]
    margin = math.log(sizes[1] + 0.5) - math.log(sizes[0] + 0.5)
    pseudo = PSEUDO_CARRIERS / max(sum(sizes), 1)
    for gene in [*GENES, "new"] if all(sizes) else []:
        if any(gene in carried[g] for g, _ in rows):
            rate = [(sum(y == k and gene in carried[g] for g, y in rows) / sizes[k] + pseudo) / (1 + 2 * pseudo) for k in (0, 1)]
            margin += math.log(rate[1] / rate[0]) if gene in own else math.log((1 - rate[1]) / (1 - rate[0]))
    return 1 / (1 + math.exp(-margin))


def test_grouped_scores_equal_one_model_at_a_time(spark):
    rng = random.Random(1)
    carried = {f"G{i}": {g for g in GENES if rng.random() < 0.3} for i in range(40)} | {"G40": set(), "G41": {"new"}}
    labels = [(drug, g, rng.randrange(2) if drug != "one class" else 1, rng.randrange(3)) for drug in ("a", "b", "one class")
              for g in carried if rng.random() < 0.6]
    got = grouped_scores(spark.createDataFrame(labels, "group string, assembly_accession string, y int, fold int"),
                         spark.createDataFrame([(g, x) for g, own in carried.items() for x in own], "assembly_accession string, gene string"),
                         spark.createDataFrame([(g,) for g in carried], "assembly_accession string"))
    want = {}
    for drug in ("a", "b", "one class"):
        own = {g: (y, fold) for d, g, y, fold in labels if d == drug}
        for g in carried:
            y, fold = own.get(g, (None, -1))
            seen = [(other, label) for other, (label, f) in own.items() if f != fold]
            want[drug, g] = (y, pytest.approx(plain_probability(seen, carried, carried[g])))
    assert {(r.group, r.assembly_accession): (r.y, r.prob) for r in got.collect()} == want


@pytest.fixture
def surveillance(spark, workdir):
    """260 genomes; gene m1 marks resistance to ``marked`` exactly, ``mixed``
    follows m2 loosely, ``rare`` has 5 tests, ``plain`` one class."""
    rng = random.Random(6)
    when = dt.datetime(2021, 5, 1)
    tests, hits, links, runs = [], [], [], []
    for i in range(260):
        genome, own = f"G{i}.1", {g for g in GENES if rng.random() < 0.2} | {m for m in ("m1", "m2") if rng.random() < 0.45}
        if "m1" in own and rng.random() < 0.8:
            own.add("rider")
        told = {"marked": "m1" in own, "mixed": ("m2" in own) != (rng.random() < 0.1), "plain": True} | ({"rare": i % 2} if i < 5 else {})
        tests += [(f"S{i}", d, "resistant" if y else "susceptible", when) for d, y in told.items() if i < 220]
        hits += [(genome, g, "AMR", None, None) for g in own] * 2
        links.append((f"S{i}", genome, when))
        runs.append((genome, "done", f"{genome}.tsv"))
    values = [(genome, drug, gene, 1.0 / (k + 1)) for drug in ("marked", "mixed", "rare") for genome in ("G1.1", "G2.1")
              for k, gene in enumerate(["m1", "rider", "m2", "nowhere", *GENES])]
    tables = {"ast_records": (tests, "biosample string, antibiotic string, resistance_phenotype string, create_date timestamp_ntz"),
              "gene_hits": (hits, "assembly_accession string, gene_symbol string, element_type string, element_symbol string, type string"),
              "assembly_links": (links, "biosample string, assembly_accession string, fetched_at timestamp_ntz"),
              "finder_runs": (runs, "accession string, status string, tsv_path string"),
              "attributions": (values, "assembly_accession string, antibiotic string, gene string, attribution double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/in/{name}.parquet")
    carried = {}
    for genome, gene, *_ in hits:
        carried.setdefault(genome, set()).add(gene)
    labels = {(d, f"G{s[1:]}.1"): int(p == "resistant") for s, d, p, _ in tests}
    return f"{workdir}/in", carried, labels


def test_antibiograms_of_all_genomes(spark, surveillance, workdir):
    base, carried, labels = surveillance
    rows = prediction.predicted_antibiograms(spark, base, out_dir=f"{workdir}/out")
    got = rows.toPandas()
    assert set(got.antibiotic) == {"marked", "mixed"} and len(got) == 2 * 260
    assert got.prob.between(0, 1).all() and ((got.prob >= 0.5) == (got.y_pred == 1)).all()
    assert {(r.antibiotic, r.assembly_accession): r.y for r in got.dropna().itertuples()} == {
        k: y for k, y in labels.items() if k[0] in ("marked", "mixed")}
    auc = {r.antibiotic: r.auc for r in auc_from_scores(rows.where("y is not null"), ["antibiotic"], "prob", "y").collect()}
    assert auc["marked"] >= 0.97 and auc["mixed"] >= 0.75
    unlabelled = {}
    for r in got[got.y.isna()].itertuples():
        unlabelled.setdefault((r.antibiotic, frozenset(carried.get(r.assembly_accession, ()))), set()).add(round(r.prob, 12))
    assert all(len(probs) == 1 for probs in unlabelled.values())
    skipped = {r.antibiotic: (r.n_genomes, r.reason) for r in spark.read.parquet(f"{workdir}/out/skipped").collect()}
    assert skipped == {"rare": (5, "too few labelled genomes"), "plain": (220, "only one class")}
    assert spark.read.parquet(f"{workdir}/out/metrics").count() == 2


def test_drivers_equal_a_plain_loop(spark, surveillance):
    base, carried, labels = surveillance
    want = {}
    for drug in ("marked", "mixed", "rare"):
        left = {g: y for (d, g), y in labels.items() if d == drug}
        for rank, gene in enumerate(["m1", "rider", "m2", "nowhere", *GENES], 1):
            having = [y for g, y in left.items() if gene in carried.get(g, ())]
            others = [y for g, y in left.items() if gene not in carried.get(g, ())]
            rates = [sum(ys) / len(ys) if ys else None for ys in (having, others)]
            status = "unclear" if len(having) < 10 or None in rates else "driver" if rates[0] - rates[1] >= 0.15 else "passenger"
            want[drug, gene] = (rank, len(having), *rates, status)
            if status == "driver":
                left = {g: y for g, y in left.items() if gene not in carried.get(g, ())}
    got = {(r.antibiotic, r.gene): tuple(r)[2:] for r in prediction.coselection_filter(spark, base).collect()}
    assert got == want
    assert got["marked", "m1"][-1] == "driver" and got["marked", "rider"][-1] != "driver"


def test_generalisation_counts_every_genome(spark, root):
    base = os.path.join(root, "sf0.001")
    got = {r.strategy: r for r in prediction.generalisation_gap(spark, base).collect()}
    assert set(got) == {"random", "genus", "time", "country", "source"}
    total = got["random"].n_train + got["random"].n_test
    assert all(r.n_train + r.n_test == total for s, r in got.items() if s != "time")
    for r in got.values():
        assert (r.auc is None) == (r.vme_pct is None) == (r.me_pct is None)
        if r.auc is not None and got["random"].auc is not None:
            assert r.auc_gap == got["random"].auc - r.auc
        else:
            assert r.auc_gap is None

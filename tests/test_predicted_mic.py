"""MICs predicted from genes. Genomes, genes and tests are made up."""

import random

import numpy as np
import pytest

from amrscope.models.grouped_ridge import ALL, PENALTIES, fit_group, grouped_predictions
from amrscope.plans import prediction

GENES = [f"g{i}" for i in range(8)]


def test_weights_equal_least_squares_on_whole_rows(spark):
    rng = random.Random(2)
    carried = {f"G{i}": {g for g in GENES if rng.random() < 0.4} for i in range(60)} | {"new": {"g0", "unknown"}}
    value = {g: 2.0 * ("g0" in own) - ("g3" in own) + rng.random() for g, own in carried.items() if g != "new"}
    got = {r.assembly_accession: r for r in grouped_predictions(
        spark.createDataFrame([("drug", g, v) for g, v in value.items()], "group string, assembly_accession string, value double"),
        spark.createDataFrame([(g, x) for g, own in carried.items() for x in own], "assembly_accession string, gene string"),
        spark.createDataFrame([(g,) for g in carried], "assembly_accession string")).collect()}
    assert set(got) == set(carried) and got["new"].value is None
    x = np.array([[g in carried[name] for g in GENES] for name in value], float)
    y = np.array(list(value.values()))
    candidates = []
    for penalty in PENALTIES:
        centred = x - x.mean(0)
        slopes = np.linalg.solve(centred.T @ centred + penalty * np.eye(len(GENES)), centred.T @ (y - y.mean()))
        candidates.append(y.mean() - x.mean(0) @ slopes + slopes[0])
    assert min(abs(got["new"].predicted - c) for c in candidates) < 1e-5


def test_a_model_does_not_see_its_fold():
    import pandas as pd

    counts = lambda last: pd.DataFrame([("d", fold, "", "", 10, 10.0 * v, 10.0 * v * v) for fold, v in enumerate([1.0, 2.0, last])],
                                       columns=["group", "fold", "a", "b", "n", "total", "squares"])
    weight = lambda frame: {r.fold: r.weight for r in frame.itertuples()}
    low, high = weight(fit_group(counts(3.0))), weight(fit_group(counts(9.0)))
    assert low[2] == high[2] == pytest.approx(1.5)
    assert low[ALL] == pytest.approx(2.0) and high[ALL] == pytest.approx(4.0) and low[0] != high[0]


def test_a_gene_that_sets_the_mic_is_found(spark, workdir):
    rng = random.Random(9)
    tests, hits, links, runs = [], [], [], []
    for i in range(260):
        own = {g for g in GENES if rng.random() < 0.3} | ({"m"} if rng.random() < 0.45 else set())
        for drug, mic, upto in (("set", 64.0 if "m" in own else 0.125, 200), ("same", 4.0, 40), ("few", 1.0, 29)):
            tests += [(f"S{i}", drug, "resistant", "==", mic if i < upto else None)] * 2
        hits += [(f"G{i}", g, "AMR", None, None) for g in own]
        links.append((f"S{i}", f"G{i}"))
        runs.append((f"G{i}", "done", "x.tsv"))
    for name, rows, schema in (
            ("ast_records", tests, "biosample string, antibiotic string, resistance_phenotype string, measurement_sign string, mic_mg_l double"),
            ("gene_hits", hits, "assembly_accession string, gene_symbol string, element_type string, element_symbol string, type string"),
            ("assembly_links", links, "biosample string, assembly_accession string"),
            ("finder_runs", runs, "accession string, status string, tsv_path string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/in/{name}.parquet")
    got = prediction.predicted_mic(spark, f"{workdir}/in", out_dir=f"{workdir}/out").toPandas()
    assert got.groupby("antibiotic").size().to_dict() == {"set": 260, "same": 260} and got.predicted.notna().all()
    known = got[got.measured.notna()]
    assert set(known[known.antibiotic == "set"].measured) == {6.0, -3.0} and known.within_one.mean() > 0.98
    assert got[got.measured.isna()].within_one.isna().all()
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/out/skipped").collect()] == [("few", 29)]
    assert {r.antibiotic: r.n_measured for r in spark.read.parquet(f"{workdir}/out/accuracy").collect()} == {"set": 200, "same": 40}

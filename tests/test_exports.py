"""The jobs leave their result as files."""

import os

import pytest

from amrscope.plans import cohort, exports, genomes


@pytest.fixture
def base(root):
    return os.path.join(root, "sf0.001")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_cohort_and_its_accessions_are_named_by_slug(spark, base, workdir):
    got = exports.export_cohort(spark, base, out_dir=workdir)
    assert _rows(got) == _rows(cohort.export_cohort(spark, base))
    listed = {r.value for r in spark.read.text(f"{workdir}/escheria_colina_aminoglycoside_accessions").collect()}
    assert listed == {r.assembly_accession for r in got.collect()}


def test_feature_files_and_prevalence_are_written(spark, base, workdir):
    got = exports.build_feature_matrix(spark, base, out_dir=workdir)
    assert _rows(got) == _rows(genomes.build_feature_matrix(spark, base))
    wide = spark.read.csv(f"{workdir}/X.tsv", sep="\t", header=True)
    assert wide.count() == got.count()
    assert len(wide.columns) - 1 == spark.read.parquet(f"{workdir}/prevalence").where("kept").count()


def test_status_table_and_missing_isolates_are_written(spark, base, workdir):
    report = exports.download_status_report(spark, base, workdir)
    assert spark.read.parquet(f"{workdir}/status").count() == sum(r.n_accessions for r in report.collect())
    assert all(not r.failed_accessions for r in report.collect() if r.status == "OK")
    mapping = exports.map_biosample_assemblies(spark, base, workdir)
    missing = spark.read.parquet(f"{workdir}/missing").first().n_missing
    assert missing == mapping.where("not found").count() > 0

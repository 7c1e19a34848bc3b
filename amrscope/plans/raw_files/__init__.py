"""Jobs that start from raw files: the susceptibility export and the folder of
gene-finder output, each kept as a table of whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import cohort, genes, labels
from amrscope.operators.ast import clean_ast
from amrscope.operators.joins import attach_assemblies, attach_classes
from amrscope.session import output_path
from amrscope.sources.delimited_text import parse_ast_exports, parse_hit_files
from amrscope.sources.tables import read_table

KEY = "assembly_accession"


def ast_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The test table, read from the files of the susceptibility export."""
    return parse_ast_exports(read_table(spark, base_dir, "ast_exports"))


def gene_hit_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hit table, read from the gene finder's files; a genome without hits
    has one row with nulls."""
    return parse_hit_files(read_table(spark, base_dir, "finder_files"))


def features_from_raw_files(spark: SparkSession, base_dir: str, species: str = "Escheria colina",
                            drug_class: str = "aminoglycoside", standard: str = "CLSI",
                            label_column: str = "binary_class", positive: str = "non-susceptible",
                            negative: str = "susceptible", keep_unlabelled: bool = False, lo: float = 0.01, hi: float = 0.99,
                            out_dir: str | None = None) -> DataFrame:
    """Labelled feature table of one species and drug class, from raw files.

    A genome's label is that of its first test by drug name, then by label.
    ``label_column`` may be any column of the tests, with its two values.
    ``keep_unlabelled`` also returns searched genomes without a label. Fails
    when no gene lies within the prevalence bounds ``lo`` and ``hi``.

    Below ``out_dir``: ``hits``, ``prevalence``, ``matrix`` (the result), ``X``
    and ``y`` (long form, keyed by genome), and ``unmatched``, the genomes that
    have only a label or only finder output.
    """
    out = out_dir or output_path(spark, "raw-features")
    gene_hit_files(spark, base_dir).write.parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    genomes, pairs = hits.select(KEY).distinct(), genes.presence_pairs(hits)
    genes.gene_prevalence(genomes, pairs, lo, hi).write.parquet(f"{out}/prevalence")
    kept = genes.require_kept(spark.read.parquet(f"{out}/prevalence")).where("kept")

    classed = attach_classes(clean_ast(ast_export(spark, base_dir)), read_table(spark, base_dir, "drug_classes"))
    tests = attach_assemblies(classed, read_table(spark, base_dir, "assembly_links"))
    chosen = cohort.cohort_tests(tests, species, drug_class, standard)
    labelled = labels.encode_column(chosen, label_column, positive, negative, ["antibiotic"])
    labelled.write.parquet(f"{out}/labels")
    labelled = spark.read.parquet(f"{out}/labels")

    genes.feature_matrix(genomes, pairs, kept, labelled, keep_unlabelled).write.parquet(f"{out}/matrix")
    matrix = spark.read.parquet(f"{out}/matrix")
    matrix.where("y is not null").select(KEY, F.explode("features").alias("gene")).write.parquet(f"{out}/X")
    matrix.where("y is not null").select(KEY, "y").write.parquet(f"{out}/y")
    labels.reconcile_ids(genomes, labelled).where("side != 'both'").write.parquet(f"{out}/unmatched")
    return matrix

"""Cohort jobs over susceptibility tests: cleaning, enrichment and the
profiles used to choose drugs for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import cohort as ops
from amrscope.operators import labels
from amrscope.operators.ast import clean_ast
from amrscope.operators.joins import (attach_assemblies as _attach_assemblies, attach_classes,
                                      attach_lineage, current_assemblies)
from amrscope.sources.tables import read_table


def _ast(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ast_records")


def ingest_ast_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean test table: normalised text, one row per isolate, drug and phenotype."""
    return clean_ast(_ast(spark, base_dir))


def attach_drug_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests with their drug class (exact drug name); unclassed drugs drop out."""
    return attach_classes(_ast(spark, base_dir), read_table(spark, base_dir, "drug_classes"))


def species_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolates' species resolved to TaxID and four-rank lineage."""
    return attach_lineage(_ast(spark, base_dir), read_table(spark, base_dir, "taxonomy"))


def map_biosample_assemblies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tested isolate's current assembly, or 'NA' when none was found."""
    return current_assemblies(_ast(spark, base_dir), read_table(spark, base_dir, "assembly_links"))


def attach_assemblies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests fanned out to every known assembly of their isolate."""
    return _attach_assemblies(_ast(spark, base_dir), read_table(spark, base_dir, "assembly_links"))


def clean_tests_with_assemblies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean tests fanned out to assemblies (input of the candidate ranking)."""
    return _attach_assemblies(ingest_ast_records(spark, base_dir), read_table(spark, base_dir, "assembly_links"))


def drug_candidates(spark: SparkSession, base_dir: str, min_total: int = 100,
                    min_ratio: float = 0.25) -> DataFrame:
    """Drugs ranked by clean, balanced clinical data, with the cleaning funnel."""
    return ops.drug_candidates(clean_tests_with_assemblies(spark, base_dir), min_total, min_ratio)


def export_cohort(spark: SparkSession, base_dir: str, species: str = "Escheria colina",
                  drug_class: str = "aminoglycoside", standard: str = "CLSI",
                  drugs: Sequence[str] | None = None) -> DataFrame:
    """Binarised cohort of one species, drug class and standard, per assembly."""
    clean = ingest_ast_records(spark, base_dir)
    with_class = attach_classes(clean, read_table(spark, base_dir, "drug_classes"))
    tests = _attach_assemblies(with_class, read_table(spark, base_dir, "assembly_links"))
    return ops.export_cohort(tests, species, drug_class, standard, drugs)


def drop_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genome-drug resistant/susceptible labels that agree across tests."""
    return labels.drop_conflicts(attach_assemblies(spark, base_dir))


def category_coverage(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Distinct isolates per drug class for each species, top classes first."""
    tests = attach_classes(ingest_ast_records(spark, base_dir), read_table(spark, base_dir, "drug_classes"))
    return ops.category_coverage(tests, top)


def profile_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value counts of the descriptive columns per species."""
    return ops.profile_values(ingest_ast_records(spark, base_dir))


def resistance_rate(spark: SparkSession, base_dir: str, min_n: int = 10) -> DataFrame:
    """Resistant share per drug and isolation type."""
    return ops.resistance_rate(ingest_ast_records(spark, base_dir), min_n)


def phenotype_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """S/I/R/not-defined shares of each drug's tests."""
    return ops.phenotype_shares(ingest_ast_records(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary class counts and balance label per drug."""
    return ops.class_balance(ingest_ast_records(spark, base_dir))


def encode_labels(spark: SparkSession, base_dir: str, drug: str = "tobraxin") -> DataFrame:
    """0/1 resistance label per genome for one drug."""
    return labels.encode_labels(attach_assemblies(spark, base_dir), drug)


def class_drugs(spark: SparkSession, base_dir: str, drug_class: str) -> DataFrame:
    """Drugs listed under one class."""
    return (read_table(spark, base_dir, "drug_classes")
            .filter(F.col("antibiotic_class") == drug_class).select("antibiotic").distinct())

"""MIC statistics jobs: binning, distributions, rank correlation and the
checks that decide whether two drugs of a class can be pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrscope.operators import mic_stats as ms
from amrscope.plans.cohort import ingest_ast_records
from amrscope.sources.tables import read_table


def _ast(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ast_records")


def log2_mic_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-fold MIC bin and label of every test with a MIC."""
    return ms.mic_bins(_ast(spark, base_dir))


def mic_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled counts per drug and MIC bin."""
    return ms.mic_histogram(_ast(spark, base_dir))


def mic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, median and range of log2 MIC per drug and phenotype."""
    return ms.mic_summary(ingest_ast_records(spark, base_dir))


def _profiles(spark, base_dir, isolation="clinical"):
    return ms.drug_profiles(ms.clinical_rows(_ast(spark, base_dir), isolation))


def mic_overlap(spark: SparkSession, base_dir: str, drug_a: str = "gentavir", drug_b: str = "tobraxin",
                isolation: str = "clinical") -> DataFrame:
    """Bin ranges and shared bins of two drugs."""
    pairs = ms.profile_pairs(_profiles(spark, base_dir, isolation), ms.parameter_pair(spark, drug_a, drug_b))
    return ms.mic_overlap(pairs)


def mann_whitney_mic(spark: SparkSession, base_dir: str, drug_a: str = "gentavir",
                     drug_b: str = "tobraxin") -> DataFrame:
    """Mann-Whitney test of two drugs' MIC bins with effect size."""
    pairs = ms.profile_pairs(_profiles(spark, base_dir), ms.parameter_pair(spark, drug_a, drug_b))
    return ms.mann_whitney(pairs)


def pooling_verdict(spark: SparkSession, base_dir: str, drug_a: str = "gentavir",
                    drug_b: str = "tobraxin") -> DataFrame:
    """Whether two drugs can be pooled into one modelling dataset."""
    pairs = ms.profile_pairs(_profiles(spark, base_dir), ms.parameter_pair(spark, drug_a, drug_b))
    return ms.pooling_verdict(pairs)


def pooling_verdicts_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooling verdict for every pair of tested drugs within each class."""
    from pyspark.sql import functions as F

    ast = _ast(spark, base_dir)
    pairs = ms.class_drug_pairs(read_table(spark, base_dir, "drug_classes"), ast)
    # two drugs may share several classes; their verdict is worked out once
    distinct = pairs.select("antibiotic_a", "antibiotic_b").distinct()
    verdicts = ms.pooling_verdict(ms.profile_pairs(_profiles(spark, base_dir), distinct))
    return (pairs.join(verdicts, on=["antibiotic_a", "antibiotic_b"], how="inner")
                 .select("antibiotic_class", "antibiotic_a", "antibiotic_b", "verdict",
                         F.size("flags").cast("int").alias("n_flags"), "flags"))


def mic_correlation(spark: SparkSession, base_dir: str, min_pairs: int = 10) -> DataFrame:
    """Spearman correlation of MIC bins between every pair of drugs."""
    return ms.mic_correlation(_ast(spark, base_dir), min_pairs)


def mic_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of each drug's clinical MIC bins on a 300-point grid."""
    return ms.mic_density(ms.clinical_rows(_ast(spark, base_dir)))

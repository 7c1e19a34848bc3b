"""Cohort profiling: which drugs have enough clean, balanced data to model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrscope.functions.numeric import ratio_or_zero

R, S, I, ND = "resistant", "susceptible", "intermediate", "not defined"


def balance_label(ratio: Column, with_severe: bool = False) -> Column:
    """balanced >= .75, moderate >= .5, then imbalanced (>= .25 when the
    severe tier is used, else everything below .5)."""
    out = F.when(ratio >= 0.75, F.lit("balanced")).when(ratio >= 0.5, F.lit("moderate"))
    if with_severe:
        return out.when(ratio >= 0.25, F.lit("imbalanced")).otherwise(F.lit("severe"))
    return out.otherwise(F.lit("imbalanced"))


def drug_candidates(tests: DataFrame, min_total: int = 100, min_ratio: float = 0.25) -> DataFrame:
    """Rank drugs for modelling with the full cleaning funnel and a score.

    ``tests`` holds clean tests with ``assembly_accession``.  Each drug's
    accessions are first collapsed to one row of flags, so the per-drug
    counts are sums over a partial aggregate rather than distinct counts.
    """
    clinical = F.col("isolation_type") == "clinical"
    ph = F.col("resistance_phenotype")
    flags = (tests.groupBy("antibiotic", "assembly_accession").agg(
        F.max(F.when(clinical, 1).otherwise(0)).alias("clin"),
        F.max(F.when(clinical & (ph == R), 1).otherwise(0)).alias("r"),
        F.max(F.when(clinical & (ph == S), 1).otherwise(0)).alias("s"),
        F.max(F.when(clinical & (ph == I), 1).otherwise(0)).alias("i"),
        F.max(F.when(clinical & (ph.isNull() | ~ph.isin(R, S, I)), 1).otherwise(0)).alias("nd")))
    counts = flags.groupBy("antibiotic").agg(
        F.count(F.lit(1)).alias("raw_total"),
        F.sum("clin").cast("bigint").alias("raw_clinical"),
        F.sum("r").cast("bigint").alias("raw_r"),
        F.sum("s").cast("bigint").alias("raw_s"),
        F.sum("i").cast("bigint").alias("raw_i"),
        F.sum("nd").cast("bigint").alias("raw_nd"),
        F.count_if((F.col("r") == 1) & (F.col("s") == 1)).alias("n_conflicts"),
        F.count_if((F.col("r") == 1) & (F.col("s") == 0)).alias("n_r"),
        F.count_if((F.col("s") == 1) & (F.col("r") == 0)).alias("n_s"))
    n = F.col("n_r") + F.col("n_s")
    ratio = F.bround(F.least("n_r", "n_s").cast("double") / F.greatest("n_r", "n_s").cast("double"), 3)
    prev = F.bround(F.lit(100.0) * F.col("n_r") / F.col("n"), 1)
    retention = F.bround(F.lit(100.0) * F.col("n") / F.col("raw_clinical"), 1)
    out = (counts.withColumn("n", n).filter(F.col("n") > 0)
           .withColumn("ratio", ratio)
           .withColumn("prevalence_pct", prev)
           .withColumn("retention_pct", retention))
    score = F.bround(
        F.lit(40.0) * F.col("ratio")
        + F.lit(30.0) * F.least(F.log10(F.col("n").cast("double")) / F.lit(3.0), F.lit(1.0))
        + F.lit(15.0) * F.col("retention_pct") / F.lit(100.0)
        + F.lit(15.0) * (F.lit(1.0) - F.abs(F.col("prevalence_pct") - F.lit(50.0)) / F.lit(50.0)), 1)
    return out.select(
        "antibiotic", "raw_total", "raw_clinical", "raw_r", "raw_s", "raw_i", "raw_nd",
        "n_conflicts", "n_r", "n_s", "n", "retention_pct", "ratio",
        balance_label(F.col("ratio"), with_severe=True).alias("balance"),
        "prevalence_pct", score.alias("score"),
        ((F.col("n") >= min_total) & (F.col("ratio") >= min_ratio)).alias("viable"))


def category_coverage(tests: DataFrame, top: int = 10) -> DataFrame:
    """Distinct isolates per (species, class), top classes per species, plus
    a species total row with a NULL class and rank 0."""
    base = (tests.filter(F.col("resistance_phenotype").isNull() | (F.col("resistance_phenotype") != ND))
                 .filter(F.col("species").isNotNull()))
    per_class = (base.select("species", "antibiotic_class", "biosample").distinct()
                     .groupBy("species", "antibiotic_class").agg(F.count(F.lit(1)).alias("n_isolates")))
    w = Window.partitionBy("species").orderBy(F.desc("n_isolates"), F.asc("antibiotic_class"))
    ranked = (per_class.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top))
    totals = (base.select("species", "biosample").distinct().groupBy("species")
                  .agg(F.count(F.lit(1)).alias("n_isolates"))
                  .select("species", F.lit(None).cast("string").alias("antibiotic_class"),
                          "n_isolates", F.lit(0).alias("rank")))
    return ranked.select("species", "antibiotic_class", "n_isolates", "rank").unionByName(totals)


PROFILE_COLUMNS = ("antibiotic", "resistance_phenotype", "isolation_type",
                   "testing_standard", "measurement_sign")


def profile_values(tests: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Non-null value counts of each descriptive column per species."""
    long = (tests.filter(F.col("species").isNotNull())
                 .select("species", *[F.col(c).cast("string").alias(c) for c in columns])
                 .unpivot(["species"], list(columns), "column_name", "value"))
    return (long.filter(F.col("value").isNotNull())
                .groupBy("species", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def resistance_rate(tests: DataFrame, min_n: int = 10) -> DataFrame:
    """Resistant share of all tests with a phenotype per drug and isolation type."""
    base = tests.filter(F.col("resistance_phenotype").isNotNull()
                        & F.col("isolation_type").isNotNull() & F.col("antibiotic").isNotNull())
    out = base.groupBy("antibiotic", "isolation_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("resistance_phenotype") == R).alias("n_resistant"))
    return (out.filter(F.col("n") >= min_n)
               .withColumn("rate", F.col("n_resistant") / F.col("n")))


def phenotype_shares(tests: DataFrame) -> DataFrame:
    """Shares of S, I, R and not-defined among all tests of each drug."""
    ph = F.col("resistance_phenotype")
    agg = tests.groupBy("antibiotic").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ph == S).alias("_s"), F.count_if(ph == I).alias("_i"),
        F.count_if(ph == R).alias("_r"), F.count_if(ph == ND).alias("_nd"))
    return agg.select("antibiotic", "n",
                      *[(F.col(f"_{k}") / F.col("n")).alias(f"share_{k}") for k in ("s", "i", "r", "nd")])


def class_balance(tests: DataFrame) -> DataFrame:
    """Non-susceptible vs susceptible test counts per drug with a balance label."""
    ph = F.col("resistance_phenotype")
    base = tests.filter(ph.isin(R, I, S))
    agg = base.groupBy("antibiotic").agg(
        F.count_if(ph.isin(R, I)).alias("n_non_susceptible"),
        F.count_if(ph == S).alias("n_susceptible"))
    ratio = F.bround(ratio_or_zero(F.least("n_non_susceptible", "n_susceptible"),
                                   F.greatest("n_non_susceptible", "n_susceptible")), 3)
    return (agg.withColumn("ratio", ratio)
               .withColumn("balance", balance_label(F.col("ratio"))))


def cohort_tests(tests: DataFrame, species: str, drug_class: str, standard: str = "CLSI",
                 drugs: Sequence[str] | None = None) -> DataFrame:
    """Tests of one species, drug class and testing standard, with their
    ``binary_class``; tests without one are dropped."""
    sel = tests.filter((F.col("species") == species) & (F.col("antibiotic_class") == drug_class)
                       & (F.col("testing_standard") == standard))
    if drugs is not None:
        sel = sel.filter(F.col("antibiotic").isin(list(drugs)))
    ph = F.col("resistance_phenotype")
    binary = (F.when(ph.isin(R, I), F.lit("non-susceptible")).when(ph == S, F.lit("susceptible")))
    return sel.withColumn("binary_class", binary).filter(F.col("binary_class").isNotNull())


def export_cohort(tests: DataFrame, species: str, drug_class: str, standard: str = "CLSI",
                  drugs: Sequence[str] | None = None) -> DataFrame:
    """Binarised cohort of one species, drug class and testing standard.

    ``tests`` carries ``antibiotic_class`` and ``assembly_accession``.  One
    row per (assembly, drug, binary class); the smallest biosample is kept
    when an assembly is linked to several isolates.
    """
    return (cohort_tests(tests, species, drug_class, standard, drugs)
               .groupBy("assembly_accession", "antibiotic", "binary_class")
               .agg(F.min("biosample").alias("biosample"))
               .select("assembly_accession", "biosample", "antibiotic", "binary_class"))

"""Genome labels: conflicts, 0/1 encoding, pooling across drugs, id reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.functions.text import normalized_phenotype
from amrscope.operators.ast import first_per_key

R, S = "resistant", "susceptible"


def drop_conflicts(tests: DataFrame, key: str = "assembly_accession", drug: str = "antibiotic",
                   label: str = "resistance_phenotype") -> DataFrame:
    """Keep (genome, drug) pairs whose resistant/susceptible labels agree."""
    rs = (tests.withColumn(label, normalized_phenotype(label))
               .filter(F.col(label).isin(R, S)))
    agg = rs.groupBy(key, drug).agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    return agg.filter(F.col("_lo") == F.col("_hi")).select(key, drug, F.col("_lo").alias(label))


def encode_drug_labels(tests: DataFrame) -> DataFrame:
    """0/1 label per drug and genome.

    The first row per genome wins (earliest ``create_date``, then smallest
    phenotype, NULLs last) before mapping; a genome whose winning phenotype
    is neither resistant nor susceptible is dropped.
    """
    rows = tests.withColumn("resistance_phenotype", normalized_phenotype("resistance_phenotype"))
    first = first_per_key(rows, ["antibiotic", "assembly_accession"], ["create_date", "resistance_phenotype"],
                          ["resistance_phenotype"])
    y = F.when(F.col("resistance_phenotype") == R, F.lit(1)).when(F.col("resistance_phenotype") == S, F.lit(0))
    return first.select("antibiotic", "assembly_accession", y.alias("y")).filter(F.col("y").isNotNull())


def encode_labels(tests: DataFrame, drug: str) -> DataFrame:
    """0/1 label per genome for one drug, see :func:`encode_drug_labels`."""
    return encode_drug_labels(tests.filter(F.col("antibiotic") == drug)).select("assembly_accession", "y")


def encode_column(rows: DataFrame, column: str, positive: str, negative: str, order: list[str]) -> DataFrame:
    """0/1 label per genome from any column with two label values.

    The first row per genome by ``order``, then by the column decides, before
    other values are dropped."""
    first = first_per_key(rows.select("assembly_accession", *order, F.col(column).alias("_label")), ["assembly_accession"],
                          [*order, "_label"], ["_label"])
    y = F.when(F.col("_label") == positive, 1).when(F.col("_label") == negative, 0)
    return first.select("assembly_accession", y.alias("y")).filter(F.col("y").isNotNull())


def pool_labels(tests: DataFrame, class_drugs: DataFrame, genomes: DataFrame) -> DataFrame:
    """Pool resistant/susceptible labels across the drugs of a class.

    Genomes with both labels across any of the drugs are removed; the
    primary drug is the alphabetically first.  Only genomes of ``genomes``
    (the searched genomes) are kept.
    """
    ph = normalized_phenotype("resistance_phenotype")
    y = F.when(ph == R, F.lit(1)).when(ph == S, F.lit(0))
    rows = (tests.join(class_drugs.select("antibiotic").distinct(), on="antibiotic", how="left_semi")
                 .select("assembly_accession", "antibiotic", y.alias("y"))
                 .filter(F.col("y").isNotNull()))
    per_genome = (rows.groupBy("assembly_accession", "antibiotic")
                      .agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
                      .groupBy("assembly_accession")
                      .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                           F.count(F.lit(1)).alias("n_drugs"), F.min("antibiotic").alias("primary_drug")))
    clean = per_genome.filter(F.col("lo") == F.col("hi"))
    return (clean.join(genomes.select("assembly_accession").distinct(), on="assembly_accession", how="inner")
                 .select("assembly_accession", F.col("lo").cast("int").alias("y"), "n_drugs", "primary_drug"))


def reconcile_ids(features: DataFrame, labels: DataFrame, key: str = "assembly_accession") -> DataFrame:
    """Common, feature-only and label-only ids of two tables."""
    a = features.select(key).distinct().withColumn("_a", F.lit(True))
    b = labels.select(key).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, on=key, how="full_outer")
    side = (F.when(F.col("_a") & F.col("_b"), F.lit("both"))
             .when(F.col("_a"), F.lit("features_only")).otherwise(F.lit("labels_only")))
    return both.select(key, side.alias("side"))

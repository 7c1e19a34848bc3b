"""Split, weighting and scaling jobs over one drug's feature table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import splits as sp
from amrscope.operators.joins import assembly_links, taxonomy_lookup
from amrscope.functions.text import species_of
from amrscope.plans.evaluation import fold_of
from amrscope.plans.genomes import build_feature_matrix, gene_prevalence
from amrscope.sources.tables import read_table


def stratified_holdout(spark: SparkSession, base_dir: str, drug: str = "tobraxin", frac: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """Class-proportional held-out set and modelling pool."""
    return sp.stratified_holdout(build_feature_matrix(spark, base_dir, drug), frac, seed)


def benchmark_subset(spark: SparkSession, base_dir: str, drug: str = "tobraxin", subset: float = 0.6,
                     train: float = 0.7, seed: int = 42) -> DataFrame:
    """Stratified benchmarking subset of the pool, split into train and test."""
    pool = stratified_holdout(spark, base_dir, drug, seed=seed).filter(F.col("split") == "pool")
    return sp.benchmark_subset(pool, subset, train, seed)


def stratified_folds(spark: SparkSession, base_dir: str, drug: str = "tobraxin", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """k class-stratified cross-validation folds."""
    return sp.stratified_folds(build_feature_matrix(spark, base_dir, drug), k, seed)


def _links(spark, base_dir):
    return assembly_links(read_table(spark, base_dir, "assembly_links"))


def _genus(spark, base_dir):
    ast = read_table(spark, base_dir, "ast_records")
    iso = ast.select("biosample", species_of("scientific_name").alias("species"))
    tax = taxonomy_lookup(read_table(spark, base_dir, "taxonomy")).select(
        F.col("name").alias("species"), "genus")
    return iso.join(tax, on="species", how="inner").select("biosample", "genus")


def genome_values(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """A column of the tests, or the genus, for each genome."""
    source = _genus(spark, base_dir) if column == "genus" else read_table(spark, base_dir, "ast_records")
    return sp.genome_attribute(_links(spark, base_dir), source, column)


def group_split(spark: SparkSession, base_dir: str, drug: str = "tobraxin", group_by: str = "geo_country",
                frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Whole groups (country, or genus) to train or test."""
    return sp.group_split(build_feature_matrix(spark, base_dir, drug), genome_values(spark, base_dir, group_by), frac, seed)


def temporal_split(spark: SparkSession, base_dir: str, drug: str = "tobraxin", cutoff: int = 2022) -> DataFrame:
    """Earlier isolates train, later isolates test."""
    return sp.temporal_split(build_feature_matrix(spark, base_dir, drug), _links(spark, base_dir),
                             read_table(spark, base_dir, "ast_records"), cutoff)


def familiar_and_unfamiliar(spark: SparkSession, base_dir: str, matrix: DataFrame) -> DataFrame:
    """``strategy, assembly_accession, y, split``: the genomes of ``matrix``
    split at random and by genus, time, country and source, with the defaults
    of these splits. Genomes on neither side are left out."""
    values = lambda column: genome_values(spark, base_dir, column)
    parts = {
        "random": sp.stratified_holdout(matrix), "genus": sp.group_split(matrix, values("genus")),
        "time": sp.temporal_split(matrix, _links(spark, base_dir), read_table(spark, base_dir, "ast_records")),
        "country": sp.attribute_split(matrix, values("geo_country"), ["India"]),
        "source": sp.attribute_split(matrix, values("isolation_type"), ["environmental/other"])}
    rows = [df.select(F.lit(name).alias("strategy"), "assembly_accession", "y", "split") for name, df in parts.items()]
    side = F.when(F.col("split").isin("train", "pool"), "train").when(F.col("split").isin("test", "held_out"), "test")
    return reduce(DataFrame.unionByName, rows).withColumn("split", side).where("split is not null")


def attribute_split(spark: SparkSession, base_dir: str, drug: str = "tobraxin", attribute: str = "geo_country",
                    values: Sequence[str] = ("India",)) -> DataFrame:
    """Genomes with a chosen attribute value form the test set."""
    return sp.attribute_split(build_feature_matrix(spark, base_dir, drug), genome_values(spark, base_dir, attribute), values)


def class_weights(spark: SparkSession, base_dir: str, drug: str = "tobraxin") -> DataFrame:
    """Sample weight per genome under the three weighting modes."""
    return sp.class_weights(build_feature_matrix(spark, base_dir, drug))


def standardize_features(spark: SparkSession, base_dir: str, drug: str = "tobraxin", fold: int = 0) -> DataFrame:
    """Per-gene centring and scaling fitted on the genomes outside ``fold``."""
    matrix = build_feature_matrix(spark, base_dir, drug)
    folds = fold_of(spark, base_dir, drug)
    train = matrix.join(folds.filter(F.col("fold") != fold), on="assembly_accession", how="left_semi")
    genes = gene_prevalence(spark, base_dir).filter(F.col("kept"))
    return sp.feature_scaling(train, genes)

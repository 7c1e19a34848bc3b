"""Genome jobs: request lists, downloads, gene-finder runs and the
genome-by-gene feature tables built from the finder's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import genes, labels, tracking
from amrscope.operators.joins import assembly_links
from amrscope.plans.cohort import attach_assemblies, class_drugs, encode_labels
from amrscope.sources.tables import read_table


def _hits(spark, base_dir):
    return read_table(spark, base_dir, "gene_hits")


def read_accession_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requested accessions with the number of lists and lines naming them."""
    return tracking.requested_accessions(read_table(spark, base_dir, "accession_requests"))


def pending_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested genomes with no successful download yet."""
    return tracking.pending_downloads(read_accession_requests(spark, base_dir),
                                      read_table(spark, base_dir, "genome_downloads"))


def download_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per final download status with the failed accessions."""
    final = tracking.final_download_status(read_table(spark, base_dir, "genome_downloads"))
    return tracking.download_status_report(final)


def discover_genomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable genome files: latest successful non-empty FASTA per accession."""
    return tracking.usable_genomes(read_table(spark, base_dir, "genome_downloads"))


def pending_finder_runs(spark: SparkSession, base_dir: str, force: bool = False) -> DataFrame:
    """Usable genomes still without gene-finder output."""
    return tracking.pending_finder_runs(discover_genomes(spark, base_dir),
                                        read_table(spark, base_dir, "finder_runs"), force)


def finder_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the genomes' final gene-finder states."""
    return tracking.finder_run_report(tracking.final_runs(read_table(spark, base_dir, "finder_runs")))


def load_gene_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of resistance hits with normalised gene names."""
    return genes.load_gene_hits(_hits(spark, base_dir))


def searched_genomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return genes.searched_genomes(read_table(spark, base_dir, "finder_runs"), _hits(spark, base_dir))


def presence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return genes.presence_pairs(_hits(spark, base_dir))


def presence_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense long 0/1 genome x gene matrix over all searched genomes."""
    return genes.dense_presence(searched_genomes(spark, base_dir), presence_pairs(spark, base_dir))


def gene_prevalence(spark: SparkSession, base_dir: str, lo: float | None = 0.01,
                    hi: float | None = 0.99, check: bool = True) -> DataFrame:
    """Gene prevalence over all searched genomes; fails when no gene is kept."""
    prev = genes.gene_prevalence(searched_genomes(spark, base_dir), presence_pairs(spark, base_dir), lo, hi)
    return genes.require_kept(prev) if check else prev


def build_feature_matrix(spark: SparkSession, base_dir: str, drug: str = "tobraxin",
                         lo: float | None = 0.01, hi: float | None = 0.99) -> DataFrame:
    """Labelled genomes of one drug with their kept genes (sorted) and label."""
    prev = gene_prevalence(spark, base_dir, lo, hi)
    kept = prev.filter(F.col("kept")).select("gene")
    return genes.feature_matrix(searched_genomes(spark, base_dir), presence_pairs(spark, base_dir),
                                kept, encode_labels(spark, base_dir, drug))


def feature_table(spark: SparkSession, base_dir: str, drug: str = "tobraxin", lo: float | None = 0.01,
                  hi: float | None = 0.99) -> tuple[DataFrame, list[str]]:
    """(feature table, sorted kept genes) for model fitting.

    The prevalence table (one row per gene) is computed once and
    checkpointed; the vocabulary and the feature table both read it, and
    the feature table is checkpointed because fits scan it many times.
    """
    prev = gene_prevalence(spark, base_dir, lo, hi).checkpoint()
    kept = prev.filter(F.col("kept")).select("gene")
    vocab = [r.gene for r in kept.orderBy("gene").collect()]
    matrix = genes.feature_matrix(searched_genomes(spark, base_dir), presence_pairs(spark, base_dir),
                                  kept, encode_labels(spark, base_dir, drug))
    return matrix.checkpoint(), vocab


def kept_gene_count(spark: SparkSession, base_dir: str, lo: float | None = 0.01,
                    hi: float | None = 0.99):
    """Number of genes passing the prevalence bounds, as a scalar column."""
    prev = gene_prevalence(spark, base_dir, lo, hi, check=False)
    return prev.select(F.count_if(F.col("kept"))).scalar()


def matrix_summary(spark: SparkSession, base_dir: str, drug: str = "tobraxin") -> DataFrame:
    """Samples, features, class balance and genes per sample of one drug's table."""
    return genes.matrix_summary(build_feature_matrix(spark, base_dir, drug), kept_gene_count(spark, base_dir))


def reconcile_ids(spark: SparkSession, base_dir: str, drug: str = "tobraxin") -> DataFrame:
    """Genomes with features only, labels only, or both."""
    return labels.reconcile_ids(searched_genomes(spark, base_dir), encode_labels(spark, base_dir, drug))


def pool_drug_labels(spark: SparkSession, base_dir: str, drug_class: str = "aminoglycoside") -> DataFrame:
    """Conflict-free labels pooled over a class's drugs, with each genome's primary drug."""
    return labels.pool_labels(attach_assemblies(spark, base_dir), class_drugs(spark, base_dir, drug_class),
                              searched_genomes(spark, base_dir))


def top_genes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Genes carried by the most genomes."""
    return genes.top_genes(presence_pairs(spark, base_dir), n)


def top_gene_carriers(spark: SparkSession, base_dir: str, drug: str = "tobraxin", rank: int = 1) -> DataFrame:
    """Hits, genomes and isolates behind the gene at ``rank`` by attribution."""
    from amrscope.operators.evaluation import rank_attributions

    ranked = rank_attributions(read_table(spark, base_dir, "attributions").filter(F.col("antibiotic") == drug))
    chosen = ranked.filter(F.col("rank") == rank).select("gene")
    hits = genes.resistance_hits(_hits(spark, base_dir)).drop("gene_raw")
    carriers = hits.join(chosen, on="gene", how="left_semi")
    n_hits = carriers.distinct().groupBy("gene").agg(F.count(F.lit(1)).alias("n_hits"))
    n_genomes = (carriers.select("gene", "assembly_accession").distinct()
                 .groupBy("gene").agg(F.count(F.lit(1)).alias("n_genomes")))
    links = assembly_links(read_table(spark, base_dir, "assembly_links"))
    isolates = (carriers.select("gene", "assembly_accession").distinct()
                .join(links, on="assembly_accession", how="inner")
                .select("gene", "biosample").distinct()
                .groupBy("gene").agg(F.count(F.lit(1)).alias("n_isolates")))
    return (chosen.join(n_hits, on="gene", how="left").join(n_genomes, on="gene", how="left")
                  .join(isolates, on="gene", how="left")
                  .select("gene",
                          F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
                          F.coalesce("n_genomes", F.lit(0)).cast("bigint").alias("n_genomes"),
                          F.coalesce("n_isolates", F.lit(0)).cast("bigint").alias("n_isolates")))

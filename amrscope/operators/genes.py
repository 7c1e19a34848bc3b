"""Gene-finder output: long hit table, presence pairs, prevalence and features.

Presence is kept sparse (one row per genome and carried gene).  The dense
genome x gene form is produced only where it is the requested output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrscope.functions.numeric import median_of
from amrscope.functions.text import normalized_gene, trimmed

# Element types kept as resistance determinants.
RESISTANCE_TYPES = ("AMR", "POINT")
# Run states whose output file exists.
SEARCHED_STATES = ("done", "cached")


def _symbol_and_type(hits: DataFrame):
    cols = set(hits.columns)
    sym = [F.col(c) for c in ("gene_symbol", "element_symbol") if c in cols]
    typ = [F.col(c) for c in ("element_type", "type") if c in cols]
    symbol = F.coalesce(*sym) if sym else F.lit(None).cast("string")
    etype = F.coalesce(*typ) if typ else F.lit(None).cast("string")
    return symbol, etype


def named_hits(hits: DataFrame) -> DataFrame:
    """Hit rows of every element type that have a gene name, with ``gene_raw``
    and ``gene`` added."""
    return (hits.withColumn("gene_raw", trimmed(_symbol_and_type(hits)[0]))
                .withColumn("gene", normalized_gene(F.col("gene_raw")))
                .filter(F.col("gene").isNotNull() & (F.col("gene") != "")))


def resistance_hits(hits: DataFrame) -> DataFrame:
    """Hit rows of resistance elements with ``gene_raw`` and ``gene`` added.

    Both file layouts are read: the older ``gene_symbol/element_type`` and
    the newer ``element_symbol/type`` columns.  Rows whose type is set and
    is not AMR or POINT are dropped; rows with no gene name are dropped.
    """
    etype = _symbol_and_type(hits)[1]
    return named_hits(hits.filter(etype.isNull() | etype.isin(*RESISTANCE_TYPES)))


def load_gene_hits(hits: DataFrame) -> DataFrame:
    """Distinct (assembly_accession, gene, gene_raw) of resistance hits."""
    return resistance_hits(hits).select("assembly_accession", "gene", "gene_raw").distinct()


def presence_pairs(hits: DataFrame) -> DataFrame:
    """Distinct (assembly_accession, gene) pairs: the sparse presence matrix."""
    return resistance_hits(hits).select("assembly_accession", "gene").distinct()


def searched_genomes(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Genomes with a finder output: done/cached runs with a file, plus any
    genome that has hits."""
    from_runs = (runs.filter(F.col("status").isin(*SEARCHED_STATES) & F.col("tsv_path").isNotNull())
                     .select(F.col("accession").alias("assembly_accession")))
    return from_runs.unionByName(hits.select("assembly_accession")).distinct()


def dense_presence(genomes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Long 0/1 matrix over every genome x every gene.

    The gene list is the finder's catalogue of observed genes, a bounded
    dimension; it is shipped once as a scalar subquery and exploded beside
    each genome's own genes, so the grid itself is never shuffled.
    """
    gene_list = pairs.select(F.array_sort(F.collect_set("gene"))).scalar()
    carried = pairs.groupBy("assembly_accession").agg(F.collect_list("gene").alias("carried"))
    grid = genomes.join(carried, "assembly_accession", "left").select(
        "assembly_accession", "carried", F.explode(gene_list).alias("gene"))
    present = F.coalesce(F.array_contains("carried", F.col("gene")), F.lit(False))
    return grid.select("assembly_accession", "gene", present.cast("int").alias("present"))


def gene_prevalence(genomes: DataFrame, pairs: DataFrame, lo: float | None = 0.01,
                    hi: float | None = 0.99) -> DataFrame:
    """Share of all searched genomes carrying each gene, with inclusive bounds.

    ``lo``/``hi`` of None means no bound on that side.
    """
    n_genomes = genomes.select(F.count(F.lit(1))).scalar()
    per_gene = pairs.groupBy("gene").agg(F.count(F.lit(1)).alias("n_present"))
    prev = F.col("n_present") / n_genomes
    kept = F.lit(True)
    if lo is not None:
        kept = kept & (F.col("prevalence") >= F.lit(lo))
    if hi is not None:
        kept = kept & (F.col("prevalence") <= F.lit(hi))
    return per_gene.withColumn("prevalence", prev).withColumn("kept", kept)


class NoFeaturesError(RuntimeError):
    """Raised when no gene passes the prevalence bounds."""


def require_kept(prevalence: DataFrame) -> DataFrame:
    """Fail when no gene is kept (one small job over the prevalence table)."""
    if prevalence.filter(F.col("kept")).limit(1).count() == 0:
        raise NoFeaturesError("no gene passes the prevalence bounds")
    return prevalence


def feature_matrix(genomes: DataFrame, pairs: DataFrame, kept_genes: DataFrame,
                   labels: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """Model-ready rows: labelled, searched genomes with their kept genes.

    ``features`` is sorted by code point; a searched genome that carries no
    kept gene gets an empty array.  ``keep_unlabelled`` keeps the other
    searched genomes too, without a label.
    """
    kept_pairs = pairs.join(kept_genes.select("gene"), on="gene", how="left_semi")
    per_genome = kept_pairs.groupBy("assembly_accession").agg(
        F.array_sort(F.collect_list("gene")).alias("features"))
    searched = genomes.select("assembly_accession").distinct()
    if keep_unlabelled:
        rows = searched.join(labels, on="assembly_accession", how="left")
    else:
        rows = labels.join(searched, on="assembly_accession", how="left_semi")
    return (rows.join(per_genome, on="assembly_accession", how="left")
                .select("assembly_accession",
                        F.coalesce(F.col("features"), F.array().cast("array<string>")).alias("features"),
                        F.col("y").cast("int").alias("y")))


def matrix_summary(matrix: DataFrame, n_features) -> DataFrame:
    """Samples, kept features, class balance and kept genes per sample."""
    size = F.size("features")
    agg = matrix.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("y") == 1).alias("n_positive"),
        F.count_if(F.col("y") == 0).alias("n_negative"),
        median_of(size).alias("median_genes"),
        F.min(size).alias("min_genes"), F.max(size).alias("max_genes"))
    hi = F.greatest("n_positive", "n_negative")
    balance = F.when(hi == 0, F.lit(None).cast("double")).otherwise(
        F.bround(F.least("n_positive", "n_negative") / hi, 3))
    return agg.select("n_samples", F.lit(n_features).cast("bigint").alias("n_features"),
                      "n_positive", "n_negative", balance.alias("balance"),
                      "median_genes", "min_genes", "max_genes")


def top_genes(pairs: DataFrame, n: int = 10) -> DataFrame:
    """Genes carried by the most genomes (ties by name), ranked from 1."""
    counts = pairs.groupBy("gene").agg(F.count(F.lit(1)).alias("n_genomes"))
    top = counts.orderBy(F.desc("n_genomes"), F.asc("gene")).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("n_genomes"), F.asc("gene"))
    return top.select(F.row_number().over(w).alias("rank"), "gene", "n_genomes")

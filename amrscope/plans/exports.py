"""Jobs that leave their result as files besides returning it.

Each function runs the job of the same name, writes its tables below the
output folder (see :func:`amrscope.session.output_path`) or ``out_dir``, and
returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.functions.text import slug_text
from amrscope.operators import tracking
from amrscope.plans import cohort, genomes, splits
from amrscope.session import output_path
from amrscope.sources.files import write_feature_files
from amrscope.sources.tables import read_table

KEY = "assembly_accession"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_ast_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean test table."""
    return _written(cohort.ingest_ast_records(spark, base_dir), f"{out_dir or output_path(spark, 'tests')}/clean")


def map_biosample_assemblies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The isolate-to-assembly mapping, and the count of missing isolates."""
    out = out_dir or output_path(spark, "assemblies")
    mapping = _written(cohort.map_biosample_assemblies(spark, base_dir), f"{out}/mapping")
    mapping.agg(F.count_if(~F.col("found")).alias("n_missing")).write.parquet(f"{out}/missing")
    return mapping


def export_cohort(spark: SparkSession, base_dir: str, species: str = "Escheria colina",
                  drug_class: str = "aminoglycoside", out_dir: str | None = None) -> DataFrame:
    """The labelled cohort and its assemblies, named by species and class."""
    base = f"{out_dir or output_path(spark, 'cohort')}/{slug_text(f'{species} {drug_class}', lower=True)}"
    rows = _written(cohort.export_cohort(spark, base_dir, species, drug_class), base)
    rows.select(KEY).distinct().write.text(f"{base}_accessions")
    return rows


def pending_downloads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The genomes still to download, also as a list of one accession per line."""
    out = out_dir or output_path(spark, "downloads")
    pending = _written(genomes.pending_downloads(spark, base_dir), f"{out}/pending")
    pending.select(KEY).write.text(f"{out}/pending_accessions")
    return pending


def download_status_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per status; the status of each accession is written."""
    final = tracking.final_download_status(read_table(spark, base_dir, "genome_downloads"))
    return tracking.download_status_report(_written(final, f"{out_dir or output_path(spark, 'downloads')}/status"))


def load_gene_hits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The long table of resistance hits."""
    return _written(genomes.load_gene_hits(spark, base_dir), f"{out_dir or output_path(spark, 'genes')}/hits")


def gene_prevalence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prevalence of each gene."""
    return _written(genomes.gene_prevalence(spark, base_dir), f"{out_dir or output_path(spark, 'genes')}/prevalence")


def build_feature_matrix(spark: SparkSession, base_dir: str, drug: str = "tobraxin",
                         out_dir: str | None = None) -> DataFrame:
    """The feature table, its wide form with the labels, and the prevalence
    report it was filtered by."""
    out = out_dir or output_path(spark, "features")
    prevalence = gene_prevalence(spark, base_dir, out)
    matrix = _written(genomes.build_feature_matrix(spark, base_dir, drug), f"{out}/matrix")
    kept = [r.gene for r in prevalence.where("kept").select("gene").orderBy("gene").collect()]
    write_feature_files(matrix, kept, f"{out}/X.tsv", f"{out}/y.tsv")
    return matrix


def stratified_holdout(spark: SparkSession, base_dir: str, drug: str = "tobraxin",
                       out_dir: str | None = None) -> DataFrame:
    """The split, with one accession list for each side."""
    out = out_dir or output_path(spark, "holdout")
    rows = _written(splits.stratified_holdout(spark, base_dir, drug), f"{out}/split")
    for side in ("pool", "held_out"):
        rows.where(F.col("split") == side).select(KEY).write.text(f"{out}/{side}")
    return rows

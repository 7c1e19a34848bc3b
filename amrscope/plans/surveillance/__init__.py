"""Jobs that keep watch: rising resistance, contradicting results, what a new
export changes, and where requested genomes were lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators import surveillance as ops
from amrscope.operators.tracking import trace_genomes as _trace_genomes
from amrscope.operators.joins import assembly_links
from amrscope.plans.cohort import ingest_ast_records
from amrscope.plans.genomes import discover_genomes, pending_finder_runs, read_accession_requests
from amrscope.plans.raw_files import ast_export
from amrscope.session import output_path
from amrscope.sources.tables import read_table, written


def emerging_resistance(spark: SparkSession, base_dir: str, min_n: int = 10) -> DataFrame:
    """Yearly resistance per species, drug and country, significant rises marked."""
    return ops.resistance_trends(ops.isolate_results(read_table(spark, base_dir, "ast_records")), min_n)


def mic_label_conflicts(spark: SparkSession, base_dir: str, min_n: int = 30, out_dir: str | None = None) -> DataFrame:
    """Tests whose reported result contradicts their own MIC.

    Below ``out_dir``: ``cutoffs``, each group's cut-off with its numbers of
    tests and contradictions."""
    out = out_dir or output_path(spark, "mic-conflicts")
    tests = written(ops.binned_results(ingest_ast_records(spark, base_dir)), f"{out}/tests")
    return ops.contradicting_tests(tests, written(ops.mic_cutoffs(tests, min_n), f"{out}/cutoffs"))


def export_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tests that a new raw export adds to, takes from or changes in the test
    table loaded last.

    Below ``out_dir``: ``changes`` (the result) and ``drugs``, the number of
    new, gone and changed tests of each drug."""
    out = out_dir or output_path(spark, "export-changes")
    changes = written(ops.table_changes(read_table(spark, base_dir, "ast_records"), ast_export(spark, base_dir),
                                        ["biosample", "antibiotic"]), f"{out}/changes")
    kinds = [F.count_if(F.col("change") == kind).alias(f"n_{kind}") for kind in ("new", "gone", "changed")]
    changes.groupBy("antibiotic").agg(*kinds).write.parquet(f"{out}/drugs")
    return changes


def trace_genomes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where and why each requested genome dropped out on its way to a label.

    Below ``out_dir``: ``trace`` (the result) and ``left``, how many genomes are
    left after each stage."""
    out = out_dir or output_path(spark, "genome-trace")
    trace = written(_trace_genomes(
        read_accession_requests(spark, base_dir), read_table(spark, base_dir, "genome_downloads"), discover_genomes(spark, base_dir),
        read_table(spark, base_dir, "finder_runs"), pending_finder_runs(spark, base_dir),
        assembly_links(read_table(spark, base_dir, "assembly_links")), read_table(spark, base_dir, "ast_records")), f"{out}/trace")
    lost = F.coalesce("lost_at", F.lit(""))
    trace.agg(F.count("*").alias("requested"), F.count_if(lost != "download").alias("downloaded"),
              F.count_if(~lost.isin("download", "search")).alias("searched"), F.count_if(lost == "").alias("labelled")).write.parquet(f"{out}/left")
    return trace

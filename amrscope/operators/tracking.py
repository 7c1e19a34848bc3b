"""Bookkeeping of genome requests, downloads and gene-finder runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrscope.functions.numeric import median_of
from amrscope.functions.text import normalized_phenotype
from amrscope.operators.ast import first_per_key
from amrscope.operators.labels import R, S

# Characters trimmed from request lines.
LINE_TRIM = " \t"


def clean_request_lines(lines: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Trim lines; drop empty lines and ``#`` comments."""
    acc = F.trim(F.col(text_col), F.lit(LINE_TRIM))
    return (lines.withColumn("assembly_accession", acc)
                 .filter((F.col("assembly_accession") != "") & ~F.col("assembly_accession").startswith("#")))


def requested_accessions(lines: DataFrame) -> DataFrame:
    """Distinct requested accessions with list and line counts."""
    clean = clean_request_lines(lines).select("assembly_accession", "list_name", "line_no").distinct()
    per_list = clean.groupBy("assembly_accession", "list_name").agg(F.count(F.lit(1)).alias("lines"))
    return per_list.groupBy("assembly_accession").agg(
        F.count(F.lit(1)).alias("n_lists"), F.sum("lines").cast("bigint").alias("n_lines"))


def latest_rows(df: DataFrame, keys: Sequence[str], time_col: str, tie_order: Sequence[Column | str],
                payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the latest ``time_col``; ties broken by the
    smallest ``tie_order`` values.  Returns ``keys + payload``."""
    keys = list(keys)
    last = df.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    at_last = df.join(last, on=keys, how="inner").filter(F.col(time_col) == F.col("_last"))
    ties = [F.col(c) if isinstance(c, str) else c for c in tie_order]
    named = at_last.select(*keys, *[t.alias(f"_tie{i}") for i, t in enumerate(ties)],
                           *[F.col(p).alias(f"_p_{p}") for p in payload])
    first = first_per_key(named, keys, [f"_tie{i}" for i in range(len(ties))],
                          [f"_p_{p}" for p in payload])
    return first.select(*keys, *[F.col(f"_p_{p}").alias(p) for p in payload])


def usable_genomes(downloads: DataFrame) -> DataFrame:
    """Successful, non-empty FASTA downloads, the latest per accession."""
    ok = downloads.filter((F.col("status") == "OK") & F.col("fasta_path").isNotNull()
                          & F.col("fasta_path").endswith(".fna") & (F.col("fasta_bytes") > 0))
    return latest_rows(ok, ["assembly_accession"], "logged_at", ["fasta_path"],
                       ["fasta_path", "fasta_bytes", "logged_at"])


def final_download_status(downloads: DataFrame) -> DataFrame:
    """Per accession, the status of its latest attempt (ties: OK, then smallest)."""
    return latest_rows(downloads, ["assembly_accession"], "logged_at",
                       [F.col("status") != "OK", F.col("status")], ["status"])


def download_status_report(final: DataFrame) -> DataFrame:
    """Counts and shares per final status, with the accessions that failed."""
    total = final.select(F.count(F.lit(1))).scalar()
    per_status = final.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_accessions"),
        F.array_sort(F.collect_set(F.when(F.col("status") != "OK", F.col("assembly_accession")))).alias("_accs"))
    return per_status.select(
        "status", "n_accessions",
        F.bround(F.lit(100.0) * F.col("n_accessions") / total, 2).alias("share_pct"),
        F.col("_accs").alias("failed_accessions"))


def pending_downloads(requested: DataFrame, downloads: DataFrame) -> DataFrame:
    """Requested accessions without a successful, non-empty download."""
    done = downloads.filter((F.col("status") == "OK") & (F.col("fasta_bytes") > 0)).select("assembly_accession")
    attempts = downloads.groupBy("assembly_accession").agg(F.count(F.lit(1)).alias("attempts"))
    last = latest_rows(downloads, ["assembly_accession"], "logged_at", ["status"], ["status"])
    todo = requested.select("assembly_accession").distinct().join(done, on="assembly_accession", how="left_anti")
    return (todo.join(attempts, on="assembly_accession", how="left")
                .join(last, on="assembly_accession", how="left")
                .select("assembly_accession",
                        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                        F.col("status").alias("last_status")))


def pending_finder_runs(usable: DataFrame, runs: DataFrame, force: bool = False) -> DataFrame:
    """Usable genomes still needing a gene-finder run, with past failures."""
    genomes = usable.select("assembly_accession").distinct()
    failures = (runs.groupBy(F.col("accession").alias("assembly_accession"))
                    .agg(F.count_if(F.col("status") == "failed").alias("previous_failures")))
    if not force:
        cached = (runs.filter(F.col("status").isin("done", "cached") & F.col("tsv_path").isNotNull()
                              & F.col("n_genes").isNotNull())
                      .select(F.col("accession").alias("assembly_accession")))
        genomes = genomes.join(cached, on="assembly_accession", how="left_anti")
    return (genomes.join(failures, on="assembly_accession", how="left")
                   .select("assembly_accession",
                           F.coalesce(F.col("previous_failures"), F.lit(0)).cast("bigint")
                            .alias("previous_failures")))


def final_runs(runs: DataFrame) -> DataFrame:
    """Per genome, its run row with the latest finish (ties: greatest run id)."""
    best = runs.groupBy("accession").agg(
        F.max(F.struct("finished_at", "run_id", "status", "n_genes")).alias("w"))
    return best.select("accession", "w.finished_at", "w.run_id", "w.status", "w.n_genes")


def finder_run_report(final: DataFrame) -> DataFrame:
    """One-row summary of the final run states."""
    ok = F.col("status") != "failed"
    genes = F.when(ok & F.col("n_genes").isNotNull(), F.col("n_genes"))
    agg = final.agg(
        F.count(F.lit(1)).alias("n_genomes"),
        F.count_if(F.col("status") == "done").alias("n_done"),
        F.count_if(F.col("status") == "cached").alias("n_cached"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.array_sort(F.collect_list(F.when(~ok, F.col("accession")))).alias("failed"),
        median_of(genes).alias("median_genes"),
        F.min(genes).alias("min_genes"), F.max(genes).alias("max_genes"))
    success = F.when(F.col("n_genomes") == 0, F.lit(None).cast("double")).otherwise(
        F.bround(F.lit(100.0) * (F.col("n_done") + F.col("n_cached")) / F.col("n_genomes"), 1))
    return agg.select("n_genomes", "n_done", "n_cached", "n_failed", success.alias("success_pct"),
                      "failed", "median_genes", F.col("min_genes").cast("int"), F.col("max_genes").cast("int"))


def trace_genomes(requested: DataFrame, downloads: DataFrame, usable: DataFrame, runs: DataFrame, pending: DataFrame,
                  links: DataFrame, tests: DataFrame) -> DataFrame:
    """``assembly_accession, lost_at, reason, n_drugs`` of each requested genome.

    ``lost_at`` is the first stage that a genome fails: 'download' without a
    usable file, 'search' while its gene-finder run is pending, 'label' without
    a drug whose results agree. ``n_drugs`` counts these drugs even if the genome
    was lost before. Each input is reduced to one row per genome first.
    """
    key = "assembly_accession"
    genomes = requested.select(key).distinct()
    tried = latest_rows(downloads, [key], "logged_at", ["status"], ["status"])
    ran = runs.groupBy(F.col("accession").alias(key)).agg(F.max_by("stderr", F.struct("finished_at", "run_id")).alias("stderr"))
    known = links.join(genomes, key, "left_semi")
    result = normalized_phenotype("resistance_phenotype")
    results = (tests.select("biosample", "antibiotic", result.alias("result")).where(F.col("result").isin(R, S))
               .join(known, "biosample").groupBy(key, "antibiotic").agg(F.min("result").alias("lo"), F.max("result").alias("hi"))
               .groupBy(key).agg(F.count_if(F.col("lo") == F.col("hi")).alias("n_drugs")))

    def marked(df: DataFrame, name: str) -> DataFrame:
        return df.select(key).distinct().withColumn(name, F.lit(True))

    facts = genomes.join(tried, key, "left").join(ran.withColumn("ran", F.lit(True)), key, "left").join(results, key, "left")
    for df, name in ((usable, "usable"), (pending, "pending"), (known, "linked")):
        facts = facts.join(marked(df, name), key, "left")
    lost_at = (F.when(F.col("usable").isNull(), "download").when(F.col("pending"), "search")
               .when(F.coalesce("n_drugs", F.lit(0)) == 0, "label"))
    no_file = (F.when(F.col("status").isNull(), "never tried").when(F.col("status") == "OK", "no usable file").otherwise(F.col("status")))
    no_search = F.when(F.col("ran").isNull(), "never run").otherwise(F.col("stderr"))
    no_label = (F.when(F.col("linked").isNull(), "no isolate").when(F.col("n_drugs").isNull(), "no clear test")
                .otherwise("conflicting tests"))
    reason = F.when(F.col("lost_at") == "download", no_file).when(F.col("lost_at") == "search", no_search).when(F.col("lost_at") == "label", no_label)
    return facts.withColumn("lost_at", lost_at).select(key, "lost_at", reason.alias("reason"), F.coalesce("n_drugs", F.lit(0)).alias("n_drugs"))

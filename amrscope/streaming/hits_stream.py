"""Continuous genome x gene presence table from arriving gene-finder output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators.genes import resistance_hits
from amrscope.streaming.upsert import ensure_state_store, read_upserted, run_to_end, upsert_sink

GENOME = "assembly_accession"
KEYS = [GENOME, "gene"]
HIT_ID = ["contig_id", "start", "stop"]
COLUMNS = ["assembly_accession", "gene", "n_hits"]


def presence_counts(hits: DataFrame) -> DataFrame:
    """Distinct hits per (genome, gene), for all genes of every genome that a
    batch has hits of.  The state holds one row per genome, with its distinct
    hits, so a file read twice changes nothing."""
    known = resistance_hits(hits).groupBy(GENOME).agg(F.collect_set(F.struct("gene", *HIT_ID)).alias("hits"))
    genes = F.explode(F.array_distinct("hits.gene")).alias("gene")
    return known.select(GENOME, "hits", genes).select(
        *KEYS, F.size(F.filter("hits", lambda h: h["gene"] == F.col("gene"))).cast("bigint").alias("n_hits"))


def start_hits_stream(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    ensure_state_store(spark)
    writer = (presence_counts(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_sink(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_presence_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_upserted(spark, table_dir, KEYS, COLUMNS)


def presence_stream_once(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    run_to_end(start_hits_stream(spark, source, table_dir, checkpoint_dir))
    return read_presence_table(spark, table_dir)

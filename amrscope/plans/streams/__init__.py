"""Streaming jobs: the tables of a data folder consumed as streams of files.

Each run reads the folder's table files as a file stream, drives the query
until all available input is committed, and returns the current keyed
table.  State and progress live below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrscope.session import fresh_path
from amrscope.streaming.ast_stream import ingest_stream_once
from amrscope.streaming.hits_stream import presence_stream_once


def table_stream(spark: SparkSession, base_dir: str, name: str, max_bytes: int = 4 << 30) -> DataFrame:
    """A file stream over ``<base_dir>/<name>.parquet``, one file or a folder
    of part files (picked up as they appear, about ``max_bytes`` per
    micro-batch: each batch commits all state, however few its rows are)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # as a pattern, the path may name a single file as well as a folder
    pattern = f"{path.removesuffix('t')}[t]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(pattern)


def ast_records_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean test table kept current by streaming ingest of ast_records.

    ``run_dir`` holds the table and the progress; a later run with the same
    folder reads only what has arrived since."""
    run = run_dir or fresh_path(spark, "ast-stream")
    return ingest_stream_once(spark, table_stream(spark, base_dir, "ast_records"),
                              f"{run}/table", f"{run}/checkpoint")


def gene_hits_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Genome x gene presence pairs kept current by streaming gene_hits;
    ``run_dir`` as for :func:`ast_records_stream`."""
    run = run_dir or fresh_path(spark, "hits-stream")
    return presence_stream_once(spark, table_stream(spark, base_dir, "gene_hits"),
                                f"{run}/table", f"{run}/checkpoint")

"""Continuous ingest of susceptibility tests into the clean test table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.operators.ast import CLEAN_AST_COLUMNS, KEEP_ORDER, normalize_ast
from amrscope.sources.tables import require_columns
from amrscope.streaming.upsert import ensure_state_store, read_upserted, run_to_end, upsert_sink

KEYS = ["biosample", "antibiotic", "resistance_phenotype"]


def best_rows(tests: DataFrame) -> DataFrame:
    """Running best row per key (works on a stream: the state holds one
    struct per key and update mode emits only changed keys)."""
    norm = normalize_ast(tests)
    payload = [c for c in CLEAN_AST_COLUMNS if c not in KEYS]
    sort_fields = []
    for c in KEEP_ORDER:
        sort_fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    packed = F.struct(*sort_fields, *[F.col(c).alias(f"_p_{c}") for c in payload])
    agg = norm.groupBy(*KEYS).agg(F.min(packed).alias("_best"))
    return agg.select(*KEYS, *[F.col(f"_best._p_{c}").alias(c) for c in payload]).select(*CLEAN_AST_COLUMNS)


def start_ast_stream(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Start the ingest query from a streaming DataFrame of raw tests."""
    require_columns(source, ["biosample", "antibiotic", "resistance_phenotype", "isolation_type",
                             "testing_standard", "measurement_sign", "mic_mg_l", "scientific_name",
                             "create_date"], "AST stream")
    ensure_state_store(spark)
    writer = (best_rows(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_sink(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current clean test table written by the ingest stream."""
    return read_upserted(spark, table_dir, KEYS, list(CLEAN_AST_COLUMNS))


def ingest_stream_once(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Consume everything available, commit, and return the current table."""
    run_to_end(start_ast_stream(spark, source, table_dir, checkpoint_dir))
    return read_clean_table(spark, table_dir)

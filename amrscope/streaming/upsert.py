"""Keyed upsert table on plain Parquet: one partition per micro-batch,
latest batch wins per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def upsert_sink(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing a batch's changed keys as
    partition ``batch_id=<id>`` (overwritten when the batch is replayed)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}")
    return write


def read_upserted(spark: SparkSession, table_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current table: each key's row from its latest batch.

    Keys are unique within a batch (the upstream aggregation emits one row
    per changed key), so the columns of the greatest ``batch_id`` are one row's;
    this is one aggregate, not a window over a key.  Keys may be NULL (a missing
    phenotype is a key value).
    """
    log = spark.read.parquet(table_dir)
    latest = [F.max_by(c, BATCH_COL).alias(c) for c in columns if c not in keys]
    return log.groupBy(*keys).agg(*latest).select(*columns)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str], columns: Sequence[str],
            out_dir: str) -> None:
    """Write the current table as one snapshot (to a new folder)."""
    read_upserted(spark, table_dir, keys, columns).write.mode("errorifexists").parquet(out_dir)


def ensure_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store (state kept off the JVM heap, so large
    key sets fit) unless a provider was chosen already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    rocks = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, rocks)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["upsert_sink", "read_upserted", "compact", "ensure_state_store", "run_to_end"]

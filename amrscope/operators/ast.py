"""Susceptibility-test (AST) records: normalisation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.functions.text import normalized_phenotype, normalized_sign, species_of
from amrscope.sources.tables import require_columns

# The eight columns every AST export must carry.
AST_SOURCE_COLUMNS = (
    "biosample", "antibiotic", "resistance_phenotype", "isolation_type",
    "testing_standard", "measurement_sign", "mic_mg_l", "scientific_name",
)

# Columns of the clean table, in order.
CLEAN_AST_COLUMNS = (
    "biosample", "antibiotic", "resistance_phenotype", "isolation_type",
    "testing_standard", "measurement_sign", "mic_mg_l", "scientific_name",
    "species", "create_date",
)

# When one isolate has several rows for a drug and phenotype, the first row
# in this order is kept (each column ascending, NULLs last).
KEEP_ORDER = ("create_date", "mic_mg_l", "measurement_sign", "isolation_type",
              "testing_standard", "scientific_name")


def normalize_ast(df: DataFrame) -> DataFrame:
    """Trim and lower-case the phenotype (empty -> NULL), read sign ``==`` as
    ``=`` and derive ``species`` from the scientific name."""
    return (df.withColumn("resistance_phenotype", normalized_phenotype("resistance_phenotype"))
              .withColumn("measurement_sign", normalized_sign("measurement_sign"))
              .withColumn("species", species_of("scientific_name")))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, NULLs last).

    Written as ``min`` over a struct so the choice is made by a partial
    (map-side) aggregate: a key repeated many times ships one row per task.
    """
    sort_fields = []
    for c in order:
        sort_fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    packed = F.struct(*sort_fields, *[F.col(c).alias(f"_p_{c}") for c in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in payload])


def clean_ast(raw: DataFrame) -> DataFrame:
    """The clean AST table: one row per (biosample, antibiotic, phenotype).

    Fails before any work if a required source column is missing.  Of
    repeated rows, the one with the earliest ``create_date`` is kept, then
    the smallest MIC, sign, isolation type, standard and name.
    """
    require_columns(raw, AST_SOURCE_COLUMNS, "AST table")
    if "create_date" not in raw.columns:
        raw = raw.withColumn("create_date", F.lit(None).cast("timestamp_ntz"))
    norm = normalize_ast(raw)
    keys = ["biosample", "antibiotic", "resistance_phenotype"]
    payload = [c for c in CLEAN_AST_COLUMNS if c not in keys]
    kept = first_per_key(norm, keys, list(KEEP_ORDER), payload)
    return kept.select(*CLEAN_AST_COLUMNS)



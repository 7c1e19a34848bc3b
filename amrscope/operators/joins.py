"""Dimension joins: drug classes, genome assemblies and taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrscope.functions.text import species_of, trimmed
from amrscope.operators.ast import first_per_key


def attach_classes(ast: DataFrame, classes: DataFrame) -> DataFrame:
    """Inner join on the exact drug name, then whole-row distinct.

    Tests of drugs without a class drop out; a drug listed under several
    classes yields one row per class.
    """
    dim = classes.select("antibiotic", "antibiotic_class").distinct()
    return ast.join(dim, on="antibiotic", how="inner").select(*ast.columns, "antibiotic_class").distinct()


def assembly_links(links: DataFrame) -> DataFrame:
    """Distinct (biosample, trimmed accession) pairs with a non-blank accession."""
    acc = trimmed("assembly_accession")
    return (links.select("biosample", acc.alias("assembly_accession"))
                 .filter(F.col("assembly_accession").isNotNull() & (F.col("assembly_accession") != ""))
                 .distinct())


def attach_assemblies(ast: DataFrame, links: DataFrame) -> DataFrame:
    """Every known assembly of each test's isolate (fans out), whole-row distinct.

    ``links`` is the raw lookup table; tests of isolates without a link drop out.
    """
    pairs = assembly_links(links)
    return ast.join(pairs, on="biosample", how="inner").select(*ast.columns, "assembly_accession").distinct()


def current_assemblies(isolates: DataFrame, links: DataFrame) -> DataFrame:
    """The current assembly of each isolate: the latest lookup wins.

    Ties on ``fetched_at`` go to the greatest accession (NULL lowest).  A
    winning NULL or blank accession, or no lookup at all, gives ``'NA'`` and
    ``found = false``.
    """
    acc = trimmed("assembly_accession")
    latest = (links.select("biosample", "fetched_at", acc.alias("acc"))
                   .groupBy("biosample")
                   .agg(F.max(F.struct(F.col("fetched_at").isNotNull().alias("has_t"), "fetched_at",
                                       F.col("acc").isNotNull().alias("has_acc"), "acc")).alias("w"))
                   .select("biosample", F.col("w.acc").alias("acc")))
    ids = isolates.select("biosample").distinct()
    found = F.col("acc").isNotNull() & (F.col("acc") != "")
    return (ids.join(latest, on="biosample", how="left")
               .select("biosample",
                       F.when(found, F.col("acc")).otherwise(F.lit("NA")).alias("assembly_accession"),
                       found.alias("found")))


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """Name -> (tax_id, phylum, class, order, genus).

    Only lines with an all-digit TaxID count; of repeated names the first
    line (smallest ``line_no``) wins.  Empty lineage ranks are NULL.
    """
    valid = taxonomy.filter(F.col("tax_id").rlike(r"^[0-9]+$"))
    first = first_per_key(valid, ["name"], ["line_no"], ["tax_id", "lineage"])
    parts = F.split(F.coalesce(F.col("lineage"), F.lit("")), ";")

    def rank(i: int):
        return F.nullif(F.try_element_at(parts, F.lit(i)), F.lit(""))

    return first.select(
        "name", F.col("tax_id").cast("bigint").alias("tax_id"),
        rank(1).alias("phylum"), rank(2).alias("tax_class"),
        rank(3).alias("tax_order"), rank(4).alias("genus"))


def attach_lineage(ast: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per distinct (biosample, species) with a resolvable species."""
    iso = (ast.select("biosample", species_of("scientific_name").alias("species"))
              .filter(F.col("species").isNotNull()).distinct())
    tax = taxonomy_lookup(taxonomy).withColumnRenamed("name", "species")
    return iso.join(tax, on="species", how="inner").select(
        "biosample", "species", "tax_id", "phylum", "tax_class", "tax_order", "genus")

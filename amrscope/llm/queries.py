"""The text operators applied to the tables of a folder: every function takes
(spark, folder) and returns one row per document of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.llm import (bpe, context_tree, impact_search, jaccard, licenses, mixing, quality, simhash, suffixes,
                          token_shards, toxicity)
from amrscope.session import output_path
from amrscope.sources.tables import read_table


def grammar_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token shards and read back
    where each one starts, its length and the checksum of its ids."""
    folder = output_path(spark, "token-shards")
    token_shards.write_token_shards(read_table(spark, base_dir, "documents"), folder)
    return token_shards.read_token_shards(spark, folder)


def shingle_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their word triples."""
    return jaccard.link_documents(spark, read_table(spark, base_dir, "documents"), output_path(spark, "shingle-links"))


def context_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of all documents under a context tree and under word
    frequencies, both learned from the documents not held out."""
    return context_tree.score_documents(spark, read_table(spark, base_dir, "documents"), output_path(spark, "context-tree"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again."""
    return bpe.encode_documents(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in all documents."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def simhash_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document, of the document with its last half
    replaced, and how like they and the next document's are.

    For the documents whose id is divisible by 100, ``near_fingerprints`` lists
    the fingerprints within the radius, and ``n_near`` counts the documents
    that have them, itself included."""
    docs = read_table(spark, base_dir, "documents")
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    edited = simhash.edited_texts(simhash.with_ranges(texts))
    # both texts of a document go through one pass
    both = edited.select("range", "place", "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["range", "place", "doc_id", "n_chars", "edited_sha256", "version"]
    prints = (simhash.fingerprints(both, "text", keys).groupBy("range", "place", "doc_id", "n_chars")
              .agg(F.max("edited_sha256").alias("edited_sha256"),
                   F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
                   F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint")))
    folder = output_path(spark, "fingerprints")
    prints.write.parquet(folder)
    prints = spark.read.parquet(folder)
    digits = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0")
    near = (simhash.near_fingerprints(prints.where("doc_id % 100 = 0"), prints)
            .groupBy("query").agg(F.sum("n").alias("n_near"),
                                  F.sort_array(F.collect_list(digits("fingerprint"))).alias("near_fingerprints")))
    rows = simhash.with_next(prints, "fingerprint", "next_fingerprint").join(
        near, (F.col("fingerprint") == F.col("query")) & (F.col("doc_id") % 100 == 0), "left")
    return rows.select("doc_id", "n_chars", "edited_sha256", digits("fingerprint").alias("fingerprint"),
                       digits("edited_fingerprint").alias("edited_fingerprint"),
                       simhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       simhash.likeness("fingerprint", "next_fingerprint").alias("near_next"),
                       "n_near", "near_fingerprints")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels not held out."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that an
    earlier document has."""
    cut = suffixes.remove_repeats(spark, read_table(spark, base_dir, "documents"), output_path(spark, "suffixes"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", F.length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    docs = read_table(spark, base_dir, "documents")
    return quality.judge_quality(docs, quality.fit_quality_field(docs, read_table(spark, base_dir, "labels")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors of ``embeddings`` with the largest inner product, for each
    whose id is divisible by 20; components count in 64ths."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", impact_search.quantised("embedding").alias("values"))
    folder = output_path(spark, "impact-index")
    index = impact_search.build_index(vectors, f"{folder}/index")
    return impact_search.search_index(spark, index, vectors.where("vec_id % 20 = 0"), folder)

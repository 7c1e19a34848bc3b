"""Readers and writers of the workflow's exported files.

Every reader returns a DataFrame with the column names the jobs use, so a
run can start from raw exports instead of Parquet tables:

* susceptibility-test TSV exports, the drug-class CSV and the headerless
  isolate-to-assembly TSV;
* accession request lists (one accession per line, ``#`` comments);
* a folder of gene-finder output files (``<accession>.tsv``) in either of
  the finder's two header layouts;
* genome FASTA files, listed without reading their contents;
* exported feature tables (wide 0/1 matrix) and label files, tab- or
  comma-separated by file extension.

Files are parsed by Spark's own readers; per-file headers are joined to
their data lines by file path, so files of different layouts can sit in
one folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.functions.text import trimmed

KEY = "assembly_accession"

# Header names of the susceptibility-test export and our column names.
AST_EXPORT_COLUMNS = {
    "#BioSample": "biosample",
    "Antibiotic": "antibiotic",
    "Resistance phenotype": "resistance_phenotype",
    "Isolation type": "isolation_type",
    "Testing standard": "testing_standard",
    "Measurement sign": "measurement_sign",
    "MIC (mg/L)": "mic_mg_l",
    "Scientific name": "scientific_name",
}

# Gene-finder output headers: older and newer layout, and our names.
HIT_COLUMNS_OLD = {"Gene symbol": "gene_symbol", "Element type": "element_type",
                   "Element subtype": "element_subtype"}
HIT_COLUMNS_NEW = {"Element symbol": "element_symbol", "Type": "type", "Subtype": "subtype"}
HIT_COMMON = {"Contig id": "contig_id", "Start": "start", "Stop": "stop", "Strand": "strand",
              "Method": "method", "% Coverage of reference sequence": "pct_coverage",
              "% Identity to reference sequence": "pct_identity"}
# The run report the finder writes next to its outputs; not a genome.
RUN_REPORT_STEM = "run_report"


def separator_for(path: str) -> str:
    """Tab for ``.tsv``/``.txt`` files, comma otherwise."""
    return "\t" if path.rstrip("/").lower().endswith((".tsv", ".txt")) else ","


def read_delimited(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """All columns as strings; the separator follows the extension."""
    return spark.read.csv(path, sep=separator_for(path), header=header, inferSchema=False)


def read_ast_export(spark: SparkSession, path: str) -> DataFrame:
    """Susceptibility-test TSV export, keeping the eight columns the jobs
    need under their table names (MIC as double)."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False)
    missing = [c for c in AST_EXPORT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"susceptibility export lacks columns: {', '.join(missing)}")
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in AST_EXPORT_COLUMNS.items()]
    out = raw.select(*cols)
    return out.withColumn("mic_mg_l", F.col("mic_mg_l").try_cast("double"))


def read_drug_classes(spark: SparkSession, path: str) -> DataFrame:
    """Drug-to-class CSV (``Antibiotic, Antibiotic_Class``)."""
    raw = spark.read.csv(path, header=True, inferSchema=False)
    return raw.select(F.col("Antibiotic").alias("antibiotic"),
                      F.col("Antibiotic_Class").alias("antibiotic_class"))


def read_assembly_map(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV of isolate and assembly accession."""
    return spark.read.csv(path, sep="\t", header=False,
                          schema="biosample string, assembly_accession string")


def read_id_lists(spark: SparkSession, path: str) -> DataFrame:
    """Request-list lines as ``list_name, line_no, line_text``.

    A request list is a small text file, so each is read whole and split
    into numbered lines (``line_no`` from 1), which keeps numbering
    independent of how files are split into tasks.
    """
    files = spark.read.format("text").option("wholetext", "true").load(path)
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    lines = F.split(F.regexp_replace(F.col("value"), r"\r?\n$", ""), r"\r?\n")
    return (files.select(name.alias("list_name"), F.posexplode(lines).alias("pos", "line_text"))
            .select("list_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line_text"))


# A field every gene-finder header holds and no data line does.
HEADER_MARK = "Contig id"


def _header_and_lines(spark: SparkSession, folder: str, glob: str) -> tuple[DataFrame, DataFrame]:
    """(per-file header fields, data lines with their fields) of every file
    under ``folder`` matching ``glob``."""
    lines = (spark.read.format("text").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.split(F.col("value"), "\t").alias("fields")))
    is_header = F.array_contains("fields", HEADER_MARK)
    headers = lines.filter(is_header).select("file", F.col("fields").alias("names"))
    body = lines.filter(~is_header & (F.size("fields") > 1))
    return headers, body


def read_gene_hit_files(spark: SparkSession, folder: str, glob: str = "*.tsv") -> tuple[DataFrame, DataFrame]:
    """Stack a folder of gene-finder outputs: (hit rows, genome files).

    Hit rows carry the table's columns; each file's accession is its file
    stem.  Both header layouts are read by name, so the older
    ``gene_symbol/element_type/element_subtype`` or the newer
    ``element_symbol/type/subtype`` columns are filled per file.  The
    second frame lists the output files (``assembly_accession, length``),
    so a header-only file marks a genome searched with no hits.  Spark's
    file scans skip zero-byte files; genomes whose output is empty are
    known from the finder's run report (``finder_runs``).
    """
    headers, body = _header_and_lines(spark, folder, glob)
    joined = body.join(headers, on="file", how="inner")
    fields = F.map_from_arrays(
        F.slice(F.col("names"), 1, F.least(F.size("names"), F.size("fields"))),
        F.slice(F.col("fields"), 1, F.least(F.size("names"), F.size("fields"))))
    stem = F.regexp_extract(F.col("file"), r"([^/]+)\.[^./]+$", 1)
    named = joined.select(stem.alias(KEY), fields.alias("m"))
    cols = [F.col(KEY)]
    for src, dst in {**HIT_COMMON, **HIT_COLUMNS_OLD, **HIT_COLUMNS_NEW}.items():
        value = F.col("m").getItem(src)
        if dst in ("start", "stop"):
            value = value.try_cast("bigint")
        elif dst in ("pct_coverage", "pct_identity"):
            value = value.try_cast("double")
        cols.append(value.alias(dst))
    hits = named.select(*cols).filter(F.col(KEY) != RUN_REPORT_STEM)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(folder)
               .select(F.regexp_extract(F.col("path"), r"([^/]+)\.[^./]+$", 1).alias(KEY), "length")
               .filter(F.col(KEY) != RUN_REPORT_STEM))
    return hits, listing


def list_genome_files(spark: SparkSession, folder: str, ext: str = ".fna") -> DataFrame:
    """Non-empty genome files below ``folder`` as ``assembly_accession,
    fasta_path, fasta_bytes``; the accession is the file's name
    without the extension.
    Only file metadata is read, never the sequences."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{ext}")
             .option("recursiveFileLookup", "true").load(folder).select("path", "length"))
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    stem = F.substring(name, F.lit(1), F.length(name) - len(ext))
    return files.filter(F.col("length") > 0).select(stem.alias(KEY), F.col("path").alias("fasta_path"),
                                                    F.col("length").alias("fasta_bytes"))


def write_feature_files(matrix: DataFrame, vocab: Sequence[str], x_path: str, y_path: str,
                        key: str = KEY) -> None:
    """Export a feature table (``key, features, y``) as a wide 0/1 matrix
    (key, then one column per gene of ``vocab``) and a label file (key,
    ``y``), each separated by its extension.  The wide columns are built
    per row, without a pivot shuffle."""
    wide = matrix.select(F.col(key), *[F.array_contains("features", g).cast("int").alias(g) for g in vocab])
    wide.write.mode("overwrite").csv(x_path, sep=separator_for(x_path), header=True)
    matrix.select(key, "y").write.mode("overwrite").csv(y_path, sep=separator_for(y_path), header=True)


def read_feature_files(spark: SparkSession, x_path: str, y_path: str, label: str | None = None,
                       how: str = "inner") -> DataFrame:
    """Read an exported wide feature table and label file and join them by
    their first columns.

    Returns ``assembly_accession, features, y``: ``features`` lists the
    genes whose cell is 1 (sorted), ``y`` the label (``label`` column, or
    the label file's second column).  Gene names are taken from the header
    line itself, so names differing only by case stay distinct.
    ``how="left"`` keeps feature rows without a label.
    """
    sep = separator_for(x_path)
    header = spark.read.text(x_path).first()
    if header is None:
        raise ValueError(f"{x_path} is empty")
    names = header.value.split(sep)
    positional = [f"c{i}" for i in range(len(names))]
    x = spark.read.csv(x_path, sep=sep, header=True, inferSchema=False).toDF(*positional)
    present = F.array_compact(F.array(*[
        F.when(trimmed(F.col(c)) == "1", F.lit(name.strip())) for c, name in zip(positional[1:], names[1:])]))
    feats = x.select(F.col("c0").alias(KEY), F.array_sort(present).alias("features"))
    y = read_delimited(spark, y_path)
    y_col = label or y.columns[1]
    labels = y.select(F.col(f"`{y.columns[0]}`").alias(KEY), F.col(f"`{y_col}`").try_cast("int").alias("y"))
    return feats.join(labels, on=KEY, how=how)

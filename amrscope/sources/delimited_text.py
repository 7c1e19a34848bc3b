"""Parsers for delimited files held whole in a table (``file_path, content``).

Each file is read by its own header line, so files with other column orders,
or with more or fewer columns, can lie side by side. Lines are split inside
Spark, next to the file they came from; nothing is joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.sources.files import AST_EXPORT_COLUMNS, HIT_COLUMNS_NEW, HIT_COLUMNS_OLD, KEY

# Columns that an export may lack.
AST_FURTHER_COLUMNS = {"Isolation source": "isolation_source", "Location": "geo_country",
                       "Collection date": "collection_date", "Create date": "create_date"}
AST_TABLE = ("biosample string, antibiotic string, resistance_phenotype string, isolation_type string, "
             "testing_standard string, measurement_sign string, mic_mg_l double, scientific_name string, "
             "isolation_source string, geo_country string, collection_date date, create_date timestamp_ntz")

HIT_PLACES = {"Contig id": "contig_id", "Start": "start", "Stop": "stop", "Strand": "strand", "Method": "method"}
# The rest of these header names differs between versions of the finder.
HIT_PREFIXES = {"% Coverage": "pct_coverage", "% Identity": "pct_identity"}
HIT_TABLE = (f"{KEY} string, contig_id string, start bigint, stop bigint, strand string, gene_symbol string, "
             "element_type string, element_subtype string, element_symbol string, type string, subtype string, "
             "method string, pct_coverage double, pct_identity double")
RUN_REPORT = "finder_run_report"


def read_file_contents(spark: SparkSession, folder: str, glob: str = "*.tsv") -> DataFrame:
    """The files below a folder as ``file_path, content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_path"), F.decode("content", "UTF-8").alias("content"))


def _with_lines(files: DataFrame) -> DataFrame:
    """``header`` (its names) and ``lines`` of each file; blank lines and
    carriage returns at line ends do not count."""
    lines = F.filter(F.split("content", "\r?\n"), lambda line: F.trim(line, F.lit(" \t\r")) != "")
    return (files.select("file_path", lines.alias("all_lines"))
            .select("file_path", F.split(F.coalesce(F.get("all_lines", F.lit(0)), F.lit("")), "\t").alias("header"),
                    F.slice("all_lines", 2, F.greatest(F.size("all_lines"), F.lit(1))).alias("lines")))


def _place(name: str) -> Column:
    """Where the header has a name, from 1; 0 if it has not."""
    return F.array_position("header", name)


def _prefix_place(prefix: str) -> Column:
    """Where the header has a name that begins so."""
    return F.array_position(F.transform("header", lambda name: name.startswith(prefix)), F.lit(True))


def _fields(rows: DataFrame, places: Mapping[str, str], schema: str, *kept: str) -> DataFrame:
    """Columns of ``schema`` from ``line``, by the position columns named in
    ``places``. Empty and ``NA`` fields are null, as are columns without one."""
    fields = rows.withColumn("fields", F.split("line", "\t"))
    columns = [F.col(name) for name in kept]
    for field in schema.split(", ")[len(kept):]:
        name, kind = field.split()
        text = F.when(F.col(places[name]) > 0, F.get("fields", F.col(places[name]).cast("int") - 1))
        columns.append(F.when(~text.isin("", "NA"), text).try_cast(kind).alias(name))
    return fields.select(*columns)


def parse_ast_exports(files: DataFrame) -> DataFrame:
    """Susceptibility tests, one row for each data line of all files.

    Texts stay as they are. The job fails if a file lacks one of the eight
    required columns; the other four are null where a file has none."""
    lined = _with_lines(files)
    missing = F.array_except(F.array(*map(F.lit, AST_EXPORT_COLUMNS)), F.col("header"))
    message = F.concat(F.col("file_path"), F.lit(" lacks columns: "), F.concat_ws(", ", missing))
    # a filter, so that it holds for files without data lines and for counts too
    complete = lined.where(F.when(F.size(missing) == 0, True).otherwise(F.raise_error(message).cast("boolean")))
    names = AST_EXPORT_COLUMNS | AST_FURTHER_COLUMNS
    rows = complete.select(*[_place(header).alias(f"at_{name}") for header, name in names.items()], F.explode("lines").alias("line"))
    return _fields(rows, {name: f"at_{name}" for name in names.values()}, AST_TABLE)


def parse_hit_files(files: DataFrame) -> DataFrame:
    """Gene-finder hits, one row for each data line of all genome files, in
    both header layouts.

    A genome whose file is empty, has no data line or no column of gene symbols
    keeps one row with nulls: it was searched, and nothing was found."""
    file_name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    genomes = files.where(file_name.endswith(".tsv") & ~file_name.startswith(RUN_REPORT))
    lined = _with_lines(genomes)
    names = HIT_PLACES | HIT_COLUMNS_OLD | HIT_COLUMNS_NEW
    places = [_place(header).alias(f"at_{name}") for header, name in names.items()]
    places += [_prefix_place(prefix).alias(f"at_{name}") for prefix, name in HIT_PREFIXES.items()]
    has_symbols = (_place("Gene symbol") > 0) | (_place("Element symbol") > 0)
    stem = F.regexp_extract("file_path", r"([^/]*)\.tsv$", 1)
    rows = lined.select(stem.alias(KEY), *places, F.explode_outer(F.when(has_symbols, F.col("lines"))).alias("line"))
    return _fields(rows, {name: f"at_{name}" for name in [*names.values(), *HIT_PREFIXES.values()]}, HIT_TABLE, KEY)

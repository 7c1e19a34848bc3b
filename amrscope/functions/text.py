"""Text normalisation of identifiers, phenotypes, species and gene names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": blanks, tabs and line breaks.
TRIM_CHARS = " \t\r\n"


def trimmed(col: Column | str) -> Column:
    """Text with blanks, tabs and line breaks removed at both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def normalized_phenotype(col: Column | str) -> Column:
    """Phenotype trimmed and lower-cased; empty text becomes NULL."""
    return blank_to_null(F.lower(trimmed(col)))


def normalized_sign(col: Column | str) -> Column:
    """Measurement sign with the ``==`` spelling read as ``=``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "==", F.lit("=")).otherwise(c)


def species_of(name: Column | str) -> Column:
    """Species: the name through its second blank-separated token.

    NULL when the name is NULL, starts with a blank or has a single token.
    Subspecies, serovar and strain suffixes are cut off.
    """
    c = F.col(name) if isinstance(name, str) else name
    return blank_to_null(F.regexp_extract(c, r"^(\S+\s+\S+)", 1))


def normalized_gene(col: Column | str) -> Column:
    """Gene symbol as a feature name.

    Trim, replace every character that is not a Unicode letter, digit or
    underscore by ``_``, collapse runs of ``_`` and strip them at the ends.
    Case is kept, so ``aac(6')-Ib`` becomes ``aac_6_Ib``.
    """
    g = F.regexp_replace(trimmed(col), r"[^\p{L}\p{N}_]", "_")
    g = F.regexp_replace(g, r"_+", "_")
    return F.regexp_replace(g, r"^_|_$", "")


def slug(col: Column | str, lower: bool = False) -> Column:
    """File-name-safe text.

    Default: keep letters, digits, blanks, ``_`` and ``-``.  With
    ``lower=True``: lower-case, with every run of other characters as ``_``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if lower:
        return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", "_"), r"^_|_$", "")
    return F.regexp_replace(c, r"[^\p{L}\p{N} _\-]", "")


def slug_text(text: str, lower: bool = False) -> str:
    """The same rule as :func:`slug` for a parameter value on the driver."""
    import re

    if lower:
        return re.sub(r"^_|_$", "", re.sub(r"[\W_]+", "_", text.lower()))
    return "".join(ch for ch in text if ch.isalnum() or ch in " _-")

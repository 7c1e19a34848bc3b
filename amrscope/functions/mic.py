"""Censored MIC values on the two-fold dilution scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from amrscope.functions.text import normalized_sign

# MIC values are clipped here before taking log2, so 0 maps to bin -20.
MIC_FLOOR = 1e-6


def log2_mic(mic: Column | str) -> Column:
    """log2 of the MIC clipped at ``MIC_FLOOR`` (no censoring shift)."""
    c = F.col(mic) if isinstance(mic, str) else mic
    # greatest() skips NULLs, so a missing MIC must be guarded explicitly.
    return F.when(c.isNotNull(), F.log2(F.greatest(c, F.lit(MIC_FLOOR))))


def censor_shift(sign: Column | str) -> Column:
    """+1 for ``>``/``>=``, -1 for ``<``/``<=``, else 0 (NULL included)."""
    s = normalized_sign(sign)
    return (F.when(s.isin(">", ">="), F.lit(1))
            .when(s.isin("<", "<="), F.lit(-1))
            .otherwise(F.lit(0)))


def log2_bin(mic: Column | str, sign: Column | str) -> Column:
    """Integer two-fold bin: log2 of the clipped MIC, moved one bin outward
    when censored, rounded half to even.  NULL when the MIC is NULL."""
    return F.bround(log2_mic(mic) + censor_shift(sign), 0).cast("int")


def _strip_zeros(text: Column) -> Column:
    """Drop trailing zeros after the decimal point, and the point itself."""
    return F.regexp_replace(text, r"\.?0+$", "")


def mic_label(bin_col: Column | str) -> Column:
    """Readable MIC of a bin: 2^bin below 1 with 3 decimals, below 10 with 2
    decimals (trailing zeros and point dropped), else a whole number."""
    b = F.col(bin_col) if isinstance(bin_col, str) else bin_col
    v = F.pow(F.lit(2.0), b.cast("double"))
    three = F.bround(v, 3).cast("decimal(38,3)").cast("string")
    two = F.bround(v, 2).cast("decimal(38,2)").cast("string")
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(v < 1, _strip_zeros(three))
            .when(v < 10, _strip_zeros(two))
            .otherwise(F.bround(v, 0).cast("decimal(38,0)").cast("string")))

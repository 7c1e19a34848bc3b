"""Rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even, as Python and NumPy do."""
    return F.bround(col, digits)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def median_of(col: Column | str) -> Column:
    """Exact median; the mean of the middle two for an even count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.lit(0.5))

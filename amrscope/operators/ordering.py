"""Running counts within groups without one task per group.

A window partitioned only by a group key sends every row of the group to
one task, so a group holding a third of the data becomes one task's work.
``preceding_sums`` splits each group into ordered buckets: bucket totals
are summed in a small window over buckets, and the running sums inside a
bucket run in a window partitioned by (group, bucket).  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets a group's ordering is cut into.
DEFAULT_BUCKETS = 1024


def score_bucket(score: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A bucket number that never decreases as ``score`` grows (any real)."""
    return F.floor((F.atan(score) / math.pi + 0.5) * buckets).cast("int")


def hash_bucket(hash_col: Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash, monotone in the hash."""
    return F.shiftright(hash_col, 64 - bits).cast("int")


def preceding_sums(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   sum_cols: Sequence[str], bucket: Column, suffix: str = "_before") -> DataFrame:
    """Add ``<c><suffix>`` = sum of ``c`` over rows of the same ``keys`` that
    sort strictly before this row by ``order_cols``.

    Rows must be unique in ``keys + order_cols``; ``bucket`` must never
    decrease along ``order_cols``.  Also adds ``<c>_total`` per group.
    """
    keys, order_cols, sum_cols = list(keys), list(order_cols), list(sum_cols)
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy(*keys, "_bucket").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    before_bucket = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before_bucket), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(whole_group).alias(f"{c}_total") for c in sum_cols])
    joined = with_bucket.join(offsets, on=[*keys, "_bucket"], how="inner")
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    for c in sum_cols:
        joined = joined.withColumn(
            f"{c}{suffix}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)))
    return joined.drop("_bucket", *[f"_off_{c}" for c in sum_cols])

"""Distribution tails for p-values.

Spark has no error function or incomplete beta function, so these run as
vectorised pandas UDFs.  They are applied only to aggregated rows (one per
drug pair), never per test record.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def spearman_p(rho: float, n: float) -> float:
    """Two-sided p of a rank correlation from t = rho*sqrt((n-2)/(1-rho^2))."""
    if abs(rho) >= 1.0:
        return 0.0
    t = rho * math.sqrt((n - 2.0) / (1.0 - rho * rho))
    return student_t_two_sided_p(t, n - 2.0)


def _apply(func, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(func(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    """Two-sided normal p-value of z-scores."""
    return _apply(normal_two_sided_p, z)


@F.pandas_udf(T.DoubleType())
def spearman_p_udf(rho: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p-value of rank correlations with ``n`` pairs."""
    return _apply(spearman_p, rho, n)


def exact_mann_whitney_p(u: float, n_a: int, n_b: int) -> float:
    """Exact two-sided p of U for small samples without ties.

    Counts rank arrangements by dynamic programming over the number of
    ways to reach each U with i values from a and j from b.
    """
    n_a, n_b = int(n_a), int(n_b)
    max_u = n_a * n_b
    # ways[i][j][s]: arrangements of i a-values and j b-values with U = s
    ways = [[None] * (n_b + 1) for _ in range(n_a + 1)]
    for i in range(n_a + 1):
        for j in range(n_b + 1):
            if i == 0 or j == 0:
                arr = np.zeros(max_u + 1)
                arr[0] = 1.0
            else:
                arr = np.zeros(max_u + 1)
                # last value from a: it exceeds all j b-values
                arr[j:] += ways[i - 1][j][: max_u + 1 - j]
                arr += ways[i][j - 1]
            ways[i][j] = arr
    dist = ways[n_a][n_b] / ways[n_a][n_b].sum()
    cdf_low = dist[: int(math.floor(u)) + 1].sum()
    cdf_high = dist[int(math.ceil(u)):].sum()
    return float(min(1.0, 2.0 * min(cdf_low, cdf_high)))


@F.pandas_udf(T.DoubleType())
def mann_whitney_p_udf(u: pd.Series, n_a: pd.Series, n_b: pd.Series,
                       tie_term: pd.Series, has_ties: pd.Series) -> pd.Series:
    """Two-sided p of the U statistic.

    Exact when both samples have at most 8 values and there are no ties;
    otherwise the normal approximation with tie-corrected variance and a
    continuity correction of 0.5.  ``tie_term`` is sum(t^3 - t) over tied
    groups of the pooled sample.
    """
    out = []
    for uu, na, nb, tt, ties in zip(u, n_a, n_b, tie_term, has_ties):
        if uu is None or na is None or nb is None or (isinstance(uu, float) and np.isnan(uu)):
            out.append(None)
            continue
        na, nb = float(na), float(nb)
        if na <= 8 and nb <= 8 and not bool(ties):
            out.append(exact_mann_whitney_p(float(uu), int(na), int(nb)))
            continue
        n = na + nb
        mu = na * nb / 2.0
        var = na * nb / 12.0 * ((n + 1.0) - float(tt) / (n * (n - 1.0)))
        if var <= 0:
            out.append(1.0)
            continue
        diff = abs(float(uu) - mu) - 0.5
        z = max(diff, 0.0) / math.sqrt(var) if diff > 0 else 0.0
        out.append(min(1.0, normal_two_sided_p(z)))
    return pd.Series(out, dtype="float64")

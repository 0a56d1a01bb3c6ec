"""Tail probabilities of test statistics, for the few rows of a test's result.

Both integrate densities numerically and divide by the density's whole integral, so no
normalising constant is needed.
"""

from __future__ import annotations

from math import erf, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _grid(lo: float, hi: float, panels: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre nodes and weights on equal panels between lo and hi."""
    edges = np.linspace(lo, hi, panels + 1)
    half = (edges[1:] - edges[:-1]) / 2
    middle = (edges[1:] + edges[:-1]) / 2
    return (middle[:, None] + half[:, None] * _NODES).ravel(), (half[:, None] * _WEIGHTS).ravel()


def f_tail(f: float, df: float) -> float:
    """P(F > f) for an F variable with 1 and df degrees of freedom.

    F is the square of Student's t; with t = sqrt(df) tan(a) its density in a is
    proportional to cos(a)^(df - 1), whose width shrinks like 1 / sqrt(df)."""
    start, width = np.arctan(sqrt(f / df)), 40 / sqrt(df)

    def integral(lo: float) -> float:
        a, w = _grid(lo, min(pi / 2, lo + width), 40)
        return float(np.sum(w * np.cos(a) ** (df - 1)))

    return min(1.0, integral(start) / integral(0.0))


def studentized_range_tail(q: float, groups: int, df: float) -> float:
    """P(Q > q) for the range of `groups` normal means over an independent deviation
    estimate with df degrees of freedom."""
    z, wz = _grid(-8.5, 8.5, 4)
    normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
    below, density = normal(z), np.exp(-z * z / 2) / sqrt(2 * pi)
    spread = 9 / sqrt(2 * df)
    s, ws = _grid(max(1e-12, 1 - spread), 1 + spread, 3)
    log_density = (df - 1) * np.log(s) - df * s * s / 2
    ws = ws * np.exp(log_density - log_density.max())
    within = below[None, :] - normal(z[None, :] - q * s[:, None])
    inside = groups * np.sum(wz * density * within ** (groups - 1), axis=1)
    return float(np.clip(1 - np.sum(ws * inside) / np.sum(ws), 0.0, 1.0))


@F.pandas_udf(DoubleType())
def f_p_value(f: pd.Series, df: pd.Series) -> pd.Series:
    """Column form of f_tail; NULL where an argument is."""
    return pd.Series([None if pd.isna(x) or pd.isna(d) else f_tail(x, d) for x, d in zip(f, df)], dtype="float64")


@F.pandas_udf(DoubleType())
def range_p_value(q: pd.Series, groups: pd.Series, df: pd.Series) -> pd.Series:
    """Column form of studentized_range_tail; NULL where q is."""
    return pd.Series([None if pd.isna(x) else studentized_range_tail(x, int(k), d)
                      for x, k, d in zip(q, groups, df)], dtype="float64")

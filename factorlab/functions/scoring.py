"""System Usability Scale scoring and its adjective bands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_SCALE, Scale


def sus_score(scale: Scale = DEFAULT_SCALE) -> Column:
    """multiplier x (sum over odd items of (q - low) + sum over even items of (high - q)).

    Items must already be doubles; a NULL item gives a NULL score.
    """
    terms = [
        (F.lit(scale.high) - F.col(q)) if scale.is_reversed(q) else (F.col(q) - F.lit(scale.low))
        for q in scale.items
    ]
    return (reduce(lambda a, b: a + b, terms) * F.lit(scale.multiplier)).cast("double")


def _band_chain(score: Column, scale: Scale, value_of) -> Column:
    expr = None
    last = len(scale.bands) - 1
    for i, band in enumerate(scale.bands):
        upper_ok = (score <= band.hi) if i == last else (score < band.hi)
        cond = (score >= band.lo) & upper_ok
        expr = F.when(cond, value_of(i, band)) if expr is None else expr.when(cond, value_of(i, band))
    return expr


def sus_band(score: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """Adjective band of a score: half-open [lo, hi) ranges, the top band closed;
    NULL outside the scale."""
    s = F.col(score) if isinstance(score, str) else score
    return _band_chain(s, scale, lambda i, b: F.lit(b.label))


def sus_band_order(score: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """1-based index of the band of a score, NULL outside the scale."""
    s = F.col(score) if isinstance(score, str) else score
    return _band_chain(s, scale, lambda i, b: F.lit(i + 1)).cast("int")

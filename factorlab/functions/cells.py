"""Treatment-cell labels of a factorial design."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design


def cell_label(design: Design = DEFAULT_DESIGN, flags: dict[str, Column] | None = None) -> Column:
    """One character per factor: its letter when the flag is on, "-" when off.

    flags maps factor names to boolean columns; by default the factor columns.
    """
    parts = []
    for factor, letter in zip(design.factors, design.letters):
        flag = flags[factor] if flags else F.col(factor)
        parts.append(F.when(flag, F.lit(letter)).otherwise(F.lit("-")))
    return F.concat(*parts)


def cell_order(cell: Column | str = "cell", design: Design = DEFAULT_DESIGN) -> Column:
    """Index of the cell in the design's canonical order (NULL if not a cell)."""
    c = F.col(cell) if isinstance(cell, str) else cell
    pos = F.array_position(F.array(*[F.lit(x) for x in design.cells]), c)
    return F.when(pos > 0, (pos - 1).cast("int"))


def active_factors(cell: Column | str = "cell") -> Column:
    """Number of factors switched on in a cell label."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.length(F.regexp_replace(c, "-", "")).cast("int")

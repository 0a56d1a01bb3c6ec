"""Display names of exercises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlab.functions.parsing import strip_text


def humanize_id(c: Column | str) -> Column:
    """Turn an exercise slug into a display name.

    "-" and "_" become spaces, the text is stripped, and every run of letters is
    capitalised as Python's str.title does: first letter upper, rest lower, with a
    new run starting after any non-letter ("o'neil-mcd" -> "O'Neil Mcd",
    "loop_10x" -> "Loop 10X").  Spark's initcap alone only starts words after
    spaces, so the text is split into letter and non-letter runs first.
    """
    col = F.col(c) if isinstance(c, str) else c
    spaced = strip_text(F.translate(col, "-_", "  "))
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")

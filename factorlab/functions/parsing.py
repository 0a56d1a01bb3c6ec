"""Parsing of flag and number text as exported by the judge and the survey form.

All parsing is native Column arithmetic so it runs inside whole-stage codegen.
Each input column is stripped once and tested with at most one regular
expression, so the cost per row stays small on very large logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "true" once white space is removed and case folded.
TRUE_TEXTS = ("true", "1", "t", "yes")

# A finite decimal literal: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Words like NaN or inf never match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def parse_flag(c: Column | str) -> Column:
    """True only when the text, without any white space and lower-cased, is one of
    TRUE_TEXTS; everything else, NULL included, is False.  Never NULL.

    A plain cast is not used: Spark reads "y" as true, which is not a true text here.
    """
    text = _col(c).cast("string")
    folded = F.lower(F.translate(text, WHITE_SPACE, ""))
    # Most exports spell nearly all flags in these two ways, which need no folding.
    return F.when(text == "true", True).when(text == "false", False).otherwise(F.coalesce(folded.isin(*TRUE_TEXTS), F.lit(False)))


def _decimal_double(c: Column | str) -> Column:
    text = strip_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def parse_decimal(c: Column | str) -> Column:
    """The stripped text as a double if it is a finite decimal literal, else NULL."""
    # The remainder by infinity is the number itself, and NaN for an infinite one.  Unlike a comparison
    # it names the parsed text once, so Spark doesn't parse it twice.
    return F.nanvl(_decimal_double(c) % F.lit(float("inf")), F.lit(None).cast("double"))


def truncated_count(c: Column | str) -> Column:
    """A count parsed from text: a finite decimal truncated toward zero, negatives
    kept; junk, NULL or a value beyond the bigint range gives 0.  Never NULL.

    Plain digits are read as they are, so counts beyond 2^53 stay exact.  Casting a
    double to bigint truncates toward zero; try_cast gives NULL for infinite or
    out-of-range values.
    """
    return F.coalesce(strip_text(c).try_cast("bigint"), _decimal_double(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_whole_number(c: Column | str) -> Column:
    """The stripped text as a bigint if it is an optionally signed run of digits, else NULL."""
    text = strip_text(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))

"""Fixed key domains of the design (factor levels and factor pairs)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from factorlab.design import Design


def factor_levels(spark: SparkSession, design: Design) -> DataFrame:
    """Every factor with both levels: (factor letter, factor_order, level)."""
    rows = [(letter, i + 1, level) for i, letter in enumerate(design.letters) for level in (False, True)]
    return spark.createDataFrame(rows, "factor string, factor_order int, level boolean")


def factor_pair_states(spark: SparkSession, design: Design) -> DataFrame:
    """Every pair of factors with the four on/off states: (pair, first_on, second_on)."""
    rows = []
    for a, b in combinations(design.letters, 2):
        for first in (False, True):
            for second in (False, True):
                rows.append((f"{a}x{b}", first, second))
    return spark.createDataFrame(rows, "pair string, first_on boolean, second_on boolean")

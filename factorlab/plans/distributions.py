"""Distributions: box statistics, outliers, score counts, densities and
approximate quartiles.  Exact statistics are computed from value counts, so the
memory of each group is bounded by its number of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.operators.stats import box_stats, kernel_density, outlier_values, value_counts

BOX = ["n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def attempt_counts(sessions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of D per (keys, attempts) with non-null keys: the compact table every
    attempts distribution is computed from, small enough to store and share."""
    d = sessions.where(F.col("attempts") > 0)
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    return value_counts(d, list(keys), "attempts")


def _counts(sessions, counts, keys):
    if counts is not None:
        return counts
    if sessions is None:
        raise ValueError("pass the sessions or their attempt counts")
    return attempt_counts(sessions, keys)


def attempts_distribution(sessions: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Type-7 box statistics of attempts per cell over D (counts: attempt_counts by
    cell and cell_order)."""
    c = _counts(sessions, counts, ("cell", "cell_order"))
    return box_stats(c, ["cell", "cell_order"], "attempts").select("cell", "cell_order", *BOX)


def attempts_outliers(sessions: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Attempt values beyond each cell's 1.5 IQR fences, with their row counts."""
    c = _counts(sessions, counts, ("cell", "cell_order")).drop("cell_order")
    return outlier_values(c, ["cell"], "attempts")


def attempts_outliers_by_problem(sessions: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Attempt values beyond each exercise name's 1.5 IQR fences, with row counts."""
    return outlier_values(_counts(sessions, counts, ("problem_name",)), ["problem_name"], "attempts")


def attempts_by_problem(sessions: DataFrame | None, catalog: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Box statistics of attempts per exercise name over D (ids sharing a name are
    merged), plus catalogued names without attempts (n 0, NULL statistics).

    position lists catalogued names first in catalog order (a repeated name takes
    its first entry), then the others by median, ties by name.  whisker_ceiling
    is the largest upper whisker over all names.  The ordering window spans one
    row per exercise name, a dimension-sized table.
    """
    stats = box_stats(_counts(sessions, counts, ("problem_name",)), ["problem_name"], "attempts")
    names = catalog.groupBy(F.col("problem_name")).agg(F.min("catalog_order").alias("catalog_order"))
    j = stats.join(names, "problem_name", "full")
    j = j.withColumn("in_catalog", F.col("catalog_order").isNotNull())
    order = Window.orderBy(F.col("catalog_order").asc_nulls_last(), F.col("median").asc_nulls_last(),
                           F.col("problem_name"))
    return j.select(
        "problem_name", F.row_number().over(order).cast("int").alias("position"), "in_catalog",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
        F.max("upper_whisker").over(Window.partitionBy()).alias("whisker_ceiling"),
    )


def sus_distribution(survey: DataFrame) -> DataFrame:
    """Type-7 box statistics of the score per cell, with min, max and sample sd."""
    counts = survey.groupBy("cell", "cell_order", "sus").agg(F.count(F.lit(1)).alias("cnt"))
    b = box_stats(counts, ["cell", "cell_order"], "sus")
    return b.select("cell", "cell_order", *BOX, F.col("min_value").alias("min_sus"),
                    F.col("max_value").alias("max_sus"), "sd")


def sus_scores_by_cell(survey: DataFrame) -> DataFrame:
    """Every score drawn per cell, as value counts (no participant ids)."""
    return survey.groupBy("cell", "sus").agg(F.count(F.lit(1)).alias("responses"))


def sus_density(survey: DataFrame, points: int = 50) -> DataFrame:
    """Gaussian kernel density of the score per cell on a 50-point grid."""
    counts = value_counts(survey, ["cell"], "sus")
    return kernel_density(counts, ["cell"], "sus", points).select("cell", "point", "x", "density", "bandwidth")


def attempts_quartiles_approx(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of attempts per cell and per exercise name over D.

    percentile_approx keeps a bounded sketch per group, so a group of any size
    costs the same memory; with accuracy 10,000 the rank error is within 0.01% of
    n and every reported value is an observed attempts value.  n is exact.
    """
    d = sessions.where(F.col("attempts") > 0)
    grains = F.array(
        F.struct(F.lit("cell").alias("grain"), F.col("cell").alias("group_value")),
        F.struct(F.lit("problem_name").alias("grain"), F.col("problem_name").alias("group_value")),
    )
    long = d.select("attempts", F.explode(grains).alias("_g")).select("_g.*", "attempts") \
            .where(F.col("group_value").isNotNull())
    agg = long.groupBy("grain", "group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("attempts", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("grain", "group_value", "n", F.col("_q")[0].cast("bigint").alias("q1"),
                      F.col("_q")[1].cast("bigint").alias("median"), F.col("_q")[2].cast("bigint").alias("q3"))

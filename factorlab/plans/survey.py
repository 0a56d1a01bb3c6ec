"""Analyses of the scored survey U, alone and beside the attempts tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, DEFAULT_SCALE, Design, Scale
from factorlab.functions.scoring import sus_band, sus_band_order
from factorlab.operators.stats import mean_ci_aggs, rank_column
from factorlab.plans.cells import FLAGSHIP, _attempted_cells, main_effects, measures_of


def sus_cells(survey: DataFrame) -> DataFrame:
    """n, mean and 95% interval of the score per cell of U."""
    return survey.groupBy("cell", "cell_order").agg(*mean_ci_aggs("sus", "mean_sus", "ci95", "n"))


def sus_by_cell(survey: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Mean score per cell with a 95% interval, beside the benchmark score."""
    m = sus_cells(survey)
    return m.select("cell", "cell_order", "n", "mean_sus", "ci95",
                    F.lit(scale.benchmark).alias("benchmark"),
                    (F.col("mean_sus") > F.lit(scale.benchmark)).alias("above_benchmark"))


def sus_main_effects(survey: DataFrame, design: Design = DEFAULT_DESIGN,
                     scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Main effect of each factor on the score, each response at its attributed
    factors; always 2 rows per factor, beside the benchmark."""
    m = main_effects(survey, "sus", design, "mean_sus")
    return m.select("factor", "factor_order", "level", "n", "mean_sus", "ci95",
                    F.lit(scale.benchmark).alias("benchmark"))


def sus_bands(survey: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Each scored response placed on the adjective scale."""
    return survey.select("participant_id", "cell", "sus", sus_band("sus", scale).alias("band"),
                         sus_band_order("sus", scale).alias("band_order"))


def sus_classification(survey: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Each cell's mean score and the overall mean (cell '*', over responses, not a
    mean of cell means) on the adjective scale; cells ranked worst to best."""
    rolled = survey.rollup("cell").agg(
        F.first("cell_order", ignorenulls=True).alias("cell_order"),
        F.count(F.lit(1)).alias("n"),
        F.avg("sus").alias("mean_sus"),
        F.grouping("cell").alias("_total"),
    )
    cells = rolled.where(F.col("_total") == 0)
    total = rolled.where(F.col("_total") == 1)
    ranked = cells.select("cell", rank_column("mean_sus").alias("position"), "n", "mean_sus")
    overall = total.select(F.lit("*").alias("cell"), F.lit(None).cast("int").alias("position"), "n", "mean_sus")
    out = ranked.unionByName(overall)
    return out.select("cell", "position", F.col("n").cast("bigint").alias("n"), "mean_sus",
                      sus_band("mean_sus", scale).alias("band"))


def sus_item_means(survey: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Mean raw answer to every item per cell (reversed items are not reversed)."""
    wide = survey.groupBy("cell").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(q).alias(q) for q in scale.items])
    pairs = [F.struct(F.lit(q).alias("item"), F.lit(i + 1).alias("item_no"), F.col(q).alias("mean_answer"))
             for i, q in enumerate(scale.items)]
    return wide.select("cell", "n", F.explode(F.array(*pairs)).alias("_i")).select(
        "cell", "_i.item", F.col("_i.item_no").cast("int").alias("item_no"), "n", "_i.mean_answer")


def sus_reliability(survey: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Whether the items measure one thing: Cronbach's alpha, alpha without each item, and the
    correlation of each item with the sum of the others.

    Items count as points, with reversed ones turned round.  Cell '*' is taken over all responses.
    A figure is NULL with fewer than two responses or where a variance it divides by is 0."""
    items, k = scale.items, len(scale.items)
    points = survey.select("cell", *[(F.lit(scale.high) - F.col(q) if scale.is_reversed(q) else F.col(q) - F.lit(scale.low)).alias(q)
                                     for q in items])
    points = points.withColumn("total", sum(F.col(q) for q in items))
    rolled = points.rollup("cell").agg(
        F.grouping("cell").alias("overall"), F.count(F.lit(1)).alias("n"), F.var_samp("total").alias("total"),
        *[F.struct(F.lit(q).alias("item"), F.lit(i).alias("item_no"), F.var_samp(q).alias("own"),
                   F.var_samp(F.col("total") - F.col(q)).alias("rest"), F.covar_samp(q, F.col("total") - F.col(q)).alias("shared")).alias(q)
          for i, q in enumerate(items, 1)])
    own = sum(F.col(f"{q}.own") for q in items)
    rows = rolled.select(F.when(F.col("overall") == 1, "*").otherwise(F.col("cell")).alias("cell"), "n", "total", own.alias("sum_own"),
                         F.inline(F.array(*items)))

    def alpha(parts: Column, whole: str, size: int) -> Column:
        return F.lit(size / (size - 1)) * (1 - F.try_divide(parts, F.col(whole)))

    return rows.select("cell", "item", "item_no", "n", alpha(F.col("sum_own"), "total", k).alias("alpha"),
                       alpha(F.col("sum_own") - F.col("own"), "rest", k - 1).alias("alpha_without"),
                       F.try_divide("shared", F.sqrt("own") * F.sqrt("rest")).alias("item_rest"))


def attempts_and_sus(sessions: DataFrame | None, survey: DataFrame, design: Design = DEFAULT_DESIGN,
                     measures: DataFrame | None = None) -> DataFrame:
    """The flagship attempts table with each cell's score mean and interval; a cell
    without responses gets sus_n 0, a NULL mean and interval 0."""
    a = _attempted_cells(measures_of(sessions, measures), design).select(*FLAGSHIP)
    s = sus_cells(survey).select("cell", F.col("n").alias("sus_n"), "mean_sus", F.col("ci95").alias("sus_ci95"))
    out = a.join(s, "cell", "left")
    return out.select(*FLAGSHIP, F.coalesce("sus_n", F.lit(0)).cast("bigint").alias("sus_n"), "mean_sus",
                      F.coalesce("sus_ci95", F.lit(0.0)).alias("sus_ci95"))


def sus_per_attempt(sessions: DataFrame | None, survey: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Mean score divided by mean attempts for cells present in both U and D."""
    a = measures_of(sessions, measures).where(F.col("n") > 0).select("cell", "cell_order", "mean_attempts")
    s = sus_cells(survey).select("cell", "mean_sus")
    j = a.join(s, "cell", "inner").withColumn("sus_per_attempt", F.col("mean_sus") / F.col("mean_attempts"))
    return j.select("cell", rank_column("sus_per_attempt").alias("position"), "mean_sus", "mean_attempts",
                    "sus_per_attempt")


def sus_per_effort(sessions: DataFrame | None, survey: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Mean score divided by attempts per solve for cells in both U and D.  A cell
    that solved nothing has infinite attempts per solve, so its ratio is 0.0 and it
    is kept (its attempts_per_solve is reported as NULL)."""
    a = measures_of(sessions, measures).where(F.col("n") > 0).select("cell", "cell_order", "attempts_n",
                                                                      "solved_attempted")
    s = sus_cells(survey).select("cell", "mean_sus")
    j = a.join(s, "cell", "inner")
    aps = F.try_divide(F.col("attempts_n").cast("double"), F.col("solved_attempted"))
    ratio = F.when(F.col("solved_attempted") > 0, F.col("mean_sus") * F.col("solved_attempted") / F.col("attempts_n")) \
        .otherwise(F.lit(0.0))
    j = j.withColumn("attempts_per_solve", aps).withColumn("sus_per_effort", ratio)
    return j.select("cell", rank_column("sus_per_effort").alias("position"), "mean_sus", "attempts_per_solve",
                    "sus_per_effort")

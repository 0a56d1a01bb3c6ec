"""Participant-level analyses and the survey trend charts.

Aggregates by participant_id combine partially on each task before the shuffle,
so a participant owning a large share of the rows (a shared demo account, say)
is reduced locally first.  Global fits are attached to each point as scalar
subqueries, which Spark computes once and inlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.cells import cell_label, cell_order
from factorlab.operators.joins import partitioned
from factorlab.operators.stats import linear_fit, trend_line


def participant_metrics(sessions: DataFrame) -> DataFrame:
    """Effort figures per participant over D: attempted rows, mean attempts,
    solved rows, total attempts, and attempts per solve (NULL with no solve)."""
    d = sessions.where((F.col("attempts") > 0) & F.col("participant_id").isNotNull())
    m = d.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.avg(F.col("attempts").cast("double")).alias("mean_attempts"),
        F.count_if("solved").alias("solved_n"),
        F.sum("attempts").cast("bigint").alias("attempts_n"),
    )
    return m.withColumn("attempts_per_solve",
                        F.try_divide(F.col("attempts_n").cast("double"), F.col("solved_n")))


def participant_totals(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """One row per participant: their majority treatment over all rows, with its cell, and over
    D the attempted rows, mean attempts, solved rows, total attempts and attempts per solve.
    One aggregation of the sessions serves analyses that need both."""
    tried, attempts = F.col("attempts") > 0, F.col("attempts").cast("double")
    people = sessions.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f"on_{f}") for f in design.factors],
        F.count_if(tried).alias("attempted"), F.avg(F.when(tried, attempts)).alias("mean_attempts"),
        F.count_if(tried & F.col("solved")).alias("solved_n"), F.sum(F.when(tried, attempts)).alias("attempts_n"))
    majority = {f: F.col(f"on_{f}") * 2 > F.col("rows") for f in design.factors}
    return people.select("participant_id", *[on.alias(f) for f, on in majority.items()],
                         cell_label(design, majority).alias("cell"), "attempted", "mean_attempts", "solved_n", "attempts_n",
                         F.try_divide("attempts_n", "solved_n").alias("attempts_per_solve"),
                         ).withColumn("cell_order", cell_order("cell", design))


def _points(survey: DataFrame, metrics: DataFrame, x: str) -> DataFrame:
    m = metrics.select("participant_id", F.col(x).alias("x"))
    return survey.select("participant_id", "cell", "sus").join(partitioned(m), "participant_id", "inner")


def metrics_of(sessions: DataFrame | None, metrics: DataFrame | None) -> DataFrame:
    """The given participant metrics, or those of `sessions`."""
    if metrics is not None:
        return metrics
    if sessions is None:
        raise ValueError("pass the sessions or their participant metrics")
    return participant_metrics(sessions)


def attempts_points(sessions: DataFrame | None, survey: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """(participant_id, cell, sus, x = participant's mean attempts) per response."""
    return _points(survey, metrics_of(sessions, metrics), "mean_attempts")


def effort_points(sessions: DataFrame | None, survey: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """(participant_id, cell, sus, x = attempts per solve) per response; participants
    with no solved attempted row are excluded."""
    m = metrics_of(sessions, metrics).where(F.col("solved_n") > 0)
    return _points(survey, m, "attempts_per_solve")


def _scatter(points: DataFrame) -> DataFrame:
    fit = linear_fit(points, "x", "sus").select(F.struct("slope", "intercept", "n_points", "max_x")).scalar()
    return points.select("cell", "x", "sus", *[fit.getField(c).alias(c) for c in
                                                ("slope", "intercept", "n_points", "max_x")])


def attempts_vs_sus(sessions: DataFrame | None, survey: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """One point per scored response of a participant with attempted rows: mean
    attempts against score, with the least-squares line over all points (repeated
    responses each count; NULL with 2 points or fewer or constant x)."""
    return _scatter(attempts_points(sessions, survey, metrics))


def effort_vs_sus(sessions: DataFrame | None, survey: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """As attempts_vs_sus with attempts per solve as x."""
    return _scatter(effort_points(sessions, survey, metrics))


def attempts_vs_sus_line(sessions: DataFrame | None, survey: DataFrame, points: int = 50,
                         metrics: DataFrame | None = None) -> DataFrame:
    """The fitted line of score on mean attempts, sampled at 50 points."""
    return trend_line(linear_fit(attempts_points(sessions, survey, metrics), "x", "sus"), points)


def effort_vs_sus_line(sessions: DataFrame | None, survey: DataFrame, points: int = 50,
                       metrics: DataFrame | None = None) -> DataFrame:
    """The fitted line of score on attempts per solve, sampled at 50 points."""
    return trend_line(linear_fit(effort_points(sessions, survey, metrics), "x", "sus"), points)


def sus_trend_panels(sessions: DataFrame | None, survey: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Both trend fits side by side: points, distinct participants, slope and
    intercept per panel, and the largest x over both panels."""
    metrics = metrics_of(sessions, metrics).select("participant_id", "mean_attempts", "attempts_per_solve",
                                                   "solved_n")
    pts = survey.select("participant_id", "sus").join(partitioned(metrics), "participant_id", "inner")
    panels = F.array(
        F.struct(F.lit("mean_attempts").alias("metric"), F.col("mean_attempts").alias("x")),
        F.struct(F.lit("attempts_per_solve").alias("metric"),
                 F.when(F.col("solved_n") > 0, F.col("attempts_per_solve")).alias("x")),
    )
    long = pts.select("participant_id", "sus", F.explode(panels).alias("_p")) \
              .select("_p.metric", "participant_id", "sus", "_p.x").where(F.col("x").isNotNull())
    fit = linear_fit(long, "x", "sus", ["metric"])
    people = long.groupBy("metric").agg(F.count_distinct("participant_id").alias("participants"))
    # Both panels have a row, also without points.
    names = survey.sparkSession.range(1).select(F.explode(F.array(F.lit("mean_attempts"), F.lit("attempts_per_solve"))).alias("metric"))
    out = names.join(fit.join(people, "metric"), "metric", "left")
    none = F.lit(0).cast("bigint")
    return out.select("metric", F.coalesce("n_points", none).alias("points"), F.coalesce("participants", none).alias("participants"),
                      "slope", "intercept",
                      F.max("max_x").over(Window.partitionBy()).alias("max_x_shared"))


def participant_profile(people: DataFrame, survey: DataFrame) -> DataFrame:
    """One row per participant in S, from their totals: majority cell, effort over D (0 or NULL
    when nothing was attempted) and survey responses with their mean score."""
    s = survey.groupBy("participant_id").agg(F.count(F.lit(1)).alias("responses"), F.avg("sus").alias("mean_sus"))
    out = people.join(partitioned(s), "participant_id", "left")
    return out.select("participant_id", "cell", "attempted",
                      "mean_attempts", "attempts_per_solve",
                      F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"), "mean_sus")


def mixed_treatment_participants(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Participants whose rows fall in two or more cells, a breach of the
    between-subjects design, with their cells, row count and majority cell.

    Rows are counted per participant and cell first, so at most 2^k entries are
    collected for a participant whatever the number of rows.
    """
    per_cell = sessions.where(F.col("participant_id").isNotNull()).groupBy(
        "participant_id", "cell_order", "cell", *design.factors).agg(F.count(F.lit(1)).alias("rows"))
    agg = per_cell.groupBy("participant_id").agg(
        F.sum("rows").alias("sessions"),
        F.collect_list(F.struct("cell_order", "cell")).alias("_cells"),
        *[F.sum(F.when(F.col(f), F.col("rows")).otherwise(0)).alias(f"_on_{f}") for f in design.factors],
    ).where(F.size("_cells") >= 2)
    majority = {f: F.col(f"_on_{f}") * 2 > F.col("sessions") for f in design.factors}
    return agg.select(
        "participant_id",
        F.transform(F.array_sort("_cells"), lambda c: c["cell"]).alias("cells"),
        F.size("_cells").cast("int").alias("cell_count"),
        "sessions",
        cell_label(design, majority).alias("majority_cell"),
    )


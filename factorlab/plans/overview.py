"""Headline numbers, population sizes and the wide per-cell summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.scoring import sus_band
from factorlab.operators.joins import partitioned
from factorlab.plans.cells import measures_of, participant_measures
from factorlab.plans.survey import sus_cells
from factorlab.design import DEFAULT_DESIGN, DEFAULT_SCALE, Design, Scale


def study_overview(sessions: DataFrame | None, survey: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """One row: distinct participants in S, attempted rows, responses in U and the
    mean score over responses.  S may be given as its participant_measures."""
    people = participant_measures(sessions) if people is None else people
    s = people.agg(F.count_distinct("participant_id").alias("participants"), F.coalesce(F.sum("n"), F.lit(0)).alias("attempted_rows"))
    u = survey.agg(F.struct(F.count(F.lit(1)).alias("responses"), F.avg("sus").alias("mean_sus"))).scalar()
    return s.select("participants", "attempted_rows", u.getField("responses").alias("responses"),
                    u.getField("mean_sus").alias("mean_sus"))


def cell_participants(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """S by cell and participant: its rows and attempted rows."""
    return sessions.groupBy("cell", "participant_id", *design.factors).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("attempts") > 0).alias("attempted"))


def sample_sizes(sessions: DataFrame | None, survey: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Exact distinct participants and rows per study population, overall ('*')
    and per cell, from S or its cell_participants: 'sessions' (S), 'attempted' (D), 'surveyed' (U) and
    'surveyed_with_attempts' (U responses of participants with a D row).

    S is reduced to one row per (cell, participant) with its row and
    attempted-row counts, combined on each task before the shuffle, and both
    session populations are read off that one table.  Every population is then
    counted from participant-sized rows: a rollup gives one row per participant
    and cell and one per participant overall, so plain counts replace distinct
    aggregates.
    """
    people = cell_participants(sessions) if people is None else people
    populations = F.array(F.struct(F.lit("sessions").alias("population"), F.col("rows").alias("rows")),
                          F.struct(F.lit("attempted").alias("population"), F.col("attempted").alias("rows")))
    in_sessions = (people.select("cell", "participant_id", F.inline(populations))
                   .where(F.col("rows") > 0).select("population", "cell", "participant_id", "rows"))
    attempters = (in_sessions.where((F.col("population") == "attempted") & F.col("participant_id").isNotNull())
                  .select("participant_id", F.lit(True).alias("_attempter")).distinct())
    responders = (survey.groupBy("cell", "participant_id").agg(F.count(F.lit(1)).alias("rows"))
                  .join(partitioned(attempters), "participant_id", "left"))
    surveyed = F.array(F.struct(F.lit("surveyed").alias("population"), F.col("rows").alias("rows")),
                       F.struct(F.lit("surveyed_with_attempts").alias("population"),
                                F.when(F.col("_attempter"), F.col("rows")).otherwise(F.lit(0)).alias("rows")))
    in_survey = (responders.select("cell", "participant_id", F.inline(surveyed))
                 .where(F.col("rows") > 0).select("population", "cell", "participant_id", "rows"))
    long = in_sessions.unionByName(in_survey)
    # Grouping id 0: one row per (population, participant, cell); 1: per (population, participant).
    levels = long.rollup("population", "participant_id", "cell").agg(
        F.sum("rows").alias("rows"), F.grouping_id().alias("_gid")).where(F.col("_gid") < 2)
    counted = levels.groupBy(
        "population", F.when(F.col("_gid") == 1, F.lit("*")).otherwise(F.col("cell")).alias("cell"),
    ).agg(F.count("participant_id").alias("participants"), F.sum("rows").alias("rows"))
    # An empty population has its overall row, too.
    none = F.lit(0).cast("bigint")
    names = F.array(*map(F.lit, ("sessions", "attempted", "surveyed", "surveyed_with_attempts")))
    every = survey.sparkSession.range(1).select(F.explode(names).alias("population"), F.lit("*").alias("cell"),
                                                  none.alias("participants"), none.alias("rows"))
    return counted.unionByName(every).groupBy("population", "cell").agg(
        F.sum("participants").alias("participants"), F.sum("rows").alias("rows"))


def participants_by_cell_approx(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct participants per cell and overall ('*') with
    HyperLogLog++ (relative standard deviation rsd); sessions is exact."""
    rolled = sessions.rollup("cell").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("participant_id", rsd).alias("participants"),
        F.grouping("cell").alias("_total"),
    )
    return rolled.select(F.when(F.col("_total") == 1, F.lit("*")).otherwise(F.col("cell")).alias("cell"),
                         "sessions", "participants")


def cell_summary(sessions: DataFrame | None, survey: DataFrame, scale: Scale = DEFAULT_SCALE,
                 measures: DataFrame | None = None) -> DataFrame:
    """One wide row per cell present in S or U with every per-cell measure;
    missing measures are NULL and missing counts 0."""
    m = measures_of(sessions, measures).select(
        "cell", "cell_order", F.col("participants_all").alias("participants"),
        "n", F.when(F.col("n") > 0, F.col("mean_attempts")).alias("mean_attempts"),
        F.when(F.col("n") > 0, F.col("ci95")).alias("ci95"),
        F.when(F.col("n") > 0, 100.0 * F.col("solved_attempted") / F.col("n")).alias("solve_pct_attempted"),
        F.when(F.col("n") > 0, 100.0 * F.col("solved_all") / F.col("rows")).alias("solve_pct_all"),
        F.when(F.col("n") > 0, F.try_divide(F.col("attempts_n").cast("double"), F.col("solved_attempted")))
        .alias("attempts_per_solve"),
    )
    s = sus_cells(survey).select("cell", F.col("cell_order").alias("_so"), F.col("n").alias("sus_n"), "mean_sus",
                                 F.col("ci95").alias("sus_ci95"))
    j = m.join(s, "cell", "full")
    return j.select(
        "cell", F.coalesce("cell_order", "_so").alias("cell_order"),
        F.coalesce("participants", F.lit(0)).cast("bigint").alias("participants"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean_attempts", "ci95", "solve_pct_attempted", "solve_pct_all", "attempts_per_solve",
        F.coalesce("sus_n", F.lit(0)).cast("bigint").alias("sus_n"), "mean_sus", "sus_ci95",
        sus_band("mean_sus", scale).alias("band"),
        (F.col("mean_sus") / F.col("mean_attempts")).alias("sus_per_attempt"),
    )

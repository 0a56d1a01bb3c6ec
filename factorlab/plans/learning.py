"""How participants solve exercises under each treatment, and whether the answer depends on how attempts are counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.cells import cell_order
from factorlab.operators.joins import partitioned
from factorlab.operators.stats import pooled_mean_ci, rank_column, value_of_key
from factorlab.operators.treatment import participant_treatment
from factorlab.storage import write_table


def attempts_to_solve(sessions: DataFrame) -> DataFrame:
    """The share of sessions solved within each number of attempts, per cell, by the Kaplan-Meier
    estimate: an unsolved session counts as given up after its attempts, not as finished.

    The windows run over one row per cell and attempts value."""
    counts = sessions.where(F.col("attempts") > 0).groupBy("cell", "cell_order", "attempts").agg(
        F.count_if("solved").alias("solved"), F.count_if(~F.col("solved")).alias("given_up"))
    cell = Window.partitionBy("cell")
    rising = cell.orderBy("attempts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = cell.orderBy("attempts").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    out = counts.withColumn("at_risk", F.sum(F.col("solved") + F.col("given_up")).over(left))
    out = out.withColumn("solved_share", 1 - F.product(1 - F.col("solved") / F.col("at_risk")).over(rising))
    median = F.min(F.when(F.round("solved_share", 9) >= 0.5, F.col("attempts"))).over(cell)
    return out.select("cell", "cell_order", "attempts", "at_risk", "solved", "given_up", "solved_share", median.alias("median_attempts"))


def learning_curve(sessions: DataFrame, work_dir: str, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Attempts and solving by a participant's first, second, ... exercise, per treatment.

    An exercise counts once for a participant, with the first attempted row; rows without a
    time, exercise or participant are left out.  relative_attempts compares the attempts with
    the exercise's mean, so that harder exercises later in the term don't look like forgetting.

    Sessions are reduced once to a row per participant, exercise and treatment, stored under
    work_dir; a participant's steps are then as many as the exercises they tried."""
    counts = F.col("problem_id").isNotNull() & F.col("logged_at").isNotNull() & (F.col("attempts") > 0)
    first = F.min(F.when(counts, F.struct("logged_at", "ingested_at", "attempts", "solved"))).alias("first")
    pairs = sessions.where(F.col("participant_id").isNotNull()).groupBy("participant_id", "problem_id", *design.factors).agg(
        F.count(F.lit(1)).alias("rows"), first)
    pairs = write_table(pairs, f"{work_dir}/pairs")
    tried = pairs.where(F.col("first").isNotNull()).groupBy("participant_id", "problem_id").agg(F.min("first").alias("first"))
    usual = tried.groupBy("problem_id").agg(F.avg("first.attempts").alias("usual"))
    order = Window.partitionBy("participant_id").orderBy("first.logged_at", "problem_id")
    steps = tried.withColumn("step", F.row_number().over(order)).join(usual, "problem_id").join(
        participant_treatment(pairs, design, F.col("rows")).select("participant_id", "cell"), "participant_id")
    return steps.groupBy("cell", "step").agg(
        F.count(F.lit(1)).alias("n"), F.avg("first.attempts").alias("mean_attempts"),
        (100 * F.count_if("first.solved") / F.count(F.lit(1))).alias("solve_pct"),
        F.avg(F.col("first.attempts") / F.col("usual")).alias("relative_attempts"))


def attempts_sensitivity(sessions: DataFrame, work_dir: str, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Mean attempts per cell, counted in five ways.

    'all' takes every attempted row; 'no_repeats' equal rows once; 'latest' a participant's
    latest row for an exercise; 'one_treatment' only participants who were in one cell
    throughout; 'participants' each participant's mean, in the cell of their majority treatment.

    Equal rows are counted first and stored under work_dir; every way reads those counts."""
    columns = ["participant_id", "problem_id", *design.factors, "attempts", "solved", "cell", "cell_order", "logged_at", "ingested_at"]
    rows = write_table(sessions.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")), f"{work_dir}/rows")
    attempts, tried = F.col("attempts").cast("double"), F.col("attempts") > 0

    def moments(df: DataFrame, way: str, weight: Column, value: Column = attempts) -> DataFrame:
        return df.groupBy("cell", "cell_order").agg(
            F.sum(weight).alias("n"), F.sum(weight * value).alias("s"), F.sum(weight * value * value).alias("ss")).withColumn("way", F.lit(way))

    latest = rows.where(F.col("participant_id").isNotNull() & F.col("problem_id").isNotNull()).groupBy("participant_id", "problem_id").agg(
        F.max(F.struct("logged_at", "ingested_at", "attempts", (-F.col("cell_order")).alias("last"), "cell")).alias("row"))
    latest = latest.select("row.attempts", "row.cell", (-F.col("row.last")).alias("cell_order")).where(tried)

    weight = F.when(tried, F.col("copies")).otherwise(0)
    totals = rows.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(
        F.sum(weight).alias("n"), F.sum(weight * attempts).alias("s"), F.sum(weight * attempts * attempts).alias("ss"),
        F.min("cell").alias("only"), (F.min("cell") == F.max("cell")).alias("one"))
    treatment = participant_treatment(rows, design, F.col("copies")).select("participant_id", "cell", "cell_order")
    people = totals.where("n > 0").join(partitioned(treatment), "participant_id")
    single = people.where("one").groupBy(F.col("only").alias("cell")).agg(*[F.sum(c).alias(c) for c in ("n", "s", "ss")])
    ways = [moments(rows.where(tried), "all", F.col("copies")), moments(rows.where(tried), "no_repeats", F.lit(1)),
            moments(latest, "latest", F.lit(1)), moments(people, "participants", F.lit(1), F.col("s") / F.col("n")),
            single.withColumn("cell_order", cell_order("cell", design)).withColumn("way", F.lit("one_treatment"))]
    mean, ci = pooled_mean_ci()
    out = reduce(DataFrame.unionByName, ways).select("way", "cell", "cell_order", "n", mean.alias("mean_attempts"), ci.alias("ci95"))
    control = value_of_key("mean_attempts", "cell", design.control, ["way"])
    return out.select("way", "cell", rank_column("mean_attempts", partition=["way"]).alias("position"), "n", "mean_attempts", "ci95",
                      (F.col("mean_attempts") - control).alias("difference"))

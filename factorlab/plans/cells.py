"""Per-cell and per-factor analyses of attempts and solve rates.

S is the clean session table (sources.sessions.clean_sessions) and D its rows with
attempts > 0.  Every per-cell result has at most 2^k rows (8 for the default
design), so the ranking and control-cell windows run over a bounded table; the
work that grows with the data is the partial aggregation of S.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Design
from factorlab.functions.cells import active_factors
from factorlab.operators.stats import mean_ci_aggs, pooled_mean_ci, rank_column, value_of_key
from factorlab.plans.domain import factor_levels, factor_pair_states


def participant_measures(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """S by cell and participant: the first of the two steps of cell_measures.

    It also holds what a participant's majority treatment needs, so analyses of both
    attempts and survey can store it and read the sessions once."""
    attempted = F.col("attempts") > 0
    a = F.when(attempted, F.col("attempts"))
    value = a.cast("double")
    return sessions.groupBy("cell", "cell_order", *design.factors, "participant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(a).alias("n"),
        F.sum(a).alias("attempts_n"),
        F.sum(value).alias("s"),
        F.sum(value * value).alias("ss"),
        F.count_if(attempted & F.col("solved")).alias("solved_attempted"),
        F.count_if(F.col("solved")).alias("solved_all"),
    )


def cell_measures(sessions: DataFrame | None, people: DataFrame | None = None) -> DataFrame:
    """All per-cell measures of S, or of its participant_measures, in one aggregation (unused ones are pruned).

    rows: S rows; n, mean_attempts, ci95, attempts_n, solved_attempted and
    participants_attempted are over D; solved_all and participants_all over S.
    s and ss are the sum and sum of squares of attempts over D (doubles),
    from which pooled means and intervals over several cells are rebuilt.

    The result has one row per cell, so it can be stored once and shared by every
    per-cell and per-factor analysis instead of scanning S for each.

    S is reduced in two steps: per (cell, participant), combined on each task
    before the shuffle, then per cell.  Distinct participants are plain counts
    of the first step's rows, so no distinct aggregate (which Spark plans by
    copying every row once per distinct expression) is needed, and a participant
    with a huge share of the rows reaches the shuffle as one row per task.  Mean
    and interval come from the exact moments.
    """
    per_participant = participant_measures(sessions) if people is None else people
    known = F.col("participant_id").isNotNull()
    per_cell = per_participant.groupBy("cell", "cell_order").agg(
        *[F.sum(c).alias(c) for c in ("rows", "n", "attempts_n", "s", "ss", "solved_attempted", "solved_all")],
        F.count_if(known & (F.col("n") > 0)).alias("participants_attempted"),
        F.count_if(known).alias("participants_all"),
    )
    mean, ci = pooled_mean_ci()
    return per_cell.select(
        "cell", "cell_order", "rows", "n", mean.alias("mean_attempts"), ci.alias("ci95"), "attempts_n", "s", "ss",
        "solved_attempted", "solved_all", "participants_attempted", "participants_all",
    )


def measures_of(sessions: DataFrame | None, measures: DataFrame | None) -> DataFrame:
    """The given per-cell measures, or those of `sessions`."""
    if measures is not None:
        return measures
    if sessions is None:
        raise ValueError("pass the sessions or their cell measures")
    return cell_measures(sessions)


def _attempted_cells(measures: DataFrame, design: Design) -> DataFrame:
    m = measures.where(F.col("n") > 0)
    return (m.withColumn("position", rank_column("mean_attempts"))
             .withColumn("control_mean", value_of_key("mean_attempts", "cell", design.control)))


FLAGSHIP = ["cell", "position", "n", "mean_attempts", "ci95", "control_mean"]


def attempts_by_cell(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                     measures: DataFrame | None = None) -> DataFrame:
    """Mean attempts per cell over D with a 95% interval, ranked ascending (means
    rounded to 9 places, ties by cell order), beside the control cell's mean and
    the number of distinct participants behind each cell."""
    m = _attempted_cells(measures_of(sessions, measures), design)
    return m.select(*FLAGSHIP, F.col("participants_attempted").alias("participants"))


def attempts_and_solve_rate(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                            measures: DataFrame | None = None) -> DataFrame:
    """The flagship table plus the percent solved over all rows of each cell
    (unattempted rows included) and the control cell's percent."""
    m = _attempted_cells(measures_of(sessions, measures), design).withColumn(
        "solve_pct", 100.0 * F.col("solved_all") / F.col("rows"))
    return m.select(*FLAGSHIP, "solve_pct",
                    value_of_key("solve_pct", "cell", design.control).alias("control_solve_pct"))


def attempts_and_effort(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                        measures: DataFrame | None = None) -> DataFrame:
    """The flagship table plus attempts per solve (sum of attempts / solved rows over
    D; +infinity when nothing was solved) and the control cell's value."""
    aps = F.when(F.col("solved_attempted") > 0, F.col("attempts_n") / F.col("solved_attempted")) \
        .otherwise(F.lit(float("inf")))
    m = _attempted_cells(measures_of(sessions, measures), design).withColumn("attempts_per_solve", aps)
    return m.select(*FLAGSHIP, "attempts_per_solve",
                    value_of_key("attempts_per_solve", "cell", design.control).alias("control_per_solve"))


def effort_by_cell(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                   measures: DataFrame | None = None) -> DataFrame:
    """Solved rows, total attempts and their ratio per cell over D; the ratio is
    NULL when nothing was solved and such cells rank last."""
    m = measures_of(sessions, measures).where(F.col("n") > 0).select(
        "cell", "cell_order",
        F.col("solved_attempted").alias("solved_n"),
        F.col("attempts_n").cast("bigint").alias("attempts_n"),
        F.try_divide(F.col("attempts_n").cast("double"), F.col("solved_attempted")).alias("attempts_per_solve"),
    )
    return m.select("cell", rank_column("attempts_per_solve").alias("position"),
                    "solved_n", "attempts_n", "attempts_per_solve")


def solve_rate_by_cell(sessions: DataFrame | None = None, measures: DataFrame | None = None) -> DataFrame:
    """Percent of D rows solved per cell, ranked ascending."""
    m = measures_of(sessions, measures).where(F.col("n") > 0).select(
        "cell", "cell_order", "n", F.col("solved_attempted").alias("solved"),
        (100.0 * F.col("solved_attempted") / F.col("n")).alias("solve_pct"))
    return m.select("cell", rank_column("solve_pct").alias("position"), "n", "solved", "solve_pct")


def solve_vs_attempts(sessions: DataFrame | None = None, measures: DataFrame | None = None) -> DataFrame:
    """Per attempted cell: mean attempts over D against percent solved over all S
    rows, with the across-cell medians and whether the cell is in the better
    quadrant (no more attempts and no lower solve rate than the medians)."""
    m = measures_of(sessions, measures).where(F.col("n") > 0).select(
        "cell", "cell_order", "rows", "mean_attempts",
        (100.0 * F.col("solved_all") / F.col("rows")).alias("solve_pct"))
    everything = Window.partitionBy()
    m = m.withColumn("median_attempts", F.percentile("mean_attempts", 0.5).over(everything)) \
         .withColumn("median_solve_pct", F.percentile("solve_pct", 0.5).over(everything))
    better = (F.col("mean_attempts") <= F.col("median_attempts")) & (F.col("solve_pct") >= F.col("median_solve_pct"))
    return m.select("cell", "cell_order", "rows", "mean_attempts", "solve_pct",
                    "median_attempts", "median_solve_pct", better.alias("better"))


def participants_by_cell(sessions: DataFrame | None = None, measures: DataFrame | None = None) -> DataFrame:
    """Distinct participants and rows per cell over all S rows; a participant with
    mixed flags counts in each of their cells."""
    return measures_of(sessions, measures).select(
        "cell", "cell_order", F.col("participants_all").alias("participants"), F.col("rows").alias("sessions"))


def cells_present(sessions: DataFrame) -> DataFrame:
    """The cells observed in S in canonical order, numbered without gaps."""
    cells = sessions.select("cell", "cell_order").distinct()
    return cells.select("cell", "cell_order", active_factors("cell").alias("active_factors"),
                        rank_column("cell_order").alias("position"))


def _factor_long(df: DataFrame, design: Design, value: str) -> DataFrame:
    """One row per input row and factor: (factor letter, level, value)."""
    pairs = [F.struct(F.lit(l).alias("factor"), F.col(f).alias("level"))
             for f, l in zip(design.factors, design.letters)]
    return df.select(F.col(value), F.explode(F.array(*pairs)).alias("_f")) \
             .select("_f.factor", "_f.level", value)


def main_effects(df: DataFrame, value: str, design: Design, mean_name: str) -> DataFrame:
    """Mean, 95% interval and n of `value` for each factor off and on, pooling rows
    over the other factors; always 2 rows per factor (an empty level gives 0s)."""
    agg = _factor_long(df, design, value).groupBy("factor", "level").agg(
        *mean_ci_aggs(value, mean_name, "ci95", "n"))
    levels = factor_levels(df.sparkSession, design)
    out = levels.join(agg, ["factor", "level"], "left")
    return out.select(
        "factor", "factor_order", "level",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(mean_name, F.lit(0.0)).alias(mean_name),
        F.coalesce("ci95", F.lit(0.0)).alias("ci95"),
    )


def _cell_flag(design: Design, i: int):
    """Whether factor i is on in the cell label."""
    return F.substring("cell", i + 1, 1) == F.lit(design.letters[i])


def attempts_main_effects(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                          measures: DataFrame | None = None) -> DataFrame:
    """Main effect of each factor on attempts over D (rows pooled, not cell means).

    Pooled from the per-cell exact moments, so it needs no pass over S of its own;
    always 2 rows per factor (an empty level gives n 0, mean 0 and interval 0).
    """
    m = measures_of(sessions, measures).where(F.col("n") > 0)
    levels = [F.struct(F.lit(letter).alias("factor"), _cell_flag(design, i).alias("level"))
              for i, letter in enumerate(design.letters)]
    long = m.select("n", "s", "ss", F.explode(F.array(*levels)).alias("_f")).select("_f.*", "n", "s", "ss")
    agg = long.groupBy("factor", "level").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean, ci = pooled_mean_ci()
    agg = agg.select("factor", "level", "n", mean.alias("mean"), ci.alias("ci"))
    out = factor_levels(m.sparkSession, design).join(agg, ["factor", "level"], "left")
    return out.select(
        "factor", "factor_order", "level",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("mean", F.lit(0.0)).alias("mean_attempts"),
        F.coalesce("ci", F.lit(0.0)).alias("ci95"),
    )


def attempts_interactions(sessions: DataFrame | None = None, design: Design = DEFAULT_DESIGN,
                          measures: DataFrame | None = None) -> DataFrame:
    """Mean attempts over D for the four on/off states of each factor pair, pooled
    over the remaining factors; always 4 rows per pair, NULL mean when empty."""
    m = measures_of(sessions, measures).where(F.col("n") > 0)
    pairs = [F.struct(F.lit(f"{design.letters[i]}x{design.letters[j]}").alias("pair"),
                      _cell_flag(design, i).alias("first_on"), _cell_flag(design, j).alias("second_on"))
             for i, j in combinations(range(len(design.letters)), 2)]
    long = m.select("n", "s", F.explode(F.array(*pairs)).alias("_p")).select("_p.*", "n", "s")
    agg = long.groupBy("pair", "first_on", "second_on").agg(
        F.sum("n").alias("n"), (F.sum("s").cast("double") / F.sum("n")).alias("mean_attempts"))
    states = factor_pair_states(m.sparkSession, design)
    out = states.join(agg, ["pair", "first_on", "second_on"], "left")
    return out.select("pair", "first_on", "second_on",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_attempts")

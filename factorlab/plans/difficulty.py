"""The exercise as control: how hard each exercise is, and how much of the attempts it explains.

Sessions are reduced once to participants and exercises.  What then reaches Spark's driver
has one number for each pair of exercises; the number of participants does not matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.plans.inference import Evaluation, maximize
from factorlab.storage import write_table


def _reachable(links: np.ndarray) -> np.ndarray:
    """Whether steps along links lead from one to another; everything reaches itself."""
    reach = links | np.eye(len(links), dtype=bool)
    for _ in range(len(links).bit_length()):
        reach = reach.astype(np.float32) @ reach.astype(np.float32) > 0
    return reach


def difficulties(wins: dict[tuple[str, str], int]) -> dict[str, float]:
    """The Bradley-Terry difficulty of each exercise, averaging 0; higher is harder.

    wins: by (i, j), how many participants solved i but not j.  Exercises compare if such steps
    lead from each to the other.  Only the largest group that does gets difficulties (of equal
    ones, that with the first name), and none if it is a single exercise."""
    names = sorted({name for pair in wins for name in pair})
    if not names:
        return {}
    place = {name: i for i, name in enumerate(names)}
    won = np.zeros((len(names), len(names)))
    for (easier, harder), n in wins.items():
        won[place[easier], place[harder]] = n
    reach = _reachable(won > 0)
    together = reach & reach.T
    group = np.flatnonzero(together[together.sum(axis=1).argmax()])
    if len(group) < 2:
        return {}
    won = won[np.ix_(group, group)]

    def evaluate(d: np.ndarray) -> Evaluation:
        gap = d[:, None] - d[None, :]
        missed = np.exp(-np.logaddexp(0, -gap))  # the chance that i is the one left unsolved
        pull = won * missed
        weight = (won + won.T) * missed * missed.T
        return (-float((won * np.logaddexp(0, gap)).sum()), (pull.sum(axis=0) - pull.sum(axis=1))[1:],
                (np.diag(weight.sum(axis=1)) - weight)[1:, 1:])

    fitted, _ = maximize(evaluate, np.zeros(len(group)))
    return {names[i]: float(d) for i, d in zip(group, fitted - fitted.mean())}


def exercise_difficulty(sessions: DataFrame, work_dir: str) -> DataFrame:
    """How hard each exercise is, apart from the ability of those who tried it.

    Participants who tried two exercises and solved only one of them tell which is harder,
    whatever their ability.  One row per exercise name with the participants who tried and
    solved it; difficulty is NULL where such comparisons don't link an exercise to the others."""
    d = sessions.where((F.col("attempts") > 0) & F.col("participant_id").isNotNull() & F.col("problem_name").isNotNull())
    tries = write_table(d.groupBy("participant_id", "problem_name").agg(F.bool_or("solved").alias("solved")), f"{work_dir}/tries")
    # A participant's lists are as long as the exercises they tried.
    lists = tries.groupBy("participant_id").agg(
        F.collect_list(F.when(F.col("solved"), F.col("problem_name"))).alias("solved"),
        F.collect_list(F.when(~F.col("solved"), F.col("problem_name"))).alias("unsolved"))
    pairs = lists.select(F.explode("solved").alias("easier"), "unsolved").select("easier", F.explode("unsolved").alias("harder"))
    found = difficulties({(r.easier, r.harder): r.n for r in pairs.groupBy("easier", "harder").agg(F.count(F.lit(1)).alias("n")).collect()})
    fitted = sessions.sparkSession.createDataFrame(list(found.items()), "problem_name string, difficulty double")
    totals = tries.groupBy("problem_name").agg(F.count(F.lit(1)).alias("tried"), F.count_if("solved").alias("solved"))
    return totals.join(F.broadcast(fitted), "problem_name", "left")  # one row per exercise


SOURCES = ("treatment", "exercise", "participant", "rest")


def _participant_products(groups: DataFrame) -> dict[tuple[str, str], float]:
    """For columns f and g of the regression, the sum over participants of f's total times g's, divided by their rows.

    The columns are one for each cell (c0, c1, ...) and exercise (x=name, or x), and the attempts y."""
    own = F.inline(F.array(
        F.struct(F.concat(F.lit("c"), "cell_order").alias("f"), F.col("n").cast("double").alias("v")),
        F.struct(F.coalesce(F.concat(F.lit("x="), "problem_name"), F.lit("x")).alias("f"), F.col("n").cast("double").alias("v")),
        F.struct(F.lit("y").alias("f"), (F.col("n") * F.col("mean")).alias("v"))))
    totals = groups.repartition("participant_id").select("participant_id", own).groupBy("participant_id", "f").agg(F.sum("v").alias("v"))
    people = totals.groupBy("participant_id").agg(
        F.sum(F.when(F.col("f").startswith("c"), F.col("v"))).alias("rows"), F.collect_list(F.struct("f", "v")).alias("own"))
    pairs = people.select("rows", "own", F.explode("own").alias("a")).select("rows", "a", F.explode("own").alias("b")).where("a.f <= b.f")
    sums = pairs.groupBy("a.f", F.col("b.f").alias("g")).agg(F.sum(F.col("a.v") * F.col("b.v") / F.col("rows")).alias("v")).collect()
    return {pair: r.v for r in sums for pair in ((r.f, r.g), (r.g, r.f))}


def attempts_variance_shares(sessions: DataFrame, work_dir: str) -> DataFrame:
    """How much of the variation in attempts comes from treatment, exercise and participant.

    Attempts are fitted by least squares with ever more constants: one in all, one per cell,
    also one per exercise name (rows without a name share one), also one per participant.  Each
    source's sum of squares is what its constants take off the squared residuals.  Attempted
    rows with a participant count.  share is NULL when attempts do not vary.

    The constants of participants are eliminated by one aggregation, which leaves equations
    for cells and exercises; the residuals are then summed over the stored groups."""
    d = sessions.where((F.col("attempts") > 0) & F.col("participant_id").isNotNull())
    n, value = F.count(F.lit(1)), F.col("attempts").cast("double")
    groups = write_table(d.groupBy("participant_id", "cell_order", "problem_name").agg(
        n.alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * n).alias("ss")), f"{work_dir}/groups")
    cells = groups.groupBy("cell_order", "problem_name").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")).collect()
    residuals = np.zeros(len(SOURCES))
    if cells:
        labels = [(f"c{r.cell_order}", "x" if r.problem_name is None else f"x={r.problem_name}") for r in cells]
        columns = sorted({f for pair in labels for f in pair})
        design = np.array([[f in pair for f in columns] for pair in labels], float)
        counts, means = np.array([r.n for r in cells], float), np.array([r.mean for r in cells])

        def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Constants that solve the equations, which don't determine all of them, as fitted values."""
            scale = 1 / np.sqrt(counts @ design)
            return design @ (scale * np.linalg.lstsq(scale[:, None] * matrix * scale, scale * right, rcond=1e-10)[0])

        treatment = design[:, [f.startswith("c") for f in columns]]
        by_cell = treatment @ ((counts * means) @ treatment / (counts @ treatment))
        matrix, right = design.T @ (counts[:, None] * design), (counts * means) @ design
        products = _participant_products(groups)
        within = matrix - np.array([[products.get((f, g), 0.0) for g in columns] for f in columns])
        fits = [np.full(len(cells), counts @ means / counts.sum()), by_cell, solve(matrix, right),
                solve(within, right - np.array([products[f, "y"] for f in columns]))]
        rows = [(r.cell_order, r.problem_name, *map(float, fit)) for r, fit in zip(cells, zip(*fits))]
        fitted = sessions.sparkSession.createDataFrame(rows, "cell int, name string, fit0 double, fit1 double, fit2 double, fit3 double")
        joined = groups.join(F.broadcast(fitted), (F.col("cell_order") == F.col("cell")) & F.col("problem_name").eqNullSafe(F.col("name")))
        own = Window.partitionBy("participant_id")  # at most a row for each cell and exercise
        rest = F.sum(F.col("n") * (F.col("mean") - F.col("fit3"))).over(own) / F.sum("n").over(own)
        joined = joined.withColumn("fit3", F.col("fit3") + rest)
        left = joined.agg(*[F.sum(F.col("ss") + F.col("n") * (F.col("mean") - F.col(f"fit{i}")) ** 2) for i in range(len(SOURCES))]).first()
        residuals = np.minimum.accumulate(np.array(left, float))  # more constants never fit worse, but for rounding
    taken = [*(residuals[:-1] - residuals[1:]), residuals[-1]]
    return sessions.sparkSession.createDataFrame(
        [(s, float(v), float(v / residuals[0]) if residuals[0] else None) for s, v in zip(SOURCES, taken)], "source string, sum_squares double, share double")

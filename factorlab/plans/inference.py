"""Significance tests and the regression models behind the study's research questions.

Every test reads group counts, means and squared deviations, at most one row per
treatment cell, so the work on the large tables is one aggregation with partial combining.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.design import DEFAULT_DESIGN, Z95, Design
from factorlab.functions.cells import cell_order
from factorlab.functions.probability import f_p_value, range_p_value
from factorlab.plans.participants import participant_totals
from factorlab.storage import write_table


def effects(design: Design = DEFAULT_DESIGN) -> list[str]:
    """The letters of every main effect and interaction, smaller ones first."""
    return ["".join(c) for k in range(1, len(design.letters) + 1) for c in combinations(design.letters, k)]


def _group_moments(df: DataFrame, value: str) -> DataFrame:
    """Per cell: n, mean, ss (squared deviations from the mean) and whether values differ.
    `varies` is exact, where ss of equal values may differ from 0 by rounding."""
    return df.groupBy("cell", "cell_order").agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("ss"), (F.max(value) > F.min(value)).alias("varies"))


def sus_factorial_anova(survey: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Analysis of variance of the usability score over the factorial design.

    One row per effect.  Its contrast adds the cell means with sign +1 or -1, the product
    over the effect's letters of on and off, so cells weigh equally whatever their size.
    Every figure is NULL when a cell has no response or scores do not vary within cells.
    """
    names = effects(design)

    def sign(effect: str) -> Column:
        out = F.lit(1.0)
        for letter in effect:
            out = out * F.when(F.contains("cell", F.lit(letter)), 1.0).otherwise(-1.0)
        return out

    one = _group_moments(survey, "sus").agg(
        *[F.sum(sign(e) * F.col("mean")).alias(e) for e in names],
        F.sum(1.0 / F.col("n")).alias("inverse_n"), (F.sum("n") - len(design.cells)).alias("df"),
        F.sum("ss").alias("ss"), (F.bool_or("varies") & (F.count(F.lit(1)) == len(design.cells))).alias("usable"))
    rows = one.select("inverse_n", "df", "ss", "usable",
                      F.inline(F.array(*[F.struct(F.lit(e).alias("effect"), F.col(e).alias("contrast")) for e in names])))
    usable = F.col("usable") & (F.col("df") > 0)
    out = rows.select(
        "effect",
        F.when(usable, F.col("contrast") / 2 ** (len(design.factors) - 1)).alias("estimate"),
        F.when(usable, F.col("contrast") * F.col("contrast") / F.col("inverse_n")).alias("sum_squares"),
        F.when(usable, F.col("df")).alias("residual_df"),
        F.when(usable, F.col("ss") / F.col("df")).alias("residual_ms"),
    ).withColumn("f", F.col("sum_squares") / F.col("residual_ms"))
    return out.select("effect", "estimate", "sum_squares", "f",
                      f_p_value("f", F.col("residual_df").cast("double")).alias("p_value"), "residual_df", "residual_ms")


def treatment_tukey(sessions: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Tukey's test of solved exercises per attempt between all pairs of cells.

    A participant counts once, with solved rows over attempts in attempted rows, in the
    cell of their majority treatment over all rows.  Treatment and ratio come from one
    aggregation by participant.  q and p_value are NULL when values do not vary within
    cells or no degree of freedom is left; best_cell has the highest mean.
    """
    people = participant_totals(sessions, design).where(F.col("attempted") > 0).select(
        "cell", (F.col("solved_n") / F.col("attempts_n")).alias("value"))
    groups = _group_moments(people.withColumn("cell_order", cell_order("cell", design)), "value")
    # At most one entry per cell of the design.
    one = groups.agg(F.array_sort(F.collect_list(F.struct("cell_order", "cell", "n", "mean"))).alias("cells"),
                     F.count(F.lit(1)).alias("k"), (F.sum("n") - F.count(F.lit(1))).alias("df"),
                     F.sum("ss").alias("ss"), F.bool_or("varies").alias("varies"),
                     F.min_by("cell", F.struct(-F.round("mean", 9), "cell_order")).alias("best_cell"))
    pairs = (one.select("*", F.explode("cells").alias("a"))
             .select("*", F.explode(F.filter("cells", lambda c: c["cell_order"] > F.col("a.cell_order"))).alias("b")))
    difference = F.col("b.mean") - F.col("a.mean")
    error = F.sqrt(F.col("ss") / F.col("df") / 2 * (1 / F.col("a.n") + 1 / F.col("b.n")))
    out = pairs.select(
        F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"),
        F.col("a.mean").alias("mean_a"), F.col("b.mean").alias("mean_b"), difference.alias("difference"),
        F.when(F.col("varies") & (F.col("df") > 0), F.abs(difference) / error).alias("q"), "k", "df", "best_cell")
    return out.select("cell_a", "cell_b", "n_a", "n_b", "mean_a", "mean_b", "difference", "q",
                      range_p_value("q", "k", F.col("df").cast("double")).alias("p_value"), "best_cell")


MAX_STEPS = 100
TOLERANCE = 1e-11

# The log-likelihood of the cells' rates, its gradient and the information matrix, the last two without the first cell.
Evaluation = tuple[float, np.ndarray, np.ndarray]


def maximize(evaluate: Callable[[np.ndarray], Evaluation], start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rates with the highest likelihood, the first staying as it is, and their information matrix.

    The likelihoods here are concave.  A Newton step that lowers one is halved."""
    rates = start
    value, gradient, information = evaluate(rates)
    for _ in range(MAX_STEPS):
        step = np.concatenate([[0.0], np.linalg.solve(information, gradient)])
        if np.abs(step).max() < TOLERANCE:
            break
        new = evaluate(rates + step)
        while new[0] < value - 1e-9 * abs(value) and np.abs(step).max() >= TOLERANCE:
            step /= 2
            new = evaluate(rates + step)
        rates, (value, gradient, information) = rates + step, new
    return rates, information


def _products(df: DataFrame, columns: list[str], weight: Column) -> tuple[list[Column], Callable[[list[float]], np.ndarray]]:
    """Sums of weight times every product of two columns, and the matrix of their values."""
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def matrix(values: list[float]) -> np.ndarray:
        out = np.zeros((k, k))
        for (i, j), value in zip(pairs, values):
            out[i, j] = out[j, i] = value
        return out

    return [F.sum(weight * df[columns[i]] * df[columns[j]]) for i, j in pairs], matrix


def _reduce_rows(sessions: DataFrame, outcome: Column, work_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Attempted rows as counts `n` and sums of the outcome `y`, stored under work_dir: one row for each
    participant, exercise and cell, and one for each exercise, with n0, y0, n1, ... for the cells.
    A row without a participant stands alone, so its outcome is kept."""
    d = sessions.where(F.col("attempts") > 0).withColumn("outcome", outcome.cast("double"))
    alone = F.when(F.col("participant_id").isNull(), F.col("outcome"))
    rows = write_table(d.groupBy("participant_id", "problem_name", "cell_order", alone.alias("alone")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("y")), f"{work_dir}/participants")
    of_cell = [F.col("cell_order") == i for i in range(k)]
    exercises = write_table(rows.groupBy("problem_name").agg(
        F.sum("y").alias("y"), *[F.sum(F.when(c, F.col("n")).otherwise(0)).cast("double").alias(f"n{i}") for i, c in enumerate(of_cell)],
        *[F.sum(F.when(c, F.col("y")).otherwise(0.0)).alias(f"y{i}") for i, c in enumerate(of_cell)]), f"{work_dir}/exercises")
    return rows, exercises


def _links(exercises: DataFrame, k: int, one: Callable[[int], Column], other: Callable[[int], Column]) -> np.ndarray:
    """For all cells i and j, whether an exercise has one(i) and other(j)."""
    row = exercises.agg(*[F.coalesce(F.bool_or(one(i) & other(j)), F.lit(False)) for i in range(k) for j in range(k)]).first()
    return np.array(row).reshape(k, k)


def _connected(links: np.ndarray) -> bool:
    """Whether steps along links lead from every cell to every other."""
    return bool(np.linalg.matrix_power(links.astype(float) + np.eye(len(links)), len(links)).all())


def _effect_rows(rows: DataFrame, fitted: DataFrame, rates: np.ndarray, information: np.ndarray, ratio: str, design: Design) -> DataFrame:
    """Estimates and intervals of all effects from the log rates of the cells.

    `fitted` holds for each exercise (`name`) the outcome expected of a row in each cell (`means`)
    and each cell's share of the exercise's information (p0, p1, ...).  A row's residual moves a
    cell's rate by the row's distance from the exercise's average one.  Scores are summed by
    participant before they are squared, which allows for dependence within a participant."""
    names, k = effects(design), len(design.cells)
    joined = rows.join(fitted, F.col("problem_name").eqNullSafe(F.col("name")))
    one, mean = F.col("participant_id").isNull(), F.get("means", F.col("cell_order").cast("int"))
    residual = F.when(one, F.col("alone") - mean).otherwise(F.col("y") - F.col("n") * mean)
    moved = [f"u{i}" for i in range(1, k)]
    scores = joined.withColumn("residual", residual).groupBy(
        "participant_id", F.when(one, F.struct("problem_name", "cell_order", "alone")).alias("row")).agg(
        F.max(F.when(one, F.col("n")).otherwise(1)).alias("copies"),
        *[F.sum(F.col("residual") * ((F.col("cell_order") == i).cast("double") - F.col(f"p{i}"))).alias(f"u{i}") for i in range(1, k)])
    sums, matrix = _products(scores, moved, F.col("copies"))
    spread = matrix(scores.agg(*sums).first())

    # A cell's log rate is the sum of the effects whose letters are all on in it.
    holds = np.array([[set(e) <= set(c) for e in names] for c in design.cells[1:]], float)
    to_effects = np.linalg.inv(holds)
    inverse = to_effects @ np.linalg.inv(information)
    errors = np.sqrt(np.diag(inverse @ spread @ inverse.T))
    out = [(e, b, np.exp(b), s, np.exp(b - Z95 * s), np.exp(b + Z95 * s)) for e, b, s in zip(names, to_effects @ rates[1:], errors)]
    return rows.sparkSession.createDataFrame([(e, *map(float, values)) for e, *values in out], _effect_schema(ratio))


def _effect_schema(ratio: str) -> str:
    return f"effect string, estimate double, {ratio} double, std_error double, ci_low double, ci_high double"


def _no_effects(spark: SparkSession, ratio: str, design: Design) -> DataFrame:
    return spark.createDataFrame([(e, *[None] * 5) for e in effects(design)], _effect_schema(ratio))


def attempts_factor_model(sessions: DataFrame, work_dir: str, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Poisson regression of attempts on the factors, their interactions and the exercise.

    Over attempted rows, with a log link and one constant per problem_name.  Standard errors
    allow for dependence between the rows of one participant (rows without a participant
    stand alone).  One row per effect; every figure is NULL when the rows do not determine
    all effects, which takes every cell, linked through exercises that cells share.

    Each exercise's constant has a closed form given the cells' rates, so a step of the fit
    is one small aggregation over a table of exercises stored under work_dir.
    """
    k = len(design.cells)
    rows, exercises = _reduce_rows(sessions, F.col("attempts"), work_dir, k)
    links = _links(exercises, k, lambda i: F.col(f"n{i}") > 0, lambda j: F.col(f"n{j}") > 0)
    if not links.diagonal().all() or not _connected(links):
        return _no_effects(sessions.sparkSession, "rate_ratio", design)
    totals = exercises.agg(*[F.sum(f"{c}{i}") for c in "ny" for i in range(k)]).first()
    n, y = np.array(totals[:k], float), np.array(totals[k:], float)
    shares = [f"p{i}" for i in range(k)]

    def weights(rates: np.ndarray) -> tuple[list[Column], Column]:
        each = [F.col(f"n{i}") * float(np.exp(r)) for i, r in enumerate(rates)]
        return each, sum(each[1:], each[0])

    def evaluate(rates: np.ndarray) -> Evaluation:
        each, total = weights(rates)
        df = exercises.select("y", total.alias("total"), *[(w / total).alias(p) for w, p in zip(each, shares)])
        sums, matrix = _products(df, shares, F.col("y"))
        row = df.agg(F.sum(F.col("y") * F.log("total")), *[F.sum(F.col("y") * F.col(p)) for p in shares], *sums).first()
        expected = np.array(row[1:k + 1])
        return float(y @ rates - row[0]), (y - expected)[1:], (np.diag(expected) - matrix(row[k + 1:]))[1:, 1:]

    start = np.log(y / n)
    rates, information = maximize(evaluate, start - start[0])
    each, total = weights(rates)
    means = F.array(*[F.col("y") / total * float(np.exp(r)) for r in rates])
    fitted = exercises.select(F.col("problem_name").alias("name"), means.alias("means"), *[(w / total).alias(p) for w, p in zip(each, shares)])
    return _effect_rows(rows, fitted, rates, information, "rate_ratio", design)


def solve_factor_model(sessions: DataFrame, work_dir: str, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Logistic regression of solving on the factors, their interactions and the exercise.

    Over attempted rows, with one constant per problem_name; exercises that everyone or nobody
    solved say nothing about the effects.  Standard errors are those of attempts_factor_model.
    One row per effect; every figure is NULL when the likelihood has no single finite maximum.
    It has one if steps from a cell where someone solved an exercise to one where someone
    didn't solve the same exercise lead from every cell to every other.

    Each exercise's constant is found by bisection given the cells' log odds, within the one
    aggregation over stored exercises that a step of the fit takes.
    """
    k = len(design.cells)
    rows, exercises = _reduce_rows(sessions, F.col("solved"), work_dir, k)
    if not _connected(_links(exercises, k, lambda i: F.col(f"y{i}") > 0, lambda j: F.col(f"n{j}") > F.col(f"y{j}"))):
        return _no_effects(sessions.sparkSession, "odds_ratio", design)
    size = sum(F.col(f"n{i}") for i in range(k))
    exercises = exercises.withColumn("logit", F.log(F.col("y") / (size - F.col("y")))).where((F.col("y") > 0) & (F.col("y") < size))
    spreads = [f"w{i}" for i in range(k)]

    def chances(rates: np.ndarray) -> DataFrame:
        """The exercises with their constant, and each cell's chance c0, c1, ... and information w0, w1, ..."""
        def chance(constant: Column, i: int) -> Column:
            return 1 / (1 + F.exp(-(constant + float(rates[i]))))

        def halve(range_: Column, _: Column) -> Column:
            middle = (range_["low"] + range_["high"]) / 2
            enough = sum(F.col(f"n{i}") * chance(middle, i) for i in range(k)) >= F.col("y")
            return F.struct(F.when(enough, range_["low"]).otherwise(middle).alias("low"), F.when(enough, middle).otherwise(range_["high"]).alias("high"))

        around = F.struct((F.col("logit") - float(rates.max())).alias("low"), (F.col("logit") - float(rates.min())).alias("high"))
        df = exercises.withColumn("constant", F.aggregate(F.sequence(F.lit(1), F.lit(60)), around, halve)["high"])
        df = df.withColumns({f"c{i}": chance(F.col("constant"), i) for i in range(k)})
        return df.withColumns({w: F.col(f"n{i}") * F.col(f"c{i}") * (1 - F.col(f"c{i}")) for i, w in enumerate(spreads)})

    total = sum(F.col(w) for w in spreads)

    def evaluate(rates: np.ndarray) -> Evaluation:
        df = chances(rates)
        value = sum(F.col(f"y{i}") * F.log(f"c{i}") + (F.col(f"n{i}") - F.col(f"y{i}")) * F.log(1 - F.col(f"c{i}")) for i in range(k))
        sums, matrix = _products(df, spreads, 1 / total)
        row = df.agg(F.sum(value), *[F.sum(F.col(f"y{i}") - F.col(f"n{i}") * F.col(f"c{i}")) for i in range(k)],
                     *[F.sum(w) for w in spreads], *sums).first()
        return float(row[0]), np.array(row[2:k + 1]), (np.diag(row[k + 1:2 * k + 1]) - matrix(row[2 * k + 1:]))[1:, 1:]

    rates, information = maximize(evaluate, np.zeros(k))
    fitted = chances(rates).select(F.col("problem_name").alias("name"), F.array(*[f"c{i}" for i in range(k)]).alias("means"),
                                   *[(F.col(w) / total).alias(f"p{i}") for i, w in enumerate(spreads)])
    return _effect_rows(rows, fitted, rates, information, "odds_ratio", design)

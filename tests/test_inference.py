"""Significance tests and the count model against direct computations on small rows."""

import numpy as np
import pytest

from factorlab.design import DEFAULT_DESIGN
from factorlab.functions.probability import f_tail, studentized_range_tail
from factorlab.plans import inference

CELLS = DEFAULT_DESIGN.cells
EFFECTS = ["O", "C", "E", "OC", "OE", "CE", "OCE"]
SESSION = ("participant_id long, problem_name string, hide_tests boolean, show_tries boolean, try_timer boolean, "
           "attempts long, solved boolean, cell string, cell_order int")


def sessions(spark, rows):
    """Clean sessions from (participant, exercise, cell, attempts, solved)."""
    return spark.createDataFrame([(p, x, "O" in c, "C" in c, "E" in c, a, s, c, CELLS.index(c)) for p, x, c, a, s in rows], SESSION)


def test_tails_match_published_tables():
    # 5% points of F(1, df) and of the studentized range.
    for df, f in {1: 161.4476, 10: 4.964603, 120: 3.920124}.items():
        assert f_tail(f, df) == pytest.approx(0.05, abs=1e-6)
    for (k, df), q in {(2, 1): 17.97, (3, 10): 3.877, (8, 20): 4.768, (8, 120): 4.363, (8, 10**6): 4.286}.items():
        assert studentized_range_tail(q, k, df) == pytest.approx(0.05, abs=1e-4)
    assert f_tail(0.0, 7) == 1 and studentized_range_tail(0.0, 4, 7) == pytest.approx(1)
    # With two groups the range test is the t test.
    assert studentized_range_tail(3.0, 2, 9) == pytest.approx(f_tail(4.5, 9), abs=1e-8)


def test_anova_against_the_regression_on_coded_factors(spark):
    rng = np.random.default_rng(3)
    rows = [(c, i, float(rng.integers(0, 41)) * 2.5) for i, c in enumerate(CELLS) for _ in range(2 + i % 3)]
    survey = spark.createDataFrame(rows, "cell string, cell_order int, sus double")
    got = {r.effect: r for r in inference.sus_factorial_anova(survey).collect()}
    assert list(got) == EFFECTS
    sign = {e: np.array([np.prod([1 if l in c else -1 for l in e]) for c, _, _ in rows]) for e in EFFECTS}
    x, y = np.column_stack([np.ones(len(rows)), *sign.values()]), np.array([r[2] for r in rows])

    def residual(columns):
        return float(((y - columns @ np.linalg.lstsq(columns, y, rcond=None)[0]) ** 2).sum())

    full, coefficients = residual(x), np.linalg.lstsq(x, y, rcond=None)[0]
    for i, e in enumerate(EFFECTS, 1):
        r = got[e]
        assert r.estimate == pytest.approx(2 * coefficients[i]) and r.residual_df == len(rows) - 8
        assert r.sum_squares == pytest.approx(residual(np.delete(x, i, axis=1)) - full)
        assert r.residual_ms == pytest.approx(full / (len(rows) - 8)) and r.f == pytest.approx(r.sum_squares / r.residual_ms)
        assert r.p_value == pytest.approx(f_tail(r.f, r.residual_df))


@pytest.mark.parametrize("rows", [[], [("---", 0, 50.0)] * 9, [(c, i, 0.1 * i) for i, c in enumerate(CELLS)] * 3])
def test_anova_without_variation_or_cells_is_null(spark, rows):
    survey = spark.createDataFrame(rows, "cell string, cell_order int, sus double")
    got = [tuple(r) for r in inference.sus_factorial_anova(survey).collect()]
    assert got == [(e, *[None] * 6) for e in EFFECTS]


def test_tukey_by_hand(spark):
    # Ratios: control 1/2 and 1/4, O 1/1 and 0/2 (a third row without attempts only votes), E 1/2.
    rows = [(1, "x", "---", 2, True), (2, "x", "---", 3, True), (2, "y", "---", 1, False), (3, "x", "O--", 1, True),
            (4, "x", "O--", 2, False), (4, "y", "O--", 0, True), (5, "x", "--E", 2, True), (6, "x", "-C-", 0, True), (None, "x", "OCE", 1, True)]
    got = {(r.cell_a, r.cell_b): r for r in inference.treatment_tukey(sessions(spark, rows)).collect()}
    assert set(got) == {("---", "O--"), ("---", "--E"), ("O--", "--E")}
    r = got["---", "O--"]
    m = (2 * 0.125**2 + 2 * 0.5**2) / 2
    assert (r.n_a, r.n_b, r.mean_a, r.mean_b, r.difference, r.best_cell) == (2, 2, 0.375, 0.5, 0.125, "O--")
    assert r.q == pytest.approx(0.125 / np.sqrt(m / 2)) and r.p_value == pytest.approx(studentized_range_tail(r.q, 3, 2))
    equal = sessions(spark, [(i, "x", c, 3, True) for i, c in enumerate(["---", "---", "---", "OC-", "OC-"])])
    (only,) = inference.treatment_tukey(equal).collect()
    assert (only.q, only.p_value, only.best_cell) == (None, None, "---")
    assert inference.treatment_tukey(sessions(spark, [])).collect() == []


def test_factor_model_against_a_dense_fit(spark, scratch_dir):
    rng = np.random.default_rng(5)
    rows = [(None if i % 23 == 0 else int(rng.integers(40)), None if i % 17 == 0 else f"x{rng.integers(4)}",
             CELLS[rng.integers(8)], int(1 + rng.poisson(2 + i % 3)), True) for i in range(400)]
    got = {r.effect: r for r in inference.attempts_factor_model(sessions(spark, rows + [(1, "x0", "---", 0, True)]), scratch_dir).collect()}

    exercises = sorted({str(r[1]) for r in rows})
    x = np.array([[set(e) <= set(c) for e in EFFECTS] + [str(name) == other for other in exercises] for _, name, c, _, _ in rows], float)
    y, b = np.array([r[3] for r in rows], float), np.zeros(len(EFFECTS) + len(exercises))
    b[len(EFFECTS):] = np.log(y.mean())
    for _ in range(30):
        mu = np.exp(x @ b)
        b += np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (y - mu))
    scores = {}
    for i, (r, score) in enumerate(zip(rows, x * (y - mu)[:, None])):
        key = ("row", i) if r[0] is None else r[0]
        scores[key] = scores.get(key, 0) + score
    inverse, s = np.linalg.inv(x.T @ (x * mu[:, None])), np.array(list(scores.values()))
    errors = np.sqrt(np.diag(inverse @ s.T @ s @ inverse))
    assert list(got) == EFFECTS
    for i, e in enumerate(EFFECTS):
        r = got[e]
        assert r.estimate == pytest.approx(b[i], abs=1e-8) and r.std_error == pytest.approx(errors[i], rel=1e-7)
        assert r.rate_ratio == pytest.approx(np.exp(b[i])) and r.ci_high == pytest.approx(np.exp(b[i] + 1.96 * errors[i]))


def test_factor_model_needs_linked_cells(spark, scratch_dir):
    apart = [(i, "a" if i < 4 else "b", c, 2 + i, True) for i, c in enumerate(CELLS)]
    for name, rows in {"empty": [], "one": apart[:1], "apart": apart}.items():
        got = inference.attempts_factor_model(sessions(spark, rows), f"{scratch_dir}/{name}").collect()
        assert [tuple(r) for r in got] == [(e, *[None] * 5) for e in EFFECTS]


def test_solve_model_against_a_dense_fit(spark, scratch_dir):
    rng = np.random.default_rng(8)
    rows = [(None if i % 23 == 0 else int(rng.integers(40)), None if i % 17 == 0 else f"x{rng.integers(4)}",
             CELLS[rng.integers(8)], 1 + i % 3, bool(rng.random() < 0.4 + i % 3 / 8)) for i in range(500)]
    silent = [(5, "always", "O--", 1, True), (6, "always", "---", 1, True), (7, "never", "OCE", 2, False), (1, "x0", "---", 0, True)]
    got = {r.effect: r for r in inference.solve_factor_model(sessions(spark, rows + silent), scratch_dir).collect()}

    exercises = sorted({str(r[1]) for r in rows})
    x = np.array([[set(e) <= set(c) for e in EFFECTS] + [str(name) == other for other in exercises] for _, name, c, _, _ in rows], float)
    y, b = np.array([r[4] for r in rows], float), np.zeros(len(EFFECTS) + len(exercises))
    for _ in range(30):
        mu = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (mu * (1 - mu))[:, None])
        b += np.linalg.solve(information, x.T @ (y - mu))
    scores = {}
    for i, (r, score) in enumerate(zip(rows, x * (y - mu)[:, None])):
        key = ("row", i) if r[0] is None else r[0]
        scores[key] = scores.get(key, 0) + score
    inverse, s = np.linalg.inv(information), np.array(list(scores.values()))
    errors = np.sqrt(np.diag(inverse @ s.T @ s @ inverse))
    assert list(got) == EFFECTS
    for i, e in enumerate(EFFECTS):
        r = got[e]
        assert r.estimate == pytest.approx(b[i], abs=1e-8) and r.std_error == pytest.approx(errors[i], rel=1e-7)
        assert r.odds_ratio == pytest.approx(np.exp(b[i])) and r.ci_low == pytest.approx(np.exp(b[i] - 1.96 * errors[i]))


def test_solve_model_without_a_finite_maximum(spark, scratch_dir):
    mixed = [(i, "a", c, 1, solved) for i, c in enumerate(CELLS) for solved in (True, False)]
    # In the last cell everyone solves the exercise, so the likelihood rises for ever.
    for name, rows in {"empty": [], "cell missing": mixed[:-2], "separated": mixed[:-1]}.items():
        got = inference.solve_factor_model(sessions(spark, rows), f"{scratch_dir}/{name}").collect()
        assert [tuple(r) for r in got] == [(e, *[None] * 5) for e in EFFECTS]
    assert all(abs(r.estimate) < 1e-9 for r in inference.solve_factor_model(sessions(spark, mixed), f"{scratch_dir}/equal").collect())

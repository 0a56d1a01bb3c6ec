"""Exercise difficulty and the sources of variation against direct computations on small rows."""

import numpy as np
import pytest

from factorlab.design import DEFAULT_DESIGN
from factorlab.plans.difficulty import attempts_variance_shares, difficulties, exercise_difficulty

CELLS = DEFAULT_DESIGN.cells


def sessions(spark, rows):
    """Clean sessions from (participant, exercise, cell number, attempts, solved)."""
    return spark.createDataFrame(rows, "participant_id long, problem_name string, cell_order int, attempts long, solved boolean").repartition(3)


def test_two_exercises_differ_by_the_log_of_their_wins():
    got = difficulties({("a", "b"): 6, ("b", "a"): 2})
    assert got == pytest.approx({"a": -np.log(3) / 2, "b": np.log(3) / 2})


def test_only_the_largest_linked_group_is_compared():
    both = lambda *pairs: {p: n + 1 for n, (a, b) in enumerate(pairs) for p in ((a, b), (b, a))}
    assert set(difficulties(both(("c", "d"), ("a", "b")) | {("a", "c"): 5})) == {"a", "b"}, "one way is no link"
    assert set(difficulties(both(("a", "b"), ("c", "d"), ("d", "e")))) == {"c", "d", "e"}
    ring = {("p", "q"): 1, ("q", "r"): 1, ("r", "p"): 1}
    assert difficulties(ring) == pytest.approx({"p": 0, "q": 0, "r": 0}, abs=1e-9)
    assert difficulties({("a", "b"): 3}) == {} == difficulties({})


def test_difficulties_maximise_the_likelihood(spark, scratch_dir):
    rng = np.random.default_rng(5)
    hard = {f"x{i}": i / 2 for i in range(6)}
    rows = [(p, x, 0, int(rng.integers(0, 3)), bool(rng.random() < 1 / (1 + np.exp(d - p % 4)))) for p in range(60) for x, d in hard.items() if rng.random() < 0.8]
    rows += [(1, "never solved", 0, 2, False), (None, "x0", 0, 1, True), (2, None, 0, 1, True)]
    got = {r.problem_name: r for r in exercise_difficulty(sessions(spark, rows + rows[:50]), scratch_dir).collect()}
    solved = {}
    for p, x, _, attempts, s in rows:
        if attempts and p is not None and x:
            solved[p, x] = solved.get((p, x), False) or s
    assert {x: (r.tried, r.solved) for x, r in got.items()} == {
        x: (sum(y == x for _, y in solved), sum(s for (_, y), s in solved.items() if y == x)) for _, x in solved}
    assert got["never solved"].difficulty is None
    d = {x: got[x].difficulty for x in hard}
    assert sum(d.values()) == pytest.approx(0, abs=1e-9)
    slope = dict.fromkeys(d, 0.0)
    for (p, i), s in solved.items():
        for j in d:
            if i in d and s and solved.get((p, j)) is False:
                miss = 1 / (1 + np.exp(d[j] - d[i]))
                slope[j] += miss
                slope[i] -= miss
    assert list(slope.values()) == pytest.approx([0] * len(d), abs=1e-7)


def by_regression(rows):
    """Squared residuals by plain least squares with a column for every constant."""
    rows = [r for r in rows if r[3] > 0 and r[0] is not None]
    y, x, out = np.array([r[3] for r in rows], float), np.ones((len(rows), 1)), []
    for part in (None, 2, 1, 0):
        if part is not None:
            x = np.column_stack([x, *[[float(r[part] == v) for r in rows] for v in {r[part] for r in rows}]])
        out.append(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum())
    return [*(np.array(out[:-1]) - out[1:]), out[-1]], out[0]


def test_variance_shares_match_plain_regression(spark, scratch_dir):
    rng = np.random.default_rng(6)
    rows = [(p, x, (p + (rng.random() < 0.1)) % 8, int(rng.integers(0, 9)) + p % 3 + i, True)
            for p in range(40) for i, x in enumerate(["a", "b", None, "", "ñ"]) for _ in range(rng.integers(0, 3))]
    rows = [(p, x, int(c), a, s) for p, x, c, a, s in rows] + [(None, "a", 0, 500, True), (99, "alone", 3, 700, True)]
    got = attempts_variance_shares(sessions(spark, rows), scratch_dir).collect()
    squares, total = by_regression(rows)
    assert [r.source for r in got] == ["treatment", "exercise", "participant", "rest"]
    assert [r.sum_squares for r in got] == pytest.approx(squares, rel=1e-8)
    assert [r.share for r in got] == pytest.approx([s / total for s in squares], rel=1e-8)


@pytest.mark.parametrize("rows", [[], [(p, "a", p, 4, True) for p in range(5)]])
def test_attempts_that_do_not_vary_have_no_shares(spark, scratch_dir, rows):
    got = attempts_variance_shares(sessions(spark, rows), scratch_dir).collect()
    assert [(r.sum_squares, r.share) for r in got] == [(0, None)] * 4
    assert exercise_difficulty(sessions(spark, rows), f"{scratch_dir}/d").where("difficulty is not null").count() == 0

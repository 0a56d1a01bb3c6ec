"""Order statistics against brute force, approximate answers within their error
bounds, and plan shapes (no Python UDFs, pruned scans)."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.operators.stats import box_stats, kernel_density, value_counts
from factorlab.plans import jobs
from factorlab.plans.distributions import attempts_quartiles_approx
from factorlab.plans.overview import cell_participants, participants_by_cell_approx
from factorlab.storage import write_table


def _values(seed=3):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 400}[g]
        for _ in range(n):
            rows.append((g, float(rnd.choice([1, 1, 2, 2, 3, 4, 5, 9, 40]) + rnd.choice([0, 0.5]))))
    return rows


def test_box_stats_match_numpy(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_stats(value_counts(df, ["g"], "v"), ["g"], "v").collect()}
    for g in ("a", "b", "c"):
        v = np.array([x for k, x in rows if k == g])
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.outliers == int(((v < lo) | (v > hi)).sum())
        assert r.mean == pytest.approx(v.mean())
        assert (r.sd is None) if len(v) == 1 else r.sd == pytest.approx(v.std(ddof=1))


def test_density_matches_direct_sum(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = kernel_density(value_counts(df, ["g"], "v"), ["g"], "v").collect()
    assert {r.g for r in got} == {"b", "c"} or {r.g for r in got} == {"c"}
    v = np.array([x for k, x in rows if k == "c"])
    q1, q3 = np.percentile(v, [25, 75])
    s = v.std(ddof=1)
    spread = min(s, (q3 - q1) / 1.349) if q3 > q1 else s
    h = 1.059 * spread * len(v) ** -0.2
    grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 50)
    dens = [np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi)) for x in grid]
    mine = sorted((r.point, r.x, r.density, r.bandwidth) for r in got if r.g == "c")
    assert len(mine) == 50
    for (p, x, d, bw), gx, gd in zip(mine, grid, dens):
        assert x == pytest.approx(gx) and d == pytest.approx(gd) and bw == pytest.approx(h)


def test_approximate_answers_within_bounds(spark, test_data_root):
    data_dir = os.path.join(test_data_root, "sf0.01")
    s = jobs.sessions_table(spark, data_dir).cache()
    d = s.where("attempts > 0")
    approx = {(r.grain, r.group_value): r for r in attempts_quartiles_approx(s).collect()}
    for grain in ("cell", "problem_name"):
        exact = d.where(F.col(grain).isNotNull()).groupBy(grain).agg(F.sort_array(F.collect_list("attempts")).alias("v"))
        for row in exact.collect():
            vals = row.v
            n = len(vals)
            r = approx[(grain, row[grain])]
            assert r.n == n
            for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                assert got in vals
                lo, hi = vals.index(got), n - 1 - vals[::-1].index(got)
                target = p * n
                assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    exact = {r.cell: r.c for r in s.groupBy("cell").agg(F.count_distinct("participant_id").alias("c")).collect()}
    exact["*"] = s.select(F.count_distinct("participant_id")).first()[0]
    for r in participants_by_cell_approx(s).collect():
        true = exact[r.cell]
        bound = 0.05 if true >= 1000 else 0.10
        assert abs(r.participants - true) <= bound * true


PLAN_QUERIES = ["attempts_by_cell", "sus_by_cell", "attempts_vs_sus", "attempts_by_problem", "participant_profile",
                "sus_density", "attempts_quartiles_approx", "sample_sizes"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, test_data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(test_data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    if "judge_sessions" in optimized or "logged_at" in optimized:
        assert "logged_at" not in plan or name == "sessions_load"


def test_browser_dates_and_response_timing(spark):
    from factorlab.plans.cohorts import browser_timestamp, response_timing
    rows = [
        ("---", 0, "Fri Jun 05 2026 00:02:24 GMT+0000 (Coordinated Universal Time)",
         "Fri Jun 05 2026 00:04:42 GMT+0000 (Coordinated Universal Time)"),
        ("---", 0, "Fri Jun 05 2026 08:12:19 GMT-0600 (hora estándar central)",
         "Fri Jun 05 2026 14:16:19 GMT+0000 (Coordinated Universal Time)"),
        ("---", 0, "Fri Jun 05 2026 08:12:19 GMT-0600 (hora estándar central)",
         "Fri Jun 05 2026 08:16:50 GMT+0000 (Coordinated Universal Time)"),
        ("---", 0, "Fri Jun 05 2026 08:12:19 GMT+0000 (Coordinated Universal Time)", None),
        ("O--", 1, "not a date", "Fri Jun 05 2026 08:16:50 GMT+0000 (x)"),
    ]
    df = spark.createDataFrame(rows, "cell string, cell_order int, entry_time string, submit_time string")
    stamps = [r[0] for r in df.select(browser_timestamp("entry_time").cast("string")).collect()]
    assert stamps[:2] == ["2026-06-05 00:02:24", "2026-06-05 14:12:19"] and stamps[4] is None
    got = {r.cell: r for r in response_timing(df).collect()}
    a = got["---"]
    assert (a.responses, a.timed, a.inconsistent) == (4, 2, 1)
    assert a.mean_minutes == pytest.approx((2.3 + 4.0) / 2)
    assert a.median_minutes in (2.3, 4.0) and a.p90_minutes == 4.0
    assert (got["O--"].timed, got["O--"].mean_minutes) == (0, None)


def test_attempts_by_section_matches_row_level(spark):
    from factorlab.plans.cohorts import attempts_by_section
    rows = [(1000007, "---", 0, a) for a in (1, 2, 2, 3, 9, 1, 1)] + [(1, "---", 0, 4), (1, "O--", 1, 2),
                                                                     (2, "---", 0, 5), (3, "OCE", 7, 0),
                                                                     (None, "---", 0, 7)]
    s = spark.createDataFrame(rows, "participant_id bigint, cell string, cell_order int, attempts bigint")
    roster = spark.createDataFrame([(1, "01"), (2, "02"), (3, "01")], "participant_id bigint, section string")
    got = {(r.section, r.cell): r for r in attempts_by_section(s, roster).collect()}
    assert set(got) == {(None, "---"), ("01", "---"), ("01", "O--"), ("02", "---")}
    # The unenrolled demo account and the row without a participant share section
    # NULL: the row is kept in n, but only the known participant is counted.
    demo = got[(None, "---")]
    v = np.array([1, 2, 2, 3, 9, 1, 1, 7], dtype=float)
    assert (demo.participants, demo.n) == (1, 8)
    assert demo.mean_attempts == pytest.approx(v.mean())
    assert demo.ci95 == pytest.approx(1.96 * v.std(ddof=1) / math.sqrt(8))
    assert (got[("01", "O--")].n, got[("01", "O--")].ci95) == (1, 0.0)
    assert sum(r.n for r in got.values()) == len([r for r in rows if r[3] > 0])


def test_attempts_by_cohort_ranks_within_each_cohort(spark):
    from factorlab.plans.cohorts import attempts_by_cohort
    rows = [(1, "---", 0, 3), (1, "---", 0, 5), (2, "O--", 1, 4), (3, "-C-", 2, 4), (3, "-C-", 2, 0),
            (4, "OCE", 7, 2), (4, "---", 0, 6), (5, "O--", 1, 1), (None, "O--", 1, 9), (6, "---", 0, 2)]
    s = spark.createDataFrame(rows, "participant_id bigint, cell string, cell_order int, attempts bigint")
    roster = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (7, 3)],
                                   "participant_id bigint, cohort int")
    got = {(r.cohort, r.cell): r for r in attempts_by_cohort(s, roster).collect()}
    assert set(got) == {(1, "---"), (1, "O--"), (1, "-C-"), (2, "OCE"), (2, "---"), (2, "O--"),
                        (None, "O--"), (None, "---")}
    # Cohort 1: O-- and -C- tie at 4.0 and keep cell order; the control (4.0 too) comes first.
    assert [got[(1, c)].position for c in ("---", "O--", "-C-")] == [1, 2, 3]
    assert {got[(1, c)].control_mean for c in ("---", "O--", "-C-")} == {4.0}
    assert got[(1, "---")].ci95 == pytest.approx(1.96 * np.std([3.0, 5.0], ddof=1) / math.sqrt(2))
    assert [got[(2, c)].position for c in ("O--", "OCE", "---")] == [1, 2, 3]
    assert got[(2, "OCE")].control_mean == 6.0
    # Participant 6 is not enrolled and one row has no participant: both form cohort NULL,
    # which has its own control mean; cohort 3 has no sessions and no rows.
    assert (got[(None, "O--")].participants, got[(None, "O--")].n) == (0, 1)
    assert got[(None, "O--")].control_mean == 2.0
    assert sum(r.n for r in got.values()) == len([r for r in rows if r[3] > 0])


def test_attempts_by_week_splits_on_monday_in_utc(spark):
    import datetime as dt
    from factorlab.plans.cohorts import attempts_by_week
    utc = dt.timezone.utc
    sunday = dt.datetime(2026, 3, 8, 23, 59, 59, tzinfo=utc)
    monday = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=utc)
    rows = [(1, "---", 0, 2, sunday), (1, "---", 0, 4, sunday), (2, "O--", 1, 1, sunday),
            (1, "---", 0, 6, monday), (3, "O--", 1, 3, monday), (None, "O--", 1, 5, monday),
            (4, "---", 0, 7, None), (4, "---", 0, 0, monday)]
    s = spark.createDataFrame(rows, "participant_id bigint, cell string, cell_order int, attempts bigint, "
                                    "logged_at timestamp")
    got = {(r.week, r.cell): r for r in attempts_by_week(s).collect()}
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    assert set(got) == {(first, "---"), (first, "O--"), (second, "---"), (second, "O--"), (None, "---")}
    # Week of 2 March: O-- (1.0) ranks before the control (3.0).
    assert [got[(first, c)].position for c in ("O--", "---")] == [1, 2]
    assert got[(first, "---")].ci95 == pytest.approx(1.96 * np.std([2.0, 4.0], ddof=1) / math.sqrt(2))
    assert got[(first, "O--")].control_mean == 3.0
    # Week of 9 March: the row without a participant counts in n but not in participants.
    assert (got[(second, "O--")].participants, got[(second, "O--")].n) == (1, 2)
    assert got[(second, "O--")].mean_attempts == 4.0
    assert [got[(second, c)].position for c in ("O--", "---")] == [1, 2]
    assert (got[(None, "---")].n, got[(None, "---")].control_mean) == (1, 7.0)
    assert sum(r.n for r in got.values()) == len([r for r in rows if r[3] > 0])


@pytest.mark.parametrize("name", ["attempts_vs_sus", "effort_vs_sus_line", "sus_trend_panels", "participant_profile", "sample_sizes"])
def test_participant_analyses_read_the_sessions_once(spark, test_data_root, name):
    """The one reading stores a row per participant; what follows starts from that table."""
    found = getattr(jobs, name)(spark, os.path.join(test_data_root, "sf0.001"))
    assert found.inputFiles() and not any("judge_sessions" in f for f in found.inputFiles())


def test_plans_avoid_row_copies_cross_joins_and_repeated_scans(spark, test_data_root):
    from factorlab.plans.cells import cell_measures
    data_dir = os.path.join(test_data_root, "sf0.001")
    # Per-cell measures count distinct participants twice; they must not copy every
    # session row per distinct expression (an Expand over the fact table).
    measures = cell_measures(jobs.sessions_table(spark, data_dir, names=False))
    assert "Expand" not in measures._jdf.queryExecution().optimizedPlan().toString()
    # Assignment expands participants into topics without a product join.
    assigned = jobs.balanced_assignment_job(spark, data_dir)
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # Sample sizes read the session table once, for the counts by cell and participant that are stored.
    def session_scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("judge_sessions.parquet")

    assert session_scans(cell_participants(jobs.sessions_table(spark, data_dir, names=False))) == 1
    assert session_scans(jobs.sample_sizes(spark, data_dir)) == 0


def test_tables_of_participants_are_never_gathered_on_the_driver(spark, scratch_dir):
    from factorlab.plans import participants
    from factorlab.sources.survey import load_survey
    items = {f"q{i}": "3" for i in range(1, 11)}
    raw = spark.createDataFrame([{"user": 1} | items, {"user": 2} | items])
    people = spark.createDataFrame([(1, True, False, False, "H", 1, 2.0, 1, 2.0)], (
        "participant_id long, hide_tests boolean, show_tries boolean, try_timer boolean, cell string, cell_order int, "
        "mean_attempts double, solved_n long, attempts_per_solve double"))
    people = write_table(people, f"{scratch_dir}/people")
    u = load_survey(raw, None, treatment=people)
    for df in (u, participants.attempts_points(None, u, people), participants.sus_trend_panels(None, u, people)):
        assert df.count()
        joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "participant_id" in line and "Join" in line]
        assert joins and not any("Broadcast" in line for line in joins)

"""A small hand-checked study with dirty rows: every analysis on it is compared
with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from factorlab.plans import cells, distributions, overview, participants, survey
from factorlab.sources.sessions import clean_sessions
from factorlab.sources.survey import load_survey

# Made-up sessions export: fractional and junk attempts, a "y" that means false,
# an outlier, a participant who solves nothing and one who attempts nothing.
SESSIONS = """user,problem,hide_tests,show_tries,try_timer,attempts,solved
1,sum-two,false,false,false,2,true
1,loop_10x,false,false,false,4,TRUE
1,max-list,false,false,false,0,false
2,sum-two,no,0,f,3.7,yes
2,loop_10x,no,0,f,30,y
3,sum-two,true,false,false,1,t
3,loop_10x,true,false,false,3,1
3,max-list,true,false,false,abc,true
4,sum-two,true,true,true,5,false
5,sum-two,true,false,false,2,true
5,max-list,false,false,false,1,true
6,max-list,false,true,false,,
"""

# Made-up questionnaire: an incomplete answer (x), a repeated respondent and one
# respondent (9) without sessions.
SURVEY = """user,q1,q2,q3,q4,q5,q6,q7,q8,q9,q10
1,5,1,5,1,5,1,5,1,5,1
2,3,3,3,3,3,3,3,3,3,3
2,3,3,3,x,3,3,3,3,3,3
3,4,2,4,2,4,2,4,2,4,2
3,4,2,4,2,4,2,4,2,4,3
4,2,4,2,4,2,4,2,4,2,4
5,5,2,5,2,5,2,5,2,5,2
6,1,5,1,5,1,5,1,5,1,5
9,5,1,5,1,5,1,5,1,5,1
"""


def _frame(spark, text):
    lines = text.strip().splitlines()
    header = lines[0].split(",")
    rows = [tuple(v if v != "" else "" for v in line.split(",")) for line in lines[1:]]
    rows = [r + ("",) * (len(header) - len(r)) for r in rows]
    return spark.createDataFrame(rows, ", ".join(f"{h} string" for h in header))


@pytest.fixture(scope="module")
def study(spark):
    s = clean_sessions(_frame(spark, SESSIONS).withColumn("user", F.col("user").cast("bigint"))).cache()
    u = load_survey(_frame(spark, SURVEY).withColumn("user", F.col("user").cast("bigint")), s).cache()
    return s, u


def _by(df, key="cell"):
    return {r[key]: r for r in df.collect()}


def test_survey_scores_and_cells(study):
    _, u = study
    got = sorted((r.participant_id, r.cell, r.sus) for r in u.collect())
    assert got == [(1, "---", 100.0), (2, "---", 50.0), (3, "O--", 72.5), (3, "O--", 75.0), (4, "OCE", 25.0),
                   (5, "---", 87.5), (6, "-C-", 0.0)]


def test_overview(study):
    r = overview.study_overview(*study).collect()[0]
    assert (r.participants, r.attempted_rows, r.responses) == (6, 9, 7)
    assert r.mean_sus == pytest.approx(58.571429, abs=1e-6)


def test_participants_and_attempts_by_cell(study):
    s, _ = study
    p = _by(cells.participants_by_cell(s))
    assert {k: v.participants for k, v in p.items()} == {"---": 3, "O--": 2, "-C-": 1, "OCE": 1}
    a = _by(cells.attempts_by_cell(s))
    assert set(a) == {"---", "O--", "OCE"}
    assert (a["---"].n, a["---"].mean_attempts) == (5, 8.0)
    assert a["---"].ci95 == pytest.approx(10.824454, abs=1e-6)
    assert (a["O--"].n, a["O--"].mean_attempts) == (3, 2.0)
    assert a["O--"].ci95 == pytest.approx(1.131607, abs=1e-6)
    assert (a["OCE"].n, a["OCE"].mean_attempts, a["OCE"].ci95) == (1, 5.0, 0.0)
    assert [a[c].position for c in ("O--", "OCE", "---")] == [1, 2, 3]
    assert all(r.control_mean == 8.0 for r in a.values())


def test_box_statistics(study):
    s, _ = study
    b = _by(distributions.attempts_distribution(s))
    assert (b["---"].q1, b["---"].median, b["---"].q3) == (2.0, 3.0, 4.0)
    assert (b["---"].lower_whisker, b["---"].upper_whisker, b["---"].outliers) == (1.0, 4.0, 1)
    assert (b["O--"].q1, b["O--"].median, b["O--"].q3) == (1.5, 2.0, 2.5)
    assert (b["O--"].lower_whisker, b["O--"].upper_whisker) == (1.0, 3.0)
    assert (b["OCE"].q1, b["OCE"].median, b["OCE"].q3, b["OCE"].upper_whisker) == (5.0, 5.0, 5.0, 5.0)
    out = distributions.attempts_outliers(s).collect()
    assert [(r.cell, r.attempts, r.side, r.rows) for r in out] == [("---", 30, "high", 1)]


def test_attempts_by_problem_without_catalog(spark, study):
    s, _ = study
    empty = spark.createDataFrame([], "problem_id string, problem_name string, exercise_path string, catalog_order int")
    p = _by(distributions.attempts_by_problem(s, empty), "problem_name")
    assert (p["max-list"].median, p["max-list"].upper_whisker) == (1.0, 1.0)
    assert (p["sum-two"].median, p["sum-two"].upper_whisker) == (2.0, 3.0)
    assert (p["loop_10x"].median, p["loop_10x"].upper_whisker) == (4.0, 30.0)
    assert [p[n].position for n in ("max-list", "sum-two", "loop_10x")] == [1, 2, 3]
    assert all(r.whisker_ceiling == 30.0 for r in p.values())


def test_solve_rates_and_effort(study):
    s, _ = study
    r7 = _by(cells.solve_rate_by_cell(s))
    assert (r7["---"].solve_pct, r7["O--"].solve_pct, r7["OCE"].solve_pct) == (80.0, 100.0, 0.0)
    r8 = _by(cells.solve_vs_attempts(s))
    assert r8["---"].solve_pct == pytest.approx(66.666667, abs=1e-6)
    assert (r8["O--"].solve_pct, r8["OCE"].solve_pct) == (100.0, 0.0)
    r10 = _by(cells.effort_by_cell(s))
    assert (r10["---"].attempts_per_solve, r10["O--"].attempts_per_solve, r10["OCE"].attempts_per_solve) == \
        (10.0, 2.0, None)
    assert r10["OCE"].position == 3
    r19 = _by(cells.attempts_and_effort(s))
    assert r19["OCE"].attempts_per_solve == float("inf")
    assert all(r.control_per_solve == 10.0 for r in r19.values())


def test_main_effects_and_interactions(study):
    s, _ = study
    me = {(r.factor, r.level): r for r in cells.attempts_main_effects(s).collect()}
    assert len(me) == 6
    assert (me[("O", False)].n, me[("O", False)].mean_attempts) == (5, 8.0)
    assert me[("O", False)].ci95 == pytest.approx(10.824454, abs=1e-6)
    assert (me[("O", True)].n, me[("O", True)].mean_attempts) == (4, 2.75)
    assert me[("O", True)].ci95 == pytest.approx(1.673669, abs=1e-6)
    for f in ("C", "E"):
        assert (me[(f, False)].n, me[(f, False)].mean_attempts) == (8, 5.75)
        assert me[(f, False)].ci95 == pytest.approx(6.827423, abs=1e-6)
        assert (me[(f, True)].n, me[(f, True)].mean_attempts, me[(f, True)].ci95) == (1, 5.0, 0.0)
    ix = {(r.pair, r.first_on, r.second_on): r for r in cells.attempts_interactions(s).collect()}
    assert len(ix) == 12
    assert ix[("OxC", False, False)].mean_attempts == 8.0
    assert ix[("OxC", True, False)].mean_attempts == 2.0
    assert ix[("OxC", True, True)].mean_attempts == 5.0
    assert (ix[("OxC", False, True)].n, ix[("OxC", False, True)].mean_attempts) == (0, None)


def test_survey_by_cell(study):
    s, u = study
    r11 = _by(survey.sus_by_cell(u))
    assert r11["---"].n == 3
    assert r11["---"].mean_sus == pytest.approx(79.166667, abs=1e-6)
    assert r11["---"].ci95 == pytest.approx(29.445335, abs=1e-6)
    assert (r11["O--"].n, r11["O--"].mean_sus) == (2, 73.75)
    assert r11["O--"].ci95 == pytest.approx(2.45, abs=1e-6)
    assert (r11["-C-"].mean_sus, r11["OCE"].mean_sus) == (0.0, 25.0)
    items = {(r.cell, r.item): r.mean_answer for r in survey.sus_item_means(u).collect()}
    assert items[("---", "q1")] == pytest.approx(4.333333, abs=1e-6)
    assert (items[("---", "q10")], items[("O--", "q1")], items[("O--", "q10")]) == (2.0, 4.0, 2.5)
    assert (items[("-C-", "q1")], items[("-C-", "q10")], items[("OCE", "q1")], items[("OCE", "q10")]) == \
        (1.0, 5.0, 2.0, 4.0)
    r20 = _by(survey.sus_per_attempt(s, u))
    assert set(r20) == {"---", "O--", "OCE"}
    assert r20["---"].sus_per_attempt == pytest.approx(9.895833, abs=1e-6)
    assert (r20["O--"].sus_per_attempt, r20["OCE"].sus_per_attempt) == (36.875, 5.0)
    r21 = _by(survey.sus_per_effort(s, u))
    assert r21["---"].sus_per_effort == pytest.approx(7.916667, abs=1e-6)
    assert (r21["O--"].sus_per_effort, r21["OCE"].sus_per_effort, r21["OCE"].attempts_per_solve) == \
        (36.875, 0.0, None)


def test_trend_fits(study):
    s, u = study
    a = participants.attempts_vs_sus(s, u).collect()
    assert len(a) == 6
    assert a[0].slope == pytest.approx(-2.244745, abs=1e-6)
    assert a[0].intercept == pytest.approx(79.557057, abs=1e-6)
    assert (a[0].n_points, a[0].max_x) == (6, 16.5)
    e = participants.effort_vs_sus(s, u).collect()
    assert len(e) == 5
    assert e[0].slope == pytest.approx(-1.072598, abs=1e-6)
    assert e[0].intercept == pytest.approx(85.902560, abs=1e-6)
    assert e[0].max_x == 33.0
    panels = _by(participants.sus_trend_panels(s, u), "metric")
    assert (panels["mean_attempts"].points, panels["mean_attempts"].participants) == (6, 5)
    assert (panels["attempts_per_solve"].points, panels["attempts_per_solve"].participants) == (5, 4)
    assert all(r.max_x_shared == 33.0 for r in panels.values())
    line = participants.attempts_vs_sus_line(s, u).orderBy("point").collect()
    assert len(line) == 50 and line[0].x == 1.5 and line[-1].x == 16.5
    assert line[-1].y == pytest.approx(79.557057 - 2.244745 * 16.5, abs=1e-4)


def test_study_build_tables_equal_the_queries(spark, study, scratch_dir):
    from factorlab.plans.build import ANALYSES, build_study_results
    from factorlab.releases import current_table
    raw_s = _frame(spark, SESSIONS).withColumn("user", F.col("user").cast("bigint"))
    raw_u = _frame(spark, SURVEY).withColumn("user", F.col("user").cast("bigint"))
    configs = spark.createDataFrame([("g/config.json", b'{"id":"max-list","title":"Largest"}')],
                                    "file_path string, body binary")
    out = f"{scratch_dir}/results"
    first = {r.analysis: r.row_count for r in build_study_results(raw_s, raw_u, configs, out, f"{scratch_dir}/w1")
             .collect()}
    again = {r.analysis: r.row_count for r in build_study_results(raw_s, raw_u, configs, out, f"{scratch_dir}/w2")
             .collect()}
    assert first == again and set(first) == set(ANALYSES)
    s, u = study
    assert first["attempts_by_cell"] == 3 and first["attempts_main_effects"] == 6
    stored = sorted(map(tuple, current_table(spark, out, "attempts_main_effects").collect()))
    direct = sorted(map(tuple, cells.attempts_main_effects(s).collect()))
    assert [r[:4] for r in stored] == [r[:4] for r in direct]
    for a, b in zip(stored, direct):
        assert a[4] == pytest.approx(b[4]) and a[5] == pytest.approx(b[5])
    assert current_table(spark, out, "attempts_by_problem").count() == first["attempts_by_problem"]


def test_stopped_build_leaves_the_earlier_results(spark, scratch_dir):
    from factorlab.plans.build import build_study_results
    from factorlab.releases import current_table
    raw_s, raw_u = _frame(spark, SESSIONS), _frame(spark, SURVEY)
    configs = spark.createDataFrame([], "file_path string, body binary")
    out = f"{scratch_dir}/results"
    written = {"rows": lambda x: x.sessions.groupBy("cell").count(), "people": lambda x: x.metrics}

    def results():
        return [sorted(map(tuple, current_table(spark, out, name).collect())) for name in written]

    assert current_table(spark, out, "rows") is None
    build_study_results(raw_s, raw_u, configs, out, f"{scratch_dir}/work", analyses=written)
    before = results()
    broken = written | {"people": lambda x: x.metrics.withColumn("attempted", F.raise_error(F.lit("broken")).cast("bigint"))}
    fewer = raw_s.limit(2)
    with pytest.raises(Exception, match="broken"):
        build_study_results(fewer, raw_u, configs, out, f"{scratch_dir}/work", analyses=broken)
    assert results() == before
    build_study_results(fewer, raw_u, configs, out, f"{scratch_dir}/work", analyses=written)
    assert results() != before


def test_study_build_fails_before_writing_on_missing_columns(spark, scratch_dir):
    import os

    from factorlab.plans.build import build_study_results
    from factorlab.sources.tables import MissingColumnsError
    raw_s = _frame(spark, SESSIONS).drop("solved")
    raw_u = _frame(spark, SURVEY)
    configs = spark.createDataFrame([], "file_path string, body binary")
    with pytest.raises(MissingColumnsError, match="solved"):
        build_study_results(raw_s, raw_u, configs, f"{scratch_dir}/out", f"{scratch_dir}/work")
    with pytest.raises(MissingColumnsError, match="q7"):
        build_study_results(_frame(spark, SESSIONS), raw_u.drop("q7"), configs, f"{scratch_dir}/out",
                            f"{scratch_dir}/work")
    assert not os.path.exists(f"{scratch_dir}/out") and not os.path.exists(f"{scratch_dir}/work")

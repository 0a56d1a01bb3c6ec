"""Inputs that change between runs, extreme values and empty groups."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F
from factorlab.plans import cells, cohorts, jobs, overview, participants
from factorlab.sources.exports import scan_exports

SESSION = ("participant_id long, problem_id string, hide_tests boolean, show_tries boolean, try_timer boolean, "
           "attempts long, solved boolean, cell string, cell_order int, logged_at timestamp")


def sessions(spark, rows):
    """Clean sessions of the control cell from (participant, attempts, solved, logged_at)."""
    return spark.createDataFrame([(p, "x", False, False, False, a, s, "---", 0, t) for p, a, s, t in rows], SESSION)


def test_one_huge_value_keeps_mean_and_interval(spark):
    values = [1 + i % 5 for i in range(19_999)] + [10**17]
    s = sessions(spark, [(i % 50, a, True, None) for i, a in enumerate(values)])
    want = np.array(values, float)
    half = 1.96 * want.std(ddof=1) / np.sqrt(len(want))
    for df in (cells.attempts_by_cell(s), cohorts.attempts_by_week(s)):
        row = next(r for r in df.collect() if r.cell == "---")
        assert np.isclose(row.mean_attempts, want.mean(), rtol=1e-12) and np.isclose(row.ci95, half, rtol=1e-9)


def test_upsert_finds_rows_added_to_a_merged_quarter(spark, test_data_root, scratch_dir):
    source = os.path.join(test_data_root, "sf0.001")
    raw = spark.read.parquet(f"{source}/judge_sessions.parquet").limit(300)
    spark.read.parquet(f"{source}/exercise_configs.parquet").write.parquet(f"{scratch_dir}/exercise_configs.parquet")
    table = f"{scratch_dir}/judge_sessions.parquet"
    raw.write.parquet(table)

    def merged():
        return jobs.sessions_upsert_latest(spark, scratch_dir).agg(F.sum("versions")).first()[0]

    first = merged()
    assert merged() == first, "a rerun over the same files changes nothing"
    raw.write.mode("append").parquet(table)
    assert merged() == 2 * first


def test_empty_populations_and_panels_have_rows(spark):
    s = sessions(spark, [(1, 0, False, None)])
    survey = spark.createDataFrame([], "participant_id long, cell string, cell_order int, sus double")
    got = {(r.population, r.cell): (r.participants, r.rows) for r in overview.sample_sizes(s, survey).collect()}
    assert got == {("sessions", "*"): (1, 1), ("sessions", "---"): (1, 1), ("attempted", "*"): (0, 0),
                   ("surveyed", "*"): (0, 0), ("surveyed_with_attempts", "*"): (0, 0)}
    panels = {r.metric: (r.points, r.participants, r.slope) for r in participants.sus_trend_panels(s, survey).collect()}
    assert panels == {"mean_attempts": (0, 0, None), "attempts_per_solve": (0, 0, None)}


def test_csv_long_fields_and_stray_quotes(spark):
    long = "y, " * 300_000
    body = f'user,problem,note,attempts\n1,a,"{long}",2\n2,b,5" x,6" y\n3,c,"say ""hi"", now",\n4,d\n'
    rows = scan_exports(spark.createDataFrame([("f.csv", bytearray(body.encode()))], "file_path string, body binary")).orderBy("line_no").collect()
    assert [(r.note, r.attempts) for r in rows] == [(long, "2"), ('5" x', '6" y'), ('say "hi", now', ""), (None, None)]


def test_solve_rate_by_week(spark):
    monday, sunday = dt.datetime(2026, 3, 2, 0, 30), dt.datetime(2026, 3, 8, 23, 30)
    s = sessions(spark, [(1, 1, True, monday), (1, 2, False, sunday), (2, 0, True, monday), (2, 5, True, None)])
    got = [tuple(r) for r in cohorts.solve_rate_by_week(s).orderBy("week").collect()]
    half = 1.96 * np.std([100, 0], ddof=1) / np.sqrt(2)
    assert got[0] == (None, "---", 1, 1, 1, 100.0, 0.0, 100.0)
    assert got[1][:6] == (dt.date(2026, 3, 2), "---", 1, 2, 1, 50.0) and np.isclose(got[1][6], half)

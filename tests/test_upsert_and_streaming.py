"""Keyed upsert and the streaming jobs, checked against the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from factorlab.operators.upsert import latest_per_key, merge_latest
from factorlab.plans.cells import attempts_by_cell
from factorlab.sources.sessions import clean_sessions
from factorlab.sources.survey import load_survey
from factorlab.streaming.activity import active_participants, summarize_activity
from factorlab.streaming.sessions import ingest_sessions, live_attempts_by_cell
from factorlab.streaming.survey import score_survey_stream

KEYS = ("participant_id", "problem_id")
ORDER = ("logged_at", "ingested_at")
T0 = dt.datetime(2026, 3, 2)


def _raw_sessions(spark):
    rows = []
    for i in range(120):
        user = None if i == 7 else (1000007 if i % 3 == 0 else 10 + i % 11)
        problem = None if i == 11 else ["a", "b", "c", "A "][i % 4]
        logged = None if i % 29 == 4 else T0 + dt.timedelta(minutes=i * 13 % 97)
        ingested = T0 + dt.timedelta(minutes=i)
        flag = ["true", "0", " True", "yes", "n", None][i % 6]
        rows.append((user, problem, flag, ["1", "f"][i % 2], ["t", ""][i % 5 == 0], str(i % 6), flag,
                     logged, ingested))
    rows.append(rows[-1])
    rows.append(rows[5])
    return spark.createDataFrame(rows, "user bigint, problem string, hide_tests string, show_tries string, "
                                       "try_timer string, attempts string, solved string, logged_at timestamp, "
                                       "ingested_at timestamp")


def test_upsert_independent_of_batches_and_idempotent(spark, scratch_dir):
    s = clean_sessions(_raw_sessions(spark)).drop("cell_order")
    once = sorted(map(tuple, latest_per_key(s, KEYS, ORDER).collect()))
    table = os.path.join(scratch_dir, "upsert")
    cut = T0 + dt.timedelta(minutes=60)
    merge_latest(s.where(F.col("ingested_at") < cut), table, "b1", KEYS, ORDER)
    merge_latest(s.where(F.col("ingested_at") >= cut), table, "b2", KEYS, ORDER)
    again = merge_latest(s.where(F.col("ingested_at") >= cut), table, "b2", KEYS, ORDER)
    got = sorted(map(tuple, again.select(*s.columns, "versions").collect()))
    assert got == once
    rows = {(r.participant_id, r.problem_id): r for r in again.collect()}
    assert all(k[0] is not None and k[1] is not None for k in rows)
    total = s.where(F.col("participant_id").isNotNull() & F.col("problem_id").isNotNull()).count()
    assert sum(r.versions for r in rows.values()) == total
    for (p, q), r in rows.items():
        mine = [x for x in s.collect() if x.participant_id == p and x.problem_id == q]
        best = max(mine, key=lambda x: (x.logged_at is not None, x.logged_at or T0, x.ingested_at))
        assert (r.logged_at, r.ingested_at) == (best.logged_at, best.ingested_at)


def _land(df, folder, parts=4):
    df.repartitionByRange(parts, "ingested_at").write.parquet(folder)
    return df.sparkSession.read.parquet(folder).schema


def test_stream_ingest_restart_matches_batch(spark, scratch_dir):
    raw = _raw_sessions(spark)
    landing = os.path.join(scratch_dir, "landing")
    schema = _land(raw, landing)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    ingest_sessions(spark, landing, schema, None, out, ckpt).awaitTermination()
    ingest_sessions(spark, landing, schema, None, out, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    want = sorted(map(tuple, clean_sessions(raw).collect()), key=str)
    assert got == want


def test_live_attempts_table_matches_batch(spark, scratch_dir):
    raw = _raw_sessions(spark)
    landing = os.path.join(scratch_dir, "landing")
    schema = _land(raw, landing)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    live_attempts_by_cell(spark, landing, schema, None, state, ckpt).awaitTermination()
    live_attempts_by_cell(spark, landing, schema, None, state, ckpt).awaitTermination()
    got = {r.cell: r for r in spark.read.parquet(f"{state}/result").collect()}
    want = {r.cell: r for r in attempts_by_cell(clean_sessions(raw)).collect()}
    assert set(got) == set(want)
    for cell, w in want.items():
        g = got[cell]
        assert (g.position, g.n, g.participants) == (w.position, w.n, w.participants)
        assert abs(g.mean_attempts - w.mean_attempts) < 1e-9
        assert abs(g.ci95 - w.ci95) < 1e-9
        assert abs(g.control_mean - w.control_mean) < 1e-9


def test_survey_stream_matches_batch(spark, scratch_dir):
    raw = _raw_sessions(spark)
    s_land = os.path.join(scratch_dir, "s_landing")
    s_schema = _land(raw, s_land)
    people = [10 + i for i in range(11)] + [1000007, 555]
    responses = [(p, "01", f"t{j}", None, "true", *[str(1 + (p + j + q) % 5) for q in range(9)],
                  "x" if p == 12 else "3") for j, p in enumerate(people)]
    responses.append(responses[2])
    cols = "user bigint, grupo string, entry_time string, submit_time string, submitted string, " + \
        ", ".join(f"q{i} string" for i in range(1, 11))
    rdf = spark.createDataFrame(responses, cols)
    r_land = os.path.join(scratch_dir, "r_landing")
    rdf.repartition(3).write.parquet(r_land)
    r_schema = spark.read.parquet(r_land).schema
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    for _ in range(2):
        score_survey_stream(spark, r_land, r_schema, s_land, s_schema, state, ckpt)
    got = sorted(map(tuple, spark.read.parquet(f"{state}/scored").collect()))
    want = sorted(map(tuple, load_survey(rdf, clean_sessions(raw)).select(
        "participant_id", "grupo", "entry_time", "sus", "cell", "cell_order").collect()))
    assert got == want
    quarantine = {(r.participant_id, r.reason) for r in spark.read.parquet(f"{state}/quarantine").collect()}
    assert quarantine == {(12, "incomplete"), (555, "no_sessions")}


def test_active_participants_follow_the_logs(spark, scratch_dir):
    def log(*rows):
        df = spark.createDataFrame([(u, "p", "0", "0", "0", a, "1", t and dt.datetime(2026, *t)) for u, a, t in rows],
                                   "user bigint, problem string, hide_tests string, show_tries string, try_timer string, "
                                   "attempts string, solved string, logged_at timestamp")
        df.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/logs")
        summarize_activity(spark, f"{scratch_dir}/logs", df.schema, f"{scratch_dir}/days", f"{scratch_dir}/ckpt").awaitTermination()
        return [tuple(r)[1:] for r in active_participants(spark, f"{scratch_dir}/days").orderBy("day").collect()]

    assert log((1, "1", (3, 2, 23, 59)), (1, "0", (3, 2)), (2, "1", (3, 3)), (None, "1", (3, 3)), (3, "1", None)) == [(2, 1, 1, 1), (1, 1, 2, 2)]
    # A late row of the first day, and days just inside and outside the week.
    want = [(3, 2, 2, 2), (1, 1, 2, 2), (1, 1, 3, 3), (1, 1, 2, 4)]
    assert log((2, "1", (3, 2)), (5, "1", (3, 8)), (6, "1", (3, 14))) == want
    spark.conf.set("spark.sql.session.timeZone", "America/Guatemala")
    try:
        assert [tuple(r)[1:] for r in active_participants(spark, f"{scratch_dir}/days").orderBy("day").collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_merge_groups_stored_and_new_rows_at_once(spark, scratch_dir, monkeypatch):
    from factorlab.operators import upsert
    grouped = []
    monkeypatch.setattr(upsert, "latest_per_key", lambda *a, **k: grouped.append(1) or latest_per_key(*a, **k))
    schema = "k long, at long, v string"
    merge_latest(spark.createDataFrame([(1, 1, "old"), (2, 5, "kept"), (None, 9, "x")], schema), f"{scratch_dir}/t", "a", ["k"], ["at"])
    new = spark.createDataFrame([(1, 2, "new"), (1, 2, "newer"), (2, 4, "late"), (3, None, None)], schema)
    rows = merge_latest(new, f"{scratch_dir}/t", "b", ["k"], ["at"]).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, "newer", 3), (2, 5, "kept", 2), (3, None, None, 1)]
    assert len(grouped) == 2

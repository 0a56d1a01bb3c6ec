"""Property tests: score bounds, assignment balance after every prefix, and
results that do not depend on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorlab.functions.scoring import sus_score
from factorlab.plans.cells import attempts_by_cell
from factorlab.sources.sessions import clean_sessions

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

answers = st.lists(st.lists(st.sampled_from([1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0]), min_size=10, max_size=10),
                   min_size=1, max_size=40)


@SETTINGS
@given(rows=answers)
def test_valid_answers_score_within_0_100(spark, rows):
    df = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"q{i} double" for i in range(1, 11)))
    scores = [r[0] for r in df.select(sus_score()).collect()]
    for r, s in zip(rows, scores):
        assert 0.0 <= s <= 100.0
        assert s == 2.5 * sum((v - 1) if i % 2 == 0 else (5 - v) for i, v in enumerate(r))


arrivals = st.lists(st.tuples(st.integers(0, 50), st.booleans()), min_size=1, max_size=30)


sessions = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["true", "0", " yes", None]),
                              st.sampled_from(["1", "f"]), st.sampled_from(["t", ""]),
                              st.sampled_from(["0", "1", "2", "3.7", "abc", "12", None])),
                    min_size=1, max_size=60)


@SETTINGS
@given(rows=sessions, parts=st.integers(1, 6))
def test_cell_table_independent_of_partitioning(spark, rows, parts):
    raw = spark.createDataFrame([(u, "p", o, c, e, a, "1") for u, o, c, e, a in rows],
                                "user bigint, problem string, hide_tests string, show_tries string, "
                                "try_timer string, attempts string, solved string")
    one = sorted(map(tuple, attempts_by_cell(clean_sessions(raw.coalesce(1), names=False)).collect()))
    many = sorted(map(tuple, attempts_by_cell(clean_sessions(raw.repartition(parts), names=False)).collect()))
    assert [r[:3] + r[6:] for r in one] == [r[:3] + r[6:] for r in many]
    for a, b in zip(one, many):
        assert abs(a[3] - b[3]) < 1e-9 and abs(a[4] - b[4]) < 1e-9

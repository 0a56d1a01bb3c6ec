"""Releases are whole or absent; sign-ups keep their numbers and stay balanced."""

import datetime

import pytest
from pyspark.sql import functions as F

from factorlab import releases


def test_stopped_build_leaves_the_current_releases(spark, scratch_dir, monkeypatch):
    def table(*rows):
        return spark.createDataFrame(rows, "release string, v int")

    def current():
        return sorted(map(tuple, releases.published(spark, scratch_dir).collect()))

    assert releases.published(spark, scratch_dir) is None
    releases.publish(table(("may", 1), ("may", 2), ("june", 3)), scratch_dir)
    assert current() == [("june", 3), ("may", 1), ("may", 2)]
    with pytest.raises(Exception, match="broken"):  # stops while its rows are written
        releases.publish(table(("may", 9)).withColumn("v", F.when(F.rand() < 2, F.raise_error(F.lit("broken"))).cast("int")), scratch_dir)
    with monkeypatch.context() as m:  # stops before the list is extended
        m.setattr(releases.time, "time_ns", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.publish(table(("may", 9)), scratch_dir)
    assert current() == [("june", 3), ("may", 1), ("may", 2)]
    releases.publish(table(("may", 7)), scratch_dir)
    assert current() == [("june", 3), ("may", 7)]

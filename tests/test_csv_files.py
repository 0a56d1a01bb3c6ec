"""The study's CSV files: encodings, headers, long and broken fields, and the whole build."""

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from factorlab.plans.build import build_from_csv
from factorlab.releases import current_table
from factorlab.sources import csv_tables
from factorlab.sources.catalog import load_catalog
from factorlab.sources.csv_tables import read_csv_table
from factorlab.sources.tables import MissingColumnsError


def write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_files_of_one_table_may_differ(spark, scratch_dir):
    folder, long = f"{scratch_dir}/my files", "a, " * 400_000
    write(folder, "a%20 é.csv", "\ufeffuser,problem,attempts,note\n1,año,2,\n2,b,,\"\"\n".encode())
    write(folder, "b.csv", "attempts,user,problem,note\r\n 4 ,3,año,5\" x\r\n".encode("latin-1"))
    write(folder, "c.csv", f'carnet,problem_id,note\n4,c,"say ""hi"",\nthen"\nx5,d,"{long}"\n'.encode())
    rows = read_csv_table(spark, folder).collect()
    got = {(r.user or r.carnet, r.problem or r.problem_id, r.attempts, r.note) for r in rows}
    assert got == {(1, "año", "2", None), (2, "b", None, None), (3, "año", " 4 ", '5" x'),
                   (4, "c", None, 'say "hi",\nthen'), (None, "d", None, long)}


def test_a_large_file_is_read_by_many_tasks(spark, scratch_dir):
    write(scratch_dir, "s.csv", b"user,problem\n" + b"".join(b'%d,"x, y"\n' % i for i in range(200_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        table = read_csv_table(spark, f"{scratch_dir}/s.csv")
        assert table.rdd.getNumPartitions() > 5
        assert table.agg(F.count_distinct("user"), F.min("problem"), F.count("*")).first()[:] == (200_000, "x, y", 200_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_build_follows_the_files(spark, scratch_dir):
    factors, items = "hide_tests,show_tries,try_timer", ",".join(f"q{i}" for i in range(1, 11))
    configs = spark.createDataFrame([("a/config.json", bytearray(b'{"id": "x"}'))], "file_path string, body binary")
    write(scratch_dir, "survey.csv", f"user,{items}\n1,{','.join('5' * 10)}\n2,{','.join('3' * 10)}\n".encode())

    def build(sessions):
        write(scratch_dir, "sessions.csv", sessions.encode())
        out = build_from_csv(f"{scratch_dir}/sessions.csv", f"{scratch_dir}/survey.csv", configs, f"{scratch_dir}/out", f"{scratch_dir}/work")
        return {r.cell: (r.participants, r.n, r.mean_attempts, r.sus_n, r.mean_sus) for r in out.collect()}

    with pytest.raises(MissingColumnsError, match="solved"):
        build(f"carnet,problem_id,{factors},attempts\n1,x,1,0,0,2\n")
    assert not os.path.exists(f"{scratch_dir}/out") and not os.path.exists(f"{scratch_dir}/work")
    text = f"carnet,problem_id,{factors},attempts,solved\n1,x,1,0,0,2,true\n2,x,,,,4,\n"
    assert build(text) == {"O--": (1, 1, 2.0, 1, 50.0), "---": (1, 1, 4.0, 1, 50.0)}
    assert build(text + "3,x,0,0,0,6,1\n")["---"] == (2, 2, 5.0, 1, 50.0)
    assert current_table(spark, f"{scratch_dir}/out", "sus_by_cell").count() == 2


def test_catalog_keeps_digits_and_refuses_broken_json(spark):
    bodies = {"a": '{"tests": {"id": 7}, "id": 1.50, "title": "T"}', "b": '{"id": "trail"} x', "c": '{"id": "old", "id": "new"}',
              "d": '[{"id": "list"}]', "e": "{'id': 'quotes'}", "f": '{"id": "one"}, {"id": "two"}', "g": " \n{\"id\": 12}\n", "h": '{"id": "open"'}
    files = spark.createDataFrame([(f"{k}/config.json", bytearray(v.encode())) for k, v in bodies.items()], "file_path string, body binary")
    assert [(r.problem_id, r.exercise_path) for r in load_catalog(files).orderBy("catalog_order").collect()] == [("1.50", "a"), ("new", "c"), ("12", "g")]


def test_a_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, scratch_dir):
    """Made-up records of every kind, cut into parts at many places, against Python's CSV reader."""
    rng, before = random.Random(4), spark.conf.get("spark.sql.files.maxPartitionBytes")
    values = ["", "é", "a,b", 'say "hi"', "two\nlines", "dos\r\nlines", '"', "\n\n", "x" * 300, "l\n" * 150, " pad "]
    rows = [[str(i), rng.choice(values), rng.choice(values)] for i in range(1500)]
    try:
        for end, encoding in (("\n", "utf-8"), ("\r\n", "latin-1")):
            text = io.StringIO(newline="")
            csv.writer(text, lineterminator=end).writerows([["user", "problem", "note"], *rows])
            write(f"{scratch_dir}/{encoding}", "s.csv", text.getvalue().encode(encoding))
            for size in ("3000", "20001"):
                spark.conf.set("spark.sql.files.maxPartitionBytes", size)
                spark.conf.set("spark.sql.files.openCostInBytes", "1")
                table = read_csv_table(spark, f"{scratch_dir}/{encoding}")
                assert table.rdd.getNumPartitions() > 5
                assert sorted((r.user, r.problem or "", r.note or "") for r in table.collect()) == [(int(a), b, c) for a, b, c in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_finding_what_files_need_does_not_sort_their_lines(spark, tmp_path):
    (tmp_path / "sessions.csv").write_text("user,problem\n1,suma\n")
    plan = csv_tables._file_needs(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Sort [" not in plan

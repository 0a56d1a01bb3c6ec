"""The catalog built from raw config files and the CSV export scan."""

from pyspark.sql import functions as F

from factorlab.sources.catalog import load_catalog
from factorlab.sources.exports import clean_exports, scan_exports
from factorlab.sources.sessions import clean_sessions


def _files(spark, items):
    return spark.createDataFrame(items, "file_path string, body binary")


def test_catalog_rules(spark):
    files = _files(spark, [
        ("a/x/config.json", b'{"id":"sum-two","title":" Add two "}'),
        ("a-b/config.json", b'{"id":"sum-two","title":"Later"}'),
        ("c/config.json", b"{bad"),
        ("d/config.json", b'{"id":"  "}'),
        ("e/config.json", b'{"id":"never_used"}'),
        ("f/config.json", b'[{"id":"z"}]'),
        ("g/config.json", b'{"id":"max-list","title":"Largest"}'),
        ("h/config.json", b'{"id": 314, "title": null}'),
        ("i/config.json", b'{"id":"canci\xf3n"}'),
        ("j/config.json", b""),
        ("k/config.json", b"42"),
        ("_drafts/config.json", b'{"id":"draft","title":"Draft"}'),
        ("l/README.md", b'{"id":"readme"}'),
        ("a/x/extra/config.json", b'{"id":"sum-two","title":"Nested"}'),
    ])
    got = {r.problem_id: (r.problem_name, r.exercise_path, r.catalog_order)
           for r in load_catalog(files).collect()}
    assert got == {
        "draft": ("Draft", "_drafts", 1),
        "sum-two": ("Add two", "a/x", 2),
        "never_used": ("Never Used", "e", 3),
        "max-list": ("Largest", "g", 4),
        "314": ("314", "h", 5),
    }


def test_sessions_named_from_catalog(spark):
    catalog = load_catalog(_files(spark, [
        ("a/x/config.json", b'{"id":"sum-two","title":" Add two "}'),
        ("g/config.json", b'{"id":"max-list","title":"Largest"}'),
    ]))
    raw = spark.createDataFrame(
        [(1, "sum-two", "1", "0", "0", "2", "1"), (1, "loop_10x", "1", "0", "0", "2", "1"),
         (2, None, "1", "0", "0", "2", "1"), (2, "max-list ", "1", "0", "0", "2", "1")],
        "user bigint, problem string, hide_tests string, show_tries string, try_timer string, attempts string, "
        "solved string")
    names = [r.problem_name for r in clean_sessions(raw, catalog).collect()]
    assert names == ["Add two", "Loop 10X", None, "Max List"]
    raw_names = [r.problem_name for r in clean_sessions(raw, catalog.limit(0)).collect()]
    assert raw_names == ["sum-two", "loop_10x", None, "max-list "]


HEADER = "user,problem,hide_tests,show_tries,try_timer,attempts,solved,note"


def test_export_scan_encodings_quotes_and_line_ends(spark):
    utf8 = (HEADER + "\n1,función_max,true,0,f,2,1,sección\n\n2,b,0,0,0,1,0,\n").encode("utf-8")
    bom = ("﻿" + HEADER + "\r\n1,a,1,1,1,3,yes,\"dijo \"\"listo\"\", luego\"\r\n").encode("utf-8")
    latin = ("carnet,problem_id,hide_tests,show_tries,try_timer,attempts,solved,note\n"
             "7, x ,t,t,t, 4 ,1,sección\n").encode("latin-1")
    rows = scan_exports(_files(spark, [("u.csv", utf8), ("b.csv", bom), ("l.csv", latin)])).collect()
    got = {(r.file_path, r.line_no): tuple(r)[2:] for r in rows}
    assert got == {
        ("u.csv", 1): ("1", "función_max", "true", "0", "f", "2", "1", "sección"),
        ("u.csv", 2): ("2", "b", "0", "0", "0", "1", "0", ""),
        ("b.csv", 1): ("1", "a", "1", "1", "1", "3", "yes", 'dijo "listo", luego'),
        ("l.csv", 1): ("7", " x ", "t", "t", "t", " 4 ", "1", "sección"),
    }
    clean = {(r.file_path, r.line_no): r for r in clean_exports(
        scan_exports(_files(spark, [("l.csv", latin), ("u.csv", utf8)]))).collect()}
    r = clean[("l.csv", 1)]
    assert (r.participant_id, r.problem_id, r.attempts, r.cell, r.note) == (7, " x ", 4, "OCE", "sección")
    assert clean[("u.csv", 1)].note == "sección"


def test_export_rows_with_bad_ids(spark):
    body = (HEADER + "\nabc,p,1,0,0,1,1,\n 12 ,p,1,0,0,1,1,\n").encode("utf-8")
    rows = clean_exports(scan_exports(_files(spark, [("x.csv", body)]))).orderBy("line_no").collect()
    assert [r.participant_id for r in rows] == [None, 12]
    assert all(r.cell == "O--" for r in rows)


def test_missing_columns_fail_before_reading(spark):
    import pytest

    from factorlab.sources.tables import MissingColumnsError
    raw = spark.createDataFrame([(1, "2")], "carnet bigint, attempts string")
    with pytest.raises(MissingColumnsError) as err:
        clean_sessions(raw.withColumn("x", F.lit(1)))
    message = str(err.value)
    for name in ("problem/problem_id", "hide_tests", "show_tries", "try_timer", "solved"):
        assert name in message


def test_file_tree_readers(spark, scratch_dir):
    import os

    from factorlab.sources.files import read_file_table
    # Made-up catalog tree and uploads for the test.
    tree = {
        "ejercicios/a/x/config.json": b'{"id":"sum-two","title":"Add two"}',
        "ejercicios/a-b/config.json": b'{"id":"sum-two","title":"Later"}',
        "ejercicios/e/config.json": b'{"id":"never_used"}',
        "ejercicios/e/notes.txt": b"not a config",
        "subidas/s1/u.csv": (HEADER + "\n1,p,1,0,0,2,1,sección\n").encode("latin-1"),
        "subidas/s2/v.csv": ("﻿" + HEADER + "\r\n2,q,0,0,0,1,0,x\r\n").encode("utf-8"),
    }
    for rel, body in tree.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(body)
    configs = read_file_table(spark, os.path.join(scratch_dir, "ejercicios"), "config.json")
    got = {r.problem_id: (r.problem_name, r.exercise_path) for r in load_catalog(configs).collect()}
    assert got == {"sum-two": ("Add two", "a/x"), "never_used": ("Never Used", "e")}
    uploads = read_file_table(spark, os.path.join(scratch_dir, "subidas"), "*.csv")
    rows = {r.file_path: r for r in scan_exports(uploads).collect()}
    assert set(rows) == {"s1/u.csv", "s2/v.csv"}
    assert rows["s1/u.csv"].note == "sección" and rows["s2/v.csv"].participant_text == "2"


def test_catalog_tree_equals_the_table_of_its_files(spark, test_data_root, scratch_dir):
    import os

    from factorlab.sources.files import read_file_table
    table = spark.read.parquet(os.path.join(test_data_root, "sf0.001", "exercise_configs.parquet"))
    bodies = {r.file_path: bytes(r.body) for r in table.collect()}
    # Made-up folders within skipped ones, beside the catalog's own.
    bodies |= {"_old/_older/1/config.json": b'{"id":"older"}', "x/_drafts/config.json": b'{"id":"draft","title":"Draft"}'}
    hidden = {".git/_x/config.json": b'{"id":"hidden"}'}
    for path, body in (bodies | hidden).items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/tree/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/tree/{path}", "wb") as f:
            f.write(body)
    read = read_file_table(spark, f"{scratch_dir}/tree", underscored=True)
    filled = {path: body for path, body in bodies.items() if body}
    assert {r.file_path: bytes(r.body) for r in read.collect()} == filled and read.count() == len(filled)
    want = load_catalog(spark.createDataFrame(list(bodies.items()), "file_path string, body binary"))
    got = load_catalog(read_file_table(spark, f"{scratch_dir}/tree", "config.json", underscored=True))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_legacy_overlap(spark):
    from factorlab.plans.exercises import legacy_overlap
    from factorlab.sources.sessions import sessions_both_dialects
    cols = "hide_tests string, show_tries string, try_timer string, attempts string, solved string"
    judge = spark.createDataFrame(
        [(1, "a", "1", "0", "0", "2", "1"), (1, "a", "1", "0", "0", "3", "1"), (1, "b", "0", "0", "0", "1", "0"),
         (2, "a", "1", "1", "1", "1", "1"), (None, "a", "1", "0", "0", "1", "1")],
        "user bigint, problem string, " + cols)
    legacy = spark.createDataFrame(
        [(1, "a", "true", "f", "no", "2", "1"), (1, "b", "1", "0", "0", "1", "0"), (2, "A", "1", "1", "1", "1", "1"),
         (3, "a", "0", "0", "0", "1", "1")],
        "carnet bigint, problem_id string, " + cols)
    got = {(r.participant_id, r.problem_id): r for r in legacy_overlap(sessions_both_dialects(judge, legacy)).collect()}
    assert set(got) == {(1, "a"), (1, "b")}
    assert (got[(1, "a")].judge_rows, got[(1, "a")].legacy_rows, got[(1, "a")].cells_agree) == (2, 1, True)
    assert (got[(1, "b")].judge_cells, got[(1, "b")].legacy_cells, got[(1, "b")].cells_agree) == \
        (["---"], ["O--"], False)

"""The merged session table, compared with a plain merge of the same rows in Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from factorlab.plans import jobs
from factorlab.plans.master import SOURCES, merge_sources
from factorlab.sources.exports import clean_exports, scan_exports
from factorlab.sources.tables import read_table

MIN = dt.datetime.min


def _order(source, r):
    late = {"judge": lambda: (r.logged_at or MIN, r.ingested_at), "legacy": lambda: (r.ingested_at,),
            "upload": lambda: (r.file_path, r.line_no)}[source]()
    return (-SOURCES.index(source), *late, r.attempts, r.solved, -r.cell_order)


def _merge(rows):
    pairs, unmatched = defaultdict(list), 0
    for source, r in rows:
        if r.participant_id is None or not (r.problem_id or "").strip():
            unmatched += 1
        else:
            pairs[r.participant_id, r.problem_id].append((source, r))
    out = {}
    for key, found in pairs.items():
        source, r = max(found, key=lambda x: _order(*x))
        out[key] = (source, r.hide_tests, r.show_tries, r.try_timer, r.cell, r.attempts, r.solved, len(found),
                    [s for s in SOURCES if s in {x for x, _ in found}], len({x.cell for _, x in found}) == 1)
    return out, unmatched


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_equals_a_plain_merge(spark, test_data_root, scratch_dir, folder):
    data_dir = os.path.join(test_data_root, folder)
    both = jobs.sessions_both_dialects_load(spark, data_dir)
    upload = clean_exports(scan_exports(read_table(spark, data_dir, "export_files")))
    sources = {name: both.where(both.source == name) for name in SOURCES[:2]} | {"upload": upload}
    want, unmatched = _merge([(r.source, r) for r in both.collect()] + [("upload", r) for r in upload.collect()])
    got = merge_sources(sources, jobs.catalog_table(spark, data_dir), scratch_dir).collect()
    assert {(r.participant_id, r.problem_id): (r.source, r.hide_tests, r.show_tries, r.try_timer, r.cell, r.attempts, r.solved, r.rows,
                                                r.sources, r.cells_agree) for r in got} == want
    assert len(got) == len(want) and spark.read.parquet(f"{scratch_dir}/unmatched").count() == unmatched > 0
    assert {len(r.sources) for r in got} >= {1, 2}
    names = {r.problem_id: r.problem_name for r in both.collect()}
    assert all(r.problem_name == names.get(r.problem_id, r.problem_name) for r in got)
    assert sorted(map(str, jobs.sessions_master(spark, data_dir).collect())) == sorted(map(str, got))

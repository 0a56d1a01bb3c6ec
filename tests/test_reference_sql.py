"""Every analysis with reference SQL returns the same rows as DuckDB running it,
on the smallest tables and on the copy with nulls, repeated rows and keys."""

import os

import pytest

from compare import duckdb_over, mismatch
from factorlab.plans import jobs
from factorlab.plans.oracle import reference_sql

# Jobs whose function name differs from the analysis name.
JOB_NAMES = {"participant_treatment": "participant_treatment_job", "survey_quarantine": "survey_quarantine_load",
             "balanced_assignment": "balanced_assignment_job", "assignment_load": "assignment_load_job",
             "continue_assignment": "continue_assignment_job"}

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = os.path.join(test_data_root, folder)
    rel = duckdb_over(data_dir).execute(SQL[name])
    columns = [c[0] for c in rel.description]
    expected = rel.fetchall()
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, data_dir)
    assert df.columns == columns
    problem = mismatch([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem

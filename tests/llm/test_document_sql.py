import os

import pytest

from compare import duckdb_over, mismatch
from factorlab.llm import jobs
from factorlab.llm.oracle import reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, name", [(jobs.exact_duplicates, "exact_duplicates"), (jobs.filter_interactions, "filter_audit")])
def test_job_matches_sql(spark, test_data_root, folder, job, name):
    data_dir = os.path.join(test_data_root, folder)
    want = duckdb_over(data_dir).execute(reference_sql()[name]).fetchall()
    assert mismatch([tuple(r) for r in job(spark, data_dir).collect()], want) is None

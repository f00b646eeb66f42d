"""Every job with reference SQL returns the same rows as DuckDB does over the same tables."""

import pytest

from revlake import duckdb_reference, jobs
from tests.compare import diff_rows, duck_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_reference.BY_JOB))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(folder, duckdb_reference.BY_JOB[name])
    assert df.columns == cols
    problems = diff_rows(df.collect(), expected)
    assert not problems, problems

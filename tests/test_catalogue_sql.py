"""Each catalogue job equals its SQL restatement run by DuckDB, on two data sets."""

import pytest

from applens.jobs import catalogue
from tests.compare import assert_same, duck
from tests.conftest import tables

JOBS = sorted(
    name for name in dir(catalogue)
    if hasattr(catalogue, name.upper() + "_SQL") and callable(getattr(catalogue, name))
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, folder):
    tables_dir = tables(folder)
    con = duck(tables_dir)
    df = getattr(catalogue, job)(spark, tables_dir)
    assert_same(df, con, getattr(catalogue, job.upper() + "_SQL"))

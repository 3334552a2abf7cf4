"""Every query with reference SQL agrees with DuckDB on the smallest tables and the odd copy."""

import os

import pytest

from compare import duckdb_over, mismatches
from tickcast.plans import bar_jobs, file_jobs, model_jobs, scoring
from tickcast.plans.reference_sql import reference_queries

MODULES = [bar_jobs, file_jobs, model_jobs, scoring]
QUERIES = sorted(reference_queries())


def _job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb_over(data_dir)
    assert mismatches(_job(name)(spark, data_dir), reference_queries()[name], con) == []

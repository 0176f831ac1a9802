"""Jobs against their DuckDB reference statements on the sf0.01 tables."""

import os

import pytest

from rollbook import jobs
from rollbook.plans.reference_sql import reference_queries
from tests import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, name, scale):
    root = compare.data_root(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    expected = compare.normalise(compare.duckdb_rows(root, reference_queries()[name]))
    got = compare.normalise(compare.spark_rows(getattr(jobs, name)(spark, root)))
    assert got == expected

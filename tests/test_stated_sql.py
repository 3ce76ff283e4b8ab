"""Each job with an SQL statement returns exactly what the SQL states, on every test scale."""

from __future__ import annotations

import pytest

from quoteflow import jobs
from quoteflow.sql import stated_sql
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import tables_dir

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(stated_sql()))
def test_job_matches_stated_sql(spark, name, scale):
    folder = tables_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duckdb_rows(stated_sql()[name], folder)
    assert df.columns == columns
    assert_same(spark_rows(df), expected)

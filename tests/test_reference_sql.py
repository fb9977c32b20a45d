"""Each job with a plain-SQL statement returns the same rows as DuckDB does on the same tables."""

import pytest

from shoplens import jobs
from shoplens.sql import available, reference_sql
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

ORDERED = {"monthly_revenue"}


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_dir, name):
    con = duck(small_dir)
    expected = rows_of_sql(con, reference_sql(name))
    result = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(rows_of_spark(result), expected, ordered=name in ORDERED)

"""Every job with result SQL gives the same rows as DuckDB over the same tables."""

import pytest
from frames import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

from tabulon import jobs
from tabulon.plans import result_sql, result_sql_names

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_result_sql(spark, name, scale):
    folder = data_dir(scale)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(duck_for(folder), result_sql(name))
    assert_same_rows(got, want)

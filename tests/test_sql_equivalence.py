"""Each batch job against its SQL statement over the landed tables (whole tables)."""

from __future__ import annotations

import pytest

import logsift.plans.access as access
import logsift.plans.access_sql as sql
import logsift.plans.kafka as kafka
from compare import data_dir, diff, duckdb_rows, spark_rows

JOBS = {name: (getattr(access, name), text) for name, text in sql.ACCESS_SQL.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    job, text = JOBS[name]
    tables = data_dir(scale)
    df = job(spark, tables)
    names, expected = duckdb_rows(text, tables)
    assert df.columns == names
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)

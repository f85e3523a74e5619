"""Every job that has reference SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from data_folders import data_root
from reference_sql import REFERENCE_SQL, STORED_TABLE_SQL
from sqlcheck import diff, duck, rows_of_spark, rows_of_sql
from streamland.plans import reports as R
from streamland.plans import tables as TB


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, which):
    path = os.path.join(data_root(), which)
    job = getattr(R, name)
    got = rows_of_spark(job(spark, path))
    want = rows_of_sql(duck(path), REFERENCE_SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(STORED_TABLE_SQL))
def test_stored_table_job_matches_reference_sql(spark, name, scratch):
    path = os.path.join(data_root(), "odd")
    job = getattr(TB, name)
    got = rows_of_spark(job(spark, path) if name == "table_scan" else job(spark, path, scratch))
    want = rows_of_sql(duck(path), STORED_TABLE_SQL[name])
    assert got == want, diff(got, want)

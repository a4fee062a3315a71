"""Every job with reference SQL gives the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

import oracle
from carbonledger.plans import jobs
from carbonledger.streaming import jobs as stream_jobs

SQL = oracle.sql_files()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in _job(name)(spark, data_dir).collect()]
    want = oracle.duckdb_rows(data_dir, SQL[name].read_text())
    assert not oracle.diff(got, want), oracle.diff(got, want)
    if name not in ("check_bill_provider_values",):
        assert got, "a comparison of two empty results proves nothing"

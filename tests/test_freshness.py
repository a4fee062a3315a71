from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.operators.quality import source_freshness
from carbonledger.plans import jobs


@pytest.mark.parametrize(
    "as_of, status, age",
    [
        ("2026-03-15 12:00:00", "pass", 14.0),
        ("2026-04-15 12:00:00", "warn", 45.0),
        ("2026-07-01 12:00:00", "error", 122.0),
        ("2026-02-27 12:00:00", "pass", -2.0),
    ],
)
def test_status_by_age(spark, as_of, status, age):
    bills = fx.bills_df(spark)  # every line loaded at 2026-03-01 12:00
    (row,) = source_freshness({"bills": bills}, F.to_timestamp(F.lit(as_of))).collect()
    assert (row.source_table, row.maxloaded_at, row.status) == ("bills", fx.LOADED, status)
    assert row.age_days == pytest.approx(age)


def test_empty_source_is_an_error(spark):
    empty = fx.usage_df(spark, [])
    (row,) = source_freshness({"usage": empty}, F.current_timestamp()).collect()
    assert row.maxloaded_at is None and row.age_days is None and row.status == "error"


def test_job_uses_the_pinned_time(spark, data_root):
    spark.conf.set(jobs.AS_OF_CONF, "2026-07-01 00:00:00")
    try:
        rows = {r.source_table: r for r in jobs.check_source_freshness(spark, f"{data_root}/sf0.001").collect()}
    finally:
        spark.conf.unset(jobs.AS_OF_CONF)
    for r in rows.values():
        expected = (dt.datetime(2026, 7, 1) - r.maxloaded_at).total_seconds() / 86400
        assert r.age_days == pytest.approx(expected)
    assert set(rows) == {"sku_bill_export", "project_usage_export"}

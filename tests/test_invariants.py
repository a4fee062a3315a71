"""Properties that hold for any input: partitioning, bag splits, totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonledger.operators import insights, marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.sources import read_raw, rename_columns, schemas


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw(spark, f"{data_root}/odd")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_marts_do_not_depend_on_partitioning(spark, raw):
    bills = staging.stage_sku_bills(raw.bills)
    usage = staging.stage_project_usage(raw.usage, raw.lookup)
    base = allocate_co2(usage, bills)
    shuffled = allocate_co2(usage.repartition(13, "project_id"), bills.repartition(3))
    for build in (marts.project_footprint, marts.region_intensity, marts.growth_forecast):
        assert _rows(build(base)) == _rows(build(shuffled))


def test_project_shares_total_about_100(raw):
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    (total,) = marts.project_footprint(allocated).agg(F.sum("pct_of_total_co2")).first()
    assert total == pytest.approx(100, abs=0.01)
    (cats,) = insights.co2_by_usage_category(allocated).agg(F.sum("pct_of_total_co2")).first()
    assert cats == pytest.approx(100, abs=0.01)


def test_usage_splits_into_matched_and_unmatched(raw):
    bills = staging.stage_sku_bills(raw.bills)
    usage = staging.stage_project_usage(raw.usage, raw.lookup)
    keys = bills.select("provider", "sku_description").distinct()
    matched = usage.join(keys, ["provider", "sku_description"], "left_semi").count()
    (unmatched,) = insights.unallocated_usage_by_provider(usage, bills).agg(F.sum("unmatched_rows")).first()
    assert matched + unmatched == usage.count()


def test_quarantine_and_staging_input_cover_every_raw_line_once(raw):
    held = staging.quarantine_incomplete_usage(raw.usage)
    kept = staging.complete_usage(raw.usage)
    assert held.count() + kept.count() == raw.usage.count()
    assert _rows(held.drop("reason").unionByName(kept)) == _rows(raw.usage)


def test_export_headers_rename_to_declared_names(spark):
    # a made-up line under the provider's original export headers
    row = [("AWS", "vm (ABC)", "Compute", "grid", 1.25)]
    df = spark.createDataFrame(row, "a string, b string, c string, d string, e double").toDF(
        *schemas.BILL_EXPORT_HEADERS
    )
    out = rename_columns(df, schemas.BILL_EXPORT_HEADERS)
    assert out.columns == list(schemas.BILL_EXPORT_HEADERS.values())
    assert out.first().total_emissions_kgco2 == 1.25
    usage = spark.createDataFrame([("AWS", "p1", "vm", "eu.cloud.example", 2.0)], "a string, b string, c string, d string, e double").toDF(
        *schemas.USAGE_EXPORT_HEADERS
    )
    assert rename_columns(usage, schemas.USAGE_EXPORT_HEADERS).first().emissions_pct_of_total == 2.0

"""The hand-worked case and its edge cases, end to end."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException, PySparkException

import fixtures as fx
from carbonledger.operators import marts, quality, staging
from carbonledger.operators.allocation import allocate_co2


def run(raw):
    bills = staging.stage_sku_bills(raw.bills)
    usage = staging.stage_project_usage(raw.usage, raw.lookup)
    allocated = allocate_co2(usage, bills)
    project = marts.project_footprint(allocated)
    region = marts.region_intensity(allocated)
    forecast = marts.growth_forecast(allocated)
    rel = quality.Relations(bills, usage, allocated, project, region, forecast)
    return rel


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def report(rel):
    return {(r.table_name, r.check_name, r.column_name): (r.failures, r.status) for r in quality.quality_report(rel).collect()}


def test_staged_bills_merge_variants(spark):
    rel = run(fx.raw(spark))
    rows = by(rel.stg_sku_bills.collect(), "provider", "sku_description", "usage_category")
    assert len(rows) == 6
    assert sum(r.total_emissions_kgco2 for r in rows.values()) == pytest.approx(1730)
    vm = rows[("AWS", "vm", "Compute")]
    assert (vm.total_emissions_kgco2, vm.product_category_variants, vm.is_uncategorized) == (1000.0, 3, True)
    # the NULL-amount uncategorized variant is dropped before the flag is taken
    assert rows[("AWS", "disk", "Storage")].is_uncategorized is False
    # only NULL product categories: the flag is NULL
    assert rows[("AWS", "support", "Other")].is_uncategorized is None
    assert ("AWS", "ghost", "Storage") not in rows


def test_staged_usage_and_allocation(spark):
    rel = run(fx.raw(spark))
    assert rel.stg_project_usage.count() == 11
    alloc = rel.int_co2_allocated.collect()
    assert len(alloc) == 9
    assert sum(r.co2_allocated_kgco2 for r in alloc) == pytest.approx(513)
    p2 = sorted(r.co2_allocated_kgco2 for r in alloc if r.project_id == "p2")
    assert p2 == [2.0, 100.0, 100.0]
    p3 = [r for r in alloc if r.project_id == "p3"]
    assert [(r.provider, r.co2_allocated_kgco2, r.geographic_zone) for r in p3] == [("GCP", 20.0, "North America")]
    p4 = [r for r in alloc if r.project_id == "p4"][0]
    assert (p4.geographic_zone, p4.timezone) == ("Unknown", "Unknown")
    assert [r.is_admin_project for r in alloc if r.project_id == "p6"] == [True]


def test_project_mart(spark):
    rel = run(fx.raw(spark))
    rows = by(rel.mart_co2_by_project.collect(), "project_id")
    expected = {
        "p1": ("north", False, "AWS", 220, 200, 20, 0, 0, 2, True, 42.8850, 1),
        "p2": ("north", False, "AWS", 202, 200, 0, 2, 0, 2, True, 39.3762, 2),
        "p6": ("admin", True, "AWS", 50, 50, 0, 0, 0, 1, True, 9.7466, 3),
        "p3": ("west", False, "GCP", 20, 20, 0, 0, 0, 1, False, 3.8986, 4),
        "p4": ("nowhere", False, "AWS", 20, 0, 20, 0, 0, 1, False, 3.8986, 4),
        "p5": ("north", False, "AWS", 1, 0, 0, 0, 1, 1, None, 0.1949, 6),
    }
    assert set(rows) == {(k,) for k in expected}
    for key, exp in expected.items():
        r = rows[(key,)]
        got = (
            r.region,
            r.is_admin_project,
            r.provider,
            r.total_co2_kg,
            r.co2_compute_kg,
            r.co2_storage_kg,
            r.co2_data_transfer_kg,
            r.co2_other_kg,
            r.sku_count,
            r.has_uncategorized_skus,
            r.pct_of_total_co2,
            r.co2_rank,
        )
        assert got == pytest.approx(exp), key


def test_region_mart(spark):
    rel = run(fx.raw(spark))
    rows = by(rel.mart_co2_by_region.collect(), "region")
    expected = {
        "nowhere": ("AWS", "Unknown", "Unknown", 20, 1, 1, 20, 0, 20, 0, 4.3197, 1, "Lowest Carbon"),
        "west": ("GCP", "North America", "America/Denver", 20, 1, 1, 20, 20, 0, 0, 4.3197, 1, "Lowest Carbon"),
        "north": ("AWS", "Europe", "Europe/Oslo", 423, 3, 4, 141, 400, 20, 2, 91.3607, 3, "Low Carbon"),
    }
    assert set(rows) == {(k,) for k in expected}
    for key, exp in expected.items():
        r = rows[(key,)]
        got = tuple(r)[1:]
        assert got == pytest.approx(exp), key


def test_forecast(spark):
    rel = run(fx.raw(spark))
    (f,) = rel.mart_co2_forecast.collect()
    assert tuple(f) == pytest.approx((5, 463, 92.6, 6, 1, 555.6, 92.6, 20, 527.82, 27.8))


def test_quality_report_grades(spark):
    rel = run(fx.raw(spark))
    rep = report(rel)
    assert len(rep) == 36
    statuses = [s for _, s in rep.values()]
    assert statuses.count("pass") == 32 and statuses.count("warn") == 3 and statuses.count("error") == 1
    assert rep[("stg_sku_bills", "unique", "sku_description")] == (1, "warn")
    assert rep[("stg_project_usage", "relationships", "sku_description")] == (1, "warn")
    assert rep[("stg_project_usage", "shares_total", "usage_pct_of_total")] == (1, "warn")
    assert rep[("stg_sku_bills", "not_null", "is_uncategorized")] == (1, "error")
    (row,) = quality.shares_off_total(rel.stg_project_usage).collect()
    assert row.total_pct == pytest.approx(89.0) and row.deviation_from_100pct == pytest.approx(0.11)


def test_published_forecast_figures(spark):
    """4,322 projects and 430.97 kg reproduce the published two-place targets."""
    from pyspark.sql import functions as F

    base = spark.createDataFrame([(4322, 430.97, 0.0997)], "current_projects long, current_total_co2_kg double, avg_co2_per_project_kg double")
    cols = marts.forecast_columns(0.20, 0.70)
    (r,) = base.select(cols["projected_co2_kg"], cols["co2_increase_kg"], cols["optimistic_co2_target_kg"]).collect()
    assert abs(r[0] - 517.15) < 0.01 and abs(r[1] - 86.18) < 0.01 and abs(r[2] - 491.29) < 0.01
    assert F is not None


# --- edge cases ------------------------------------------------------------------


def test_second_usage_category_splits_usage_rows(spark):
    rel = run(fx.raw(spark, bills=fx.BILLS + [("AWS", "egress", "Other", "grid", 25.0)]))
    egress = sorted(r.co2_allocated_kgco2 for r in rel.int_co2_allocated.collect() if r.sku_description == "egress")
    assert egress == [1.0, 2.0]
    p2 = [r for r in rel.mart_co2_by_project.collect() if r.project_id == "p2"][0]
    assert p2.sku_count == 2


def test_unaccepted_provider_and_category(spark):
    rel = run(fx.raw(spark, bills=fx.BILLS + [("OVH", "tape", "Archive", "grid", 5.0)]))
    rep = report(rel)
    assert rep[("stg_sku_bills", "accepted_values", "provider")] == (1, "error")
    assert rep[("stg_sku_bills", "accepted_values", "usage_category")] == (1, "error")


def _replace_usage(index, row):
    rows = list(fx.USAGE)
    rows[index] = row
    return rows


def test_null_region(spark):
    rel = run(fx.raw(spark, usage=_replace_usage(6, ("AWS", "p4", "disk", None, 10.0))))
    assert [r.is_admin_project for r in rel.stg_project_usage.collect() if r.project_id == "p4"] == [False]
    assert "p4" in {r.project_id for r in rel.mart_co2_by_project.collect()}
    assert None not in {r.region for r in rel.mart_co2_by_region.collect()}
    (f,) = rel.mart_co2_forecast.collect()
    assert f.current_projects == 5
    rep = report(rel)
    for key in [
        ("stg_project_usage", "not_null", "region"),
        ("int_co2_allocated", "not_null", "region"),
        ("mart_co2_by_project", "not_null", "region"),
    ]:
        assert rep[key] == (1, "error")


def test_internal_region_without_suffix(spark):
    usage = list(fx.USAGE)
    usage[6] = ("AWS", "p4", "disk", "vpn.internal", 10.0)
    raw_usage = fx.usage_df(spark, usage)
    # the region of this one row arrives without the domain suffix
    from pyspark.sql import functions as F

    raw_usage = raw_usage.withColumn(
        "region", F.when(F.col("product") == "p4", F.lit("vpn.internal")).otherwise(F.col("region"))
    )
    rel = run(fx.raw(spark, raw_usage=raw_usage))
    assert [r.is_admin_project for r in rel.stg_project_usage.collect() if r.project_id == "p4"] == [False]
    assert "p4" in {r.project_id for r in rel.mart_co2_by_project.collect()}
    assert "vpn.internal" not in {r.region for r in rel.mart_co2_by_region.collect()}
    assert rel.mart_co2_forecast.collect()[0].current_projects == 5


def test_project_in_two_regions(spark):
    rel = run(fx.raw(spark, usage=_replace_usage(1, ("AWS", "p1", "disk", "west", 10.0))))
    assert sum(1 for r in rel.mart_co2_by_project.collect() if r.project_id == "p1") == 2
    assert sum(1 for r in rel.mart_co2_by_region.collect() if r.region == "west") == 2
    rep = report(rel)
    assert rep[("mart_co2_by_project", "unique", "project_id")][1] == "error"
    assert rep[("mart_co2_by_region", "unique", "region")][1] == "error"
    keys = {(r.mart, r.key_value) for r in quality.mart_key_duplicates(rel.mart_co2_by_project, rel.mart_co2_by_region).collect()}
    assert keys == {("mart_co2_by_project", "p1"), ("mart_co2_by_region", "west")}


def test_duplicated_lookup_row(spark):
    rel = run(fx.raw(spark, lookup=fx.LOOKUP + [fx.LOOKUP[1]]))
    assert sum(1 for r in rel.stg_project_usage.collect() if r.project_id == "p3") == 4
    (row,) = quality.shares_off_total(rel.stg_project_usage).collect()
    assert row.total_pct == pytest.approx(96.0)


def test_complete_shares_pass(spark):
    rel = run(fx.raw(spark, usage=_replace_usage(11, ("AWS", "p9", "vm", "north", 11.0))))
    assert quality.shares_off_total(rel.stg_project_usage).count() == 0


def test_empty_usage(spark):
    rel = run(fx.raw(spark, usage=[]))
    assert rel.mart_co2_by_project.count() == 0
    assert rel.mart_co2_by_region.count() == 0
    (f,) = rel.mart_co2_forecast.collect()
    assert f.current_projects == 0 and f.growth_pct == 20.0
    assert f.current_total_co2_kg is None and f.projected_co2_kg is None and f.optimistic_co2_target_kg is None
    assert quality.shares_off_total(rel.stg_project_usage).count() == 0


def test_all_zero_bills_raise(spark):
    zero = [(p, s, c, pc, None if kg is None else 0.0) for p, s, c, pc, kg in fx.BILLS]
    rel = run(fx.raw(spark, bills=zero))
    with pytest.raises((ArithmeticException, PySparkException)):
        rel.mart_co2_by_project.collect()
    with pytest.raises((ArithmeticException, PySparkException)):
        rel.mart_co2_by_region.collect()

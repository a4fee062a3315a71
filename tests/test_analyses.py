"""Analyses without reference SQL: approximations, ties and the routing plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.operators import insights, marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.sources import read_raw


def _allocated(spark, data_dir):
    raw = read_raw(spark, data_dir)
    return allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_project_counts_within_five_percent(spark, data_root, folder):
    allocated = _allocated(spark, f"{data_root}/{folder}")
    exact = {tuple(r[:4]): r for r in marts.region_intensity(allocated).collect()}
    approx = {tuple(r[:4]): r for r in marts.approx_region_intensity(allocated).collect()}
    assert set(exact) == set(approx)
    for key, r in approx.items():
        e = exact[key]
        assert r.total_co2_kg == e.total_co2_kg
        assert abs(r.approx_project_count - e.project_count) <= 0.05 * e.project_count


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, data_root, folder):
    project = marts.project_totals(_allocated(spark, f"{data_root}/{folder}"))
    values = sorted(r[0] for r in project.select("total_co2_kg").collect() if r[0] is not None)
    n = len(values)
    got = insights.project_emission_quantiles(project).collect()
    assert [r.quantile for r in got] == [0.10, 0.25, 0.50, 0.75, 0.90, 0.99]
    assert [r.total_co2_kg for r in got] == sorted(r.total_co2_kg for r in got)
    for r in got:
        assert r.total_co2_kg in values
        # some position holding this value lies within 0.01 * n of q * n
        lo = values.index(r.total_co2_kg) + 1
        hi = n - values[::-1].index(r.total_co2_kg)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_empty_input(spark):
    empty = spark.createDataFrame([], "total_co2_kg double")
    assert insights.project_emission_quantiles(empty).count() == 0


def test_intensity_gap_names_tied_regions(spark):
    mart = spark.createDataFrame(
        [("a", 0.5), ("b", 0.5), ("c", 2.0), ("d", None)], "region string, co2_per_project_kg double"
    )
    (r,) = insights.region_intensity_gap(mart).collect()
    assert r.greenest_region in {"a", "b"} and r.greenest_kg_per_project == 0.5
    assert r.least_green_region == "c" and r.intensity_ratio == 4.0
    (z,) = insights.region_intensity_gap(mart.where(F.col("region") == "zz")).collect()
    assert z.greenest_region is None and z.intensity_ratio is None
    zero = spark.createDataFrame([("a", 0.0), ("b", 1.0)], "region string, co2_per_project_kg double")
    assert insights.region_intensity_gap(zero).collect()[0].intensity_ratio is None


def test_summary_matches_its_sources(spark):
    raw = fx.raw(spark)
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    cats = insights.co2_by_usage_category(allocated)
    gap = insights.region_intensity_gap(marts.region_intensity(allocated))
    forecast = marts.growth_forecast(allocated)
    (s,) = insights.business_questions_summary(cats, gap, forecast).collect()
    compute = [r.pct_of_total_co2 for r in cats.collect() if r.usage_category == "Compute"][0]
    (f,) = forecast.collect()
    assert s.compute_share_pct == compute
    assert s.greenest_kg_per_project == 20.0 and s.least_green_region == "north"
    assert (s.current_projects, s.baseline_co2_kg, s.linear_target_kg, s.optimistic_target_kg, s.savings_kg) == (
        f.current_projects,
        f.current_total_co2_kg,
        f.projected_co2_kg,
        f.optimistic_co2_target_kg,
        f.co2_savings_green_routing_kg,
    )


def test_green_routing_fills_greenest_regions_first(spark, data_root):
    allocated = _allocated(spark, f"{data_root}/sf0.01")
    region = marts.region_intensity(allocated)
    forecast = marts.growth_forecast(allocated)
    rows = sorted(insights.green_routing_forecast(region, forecast).collect(), key=lambda r: (r.co2_per_project_kg, r.region, r.provider))
    (f,) = forecast.collect()
    placed = [r.new_projects_placed for r in rows]
    # As many as the linear target assumes, which is not a whole number.
    assert abs(sum(placed) + rows[0].unplaced_new_projects - 0.2 * f.current_projects) < 1e-6
    assert all(0 <= r.new_projects_placed <= r.capacity_new_projects for r in rows)
    # once a region is not filled up, no greener-later region receives anything
    first_partial = next((i for i, r in enumerate(rows) if r.new_projects_placed < r.capacity_new_projects), len(rows))
    assert all(p == 0 for p in placed[first_partial + 1 :])
    assert rows[0].green_routed_target_kg <= rows[0].linear_target_kg


def test_multi_region_lists_sorted_distinct_regions(spark):
    usage = spark.createDataFrame(
        [("p", "b"), ("p", "a"), ("p", "b"), ("p", None), ("q", "a"), ("q", "a"), ("r", "A"), ("r", "a")],
        "project_id string, region string",
    )
    got = {r.project_id: (r.region_count, r.regions) for r in insights.multi_region_projects(usage).collect()}
    assert got == {"p": (2, ["a", "b"]), "r": (2, ["A", "a"])}


def test_region_lists_sort_by_code_point(spark):
    usage = spark.createDataFrame(
        [("p", "é-1"), ("p", "z-1"), ("p", "Z-1"), ("p", "å-2")], "project_id string, region string"
    )
    (row,) = insights.multi_region_projects(usage).collect()
    assert row.regions == sorted(["é-1", "z-1", "Z-1", "å-2"]) == ["Z-1", "z-1", "å-2", "é-1"]

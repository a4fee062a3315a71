"""Jobs over the hand-worked case; every expected row was worked out by hand from the lines in fixtures."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.config import Parameters
from carbonledger.operators import insights, marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.plans import jobs

LATE = dt.datetime(2026, 5, 1)
NORTH = "north.cloud.example"

#: The case as it is.
PLAIN = {
    "sku_allocation_reconciliation": [
        ("AWS", "vm", "Compute", 1000.0, 4, 450.0, 0.45),
        ("AWS", "disk", "Storage", 200.0, 2, 40.0, 0.2),
        ("AWS", "egress", "Data Transfer", 50.0, 1, 2.0, 0.04),
        ("AWS", "support", "Other", 10.0, 1, 1.0, 0.1),
        ("GCP", "vm", "Compute", 400.0, 1, 20.0, 0.05),
        ("AWS", "idle", "Compute", 70.0, 0, 0.0, 0.0),
    ],
    "zone_intensity": [("Europe", 423.0, 3, 141.0), ("North America", 20.0, 1, 20.0), ("Unknown", 20.0, 1, 20.0)],
    "project_uncategorized_exposure": [
        ("p1", 220.0, 200.0, 0.0),
        ("p2", 202.0, 200.0, 0.0),
        ("p3", 20.0, 0.0, 0.0),
        ("p4", 20.0, 0.0, 0.0),
        ("p5", 1.0, 0.0, 1.0),
        ("p6", 50.0, 50.0, 0.0),
    ],
    "quarantine_null_emission_bills": [
        ("AWS", "disk", "Storage", "Uncategorized", None, "bills-1.csv", fx.LOADED, False),
        ("AWS", "ghost", "Storage", "grid", None, "bills-1.csv", fx.LOADED, True),
    ],
    "billed_emissions_by_category": [
        ("AWS", "Compute", 1070.0, 2, 4),
        ("AWS", "Storage", 200.0, 1, 1),
        ("AWS", "Data Transfer", 50.0, 1, 1),
        ("AWS", "Other", 10.0, 1, 1),
        ("GCP", "Compute", 400.0, 1, 1),
    ],
    "clean_usage_regions": [
        (NORTH, "north", False, 1, 9),
        ("west.cloud.example", "west", False, 1, 2),
        ("nowhere.cloud.example", "nowhere", False, 0, 1),
        ("admin.cloud.example", "admin", True, 0, 1),
    ],
    "duplicate_usage_lines": [("AWS", "p2", "vm", NORTH, 10.0, "usage-1.csv", fx.LOADED, 2, 10.0)],
    "distribute_billed_co2": [
        ("AWS", "p1", 1000 * 20 / 45 + 100),
        ("AWS", "p2", 1000 * 20 / 45 + 50),
        ("AWS", "p4", 100.0),
        ("AWS", "p5", 10.0),
        ("AWS", "p6", 1000 * 5 / 45),
        ("AWS", None, 70.0),
        ("GCP", "p3", 400.0),
    ],
}

#: With a SKU under two categories, a line without a region, a misspelt region, and a second delivery of both.
ODD = {
    "usage_category_fanout": [("AWS", "vm", 2, 8, 8)],
    "region_lookup_misses": [("nowhere", 1, 1, 10.0), ("admin", 1, 1, 5.0), (None, 2, 1, 2.0), ("NORTH", 2, 1, 2.0)],
    "region_spelling_variants": [("NORTH", "north", 2, 1, 2.0)],
    "redelivered_usage_rows": [
        ("AWS", "p9", "vm", None, 1.0, 2, 2, fx.LOADED, LATE),
        ("AWS", "p9", "vm", "NORTH.cloud.example", 1.0, 2, 2, fx.LOADED, LATE),
    ],
    # 5% of 1,000 kg and of 500 kg; twice 1% of both.
    "regional_exclusions": [("admin_project", 2, 1, 75.0), ("null_region", 4, 1, 30.0)],
}


def _bag(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    return fx.write_raw(fx.raw(spark), str(tmp_path_factory.mktemp("plain")))


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    more = fx.usage_df(spark, [("AWS", "p9", "vm", None, 1.0), ("AWS", "p9", "vm", "NORTH", 1.0)])
    again = more.withColumns({"source_file": F.lit("usage-2.csv"), "loaded_at": F.lit(LATE)})
    usage = fx.usage_df(spark).unionByName(more).unionByName(again)
    raw = fx.raw(spark, bills=[*fx.BILLS, ("AWS", "vm", "Storage", "grid", 500.0)], raw_usage=usage)
    return fx.write_raw(raw, str(tmp_path_factory.mktemp("odd")))


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_plain_case(spark, plain, name):
    assert _bag(getattr(jobs, name)(spark, plain).collect()) == _bag(PLAIN[name])


@pytest.mark.parametrize("name", sorted(ODD))
def test_odd_case(spark, odd, name):
    assert _bag(getattr(jobs, name)(spark, odd).collect()) == _bag(ODD[name])


def test_null_profile(spark, odd):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.raw_null_profile(spark, odd).collect()}
    assert rows["project_usage_export", "region"] == (17, 2)
    assert rows["project_usage_export", "product"] == (17, 1)
    assert rows["sku_bill_export", "total_emissions_kgco2"] == (11, 2)
    assert rows["region_lookup", "timezone"] == (2, 0)


def test_scenarios(spark, plain):
    # Five projects with 463 kg: one more at 20% growth, at 92.6 kg times the efficiency.
    rows = [r for r in jobs.forecast_scenario_grid(spark, plain).collect() if r.growth == 0.2]
    assert _bag(rows) == _bag(
        [
            (0.2, 0.5, 5, 463.0, 92.6, 1.0, 555.6, 509.3, 46.3),
            (0.2, 0.7, 5, 463.0, 92.6, 1.0, 555.6, 527.82, 27.8),
            (0.2, 0.9, 5, 463.0, 92.6, 1.0, 555.6, 546.34, 9.3),
        ]
    )


def test_restated_footprint(spark, tmp_path):
    bills = fx.bills_df(spark, [("AWS", "vm", "Compute", "grid", 500.0), ("AWS", "ghost", "Storage", "grid", 100.0)])
    usage = fx.usage_df(spark, [("AWS", "p1", "disk", "north", 5.0)])
    raw = fx.raw(spark)
    late = replace(
        raw,
        bills=raw.bills.unionByName(bills.withColumn("loaded_at", F.lit(LATE))),
        usage=raw.usage.unionByName(usage.withColumn("loaded_at", F.lit(LATE))),
    )
    got = jobs.restate_project_footprint(spark, fx.write_raw(late, str(tmp_path))).collect()
    assert _bag(got) == _bag(
        [
            ("p1", 220.0, 100.0, 10.0, 330.0),
            ("p2", 202.0, 100.0, 0.0, 302.0),
            ("p3", 20.0, 0.0, 0.0, 20.0),
            ("p4", 20.0, 0.0, 0.0, 20.0),
            ("p5", 1.0, 0.0, 0.0, 1.0),
            ("p6", 50.0, 25.0, 0.0, 75.0),
            ("p7", 0.0, 3.0, 0.0, 3.0),
        ]
    )


def test_migrations_name_the_greenest_region_of_the_zone(spark, tmp_path):
    # South is listed twice, and its lines still count once: one project with 20 kg against 141 kg in north.
    lookup = [*fx.LOOKUP, ("south", "AWS", "Oceania", None), ("south", "AWS", "Europe", None), ("void", "AWS", None, None)]
    usage = [*fx.USAGE, ("AWS", "p9", "disk", "south", 10.0), ("AWS", "p9", "disk", "void", 1.0)]
    got = jobs.plan_region_migrations(spark, fx.write_raw(fx.raw(spark, usage=usage, lookup=lookup), str(tmp_path))).collect()
    want = [(p, "north", "Europe", "south", kg, 7.05, kg / 7.05, kg - kg / 7.05) for p, kg in (("p1", 220.0), ("p2", 202.0), ("p5", 1.0))]
    assert _bag(got) == _bag(want)


def test_routing_places_what_the_linear_target_assumes(spark):
    # Three projects: the linear target adds 0.6 of one, and so does the routed one.
    usage = [("AWS", f"p{i}", "vm", "north", 10.0) for i in range(3)]
    raw = fx.raw(spark, usage=usage)
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    regions, forecast = marts.region_intensity(allocated), marts.growth_forecast(allocated)
    (row,) = insights.green_routing_forecast(regions, forecast).collect()
    assert (row.new_projects_placed, row.savings_vs_linear_kg) == (pytest.approx(0.6), 0.0)
    (row,) = insights.green_routing_forecast(regions.where("false"), forecast).collect()
    assert (row.region, row.unplaced_new_projects, row.savings_vs_linear_kg) == (None, pytest.approx(0.6), 0.0)


def test_marts_split_by_the_given_categories(spark):
    params = Parameters(categories=("Storage", "Compute"))
    raw = fx.raw(spark)
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    state = marts.merge_states(marts.allocation_state(allocated))
    totals = marts.project_totals_from_state(state, params)
    assert _bag(totals.collect()) == _bag(marts.project_totals(allocated, params).collect())
    assert totals.where("project_id = 'p1'").first().co2_storage_kg == 20.0
    assert "co2_compute_kg" in marts.region_intensity_from_state(state, params).columns

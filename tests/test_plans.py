"""Physical plan shape: pushdown, pruning, broadcast of the lookup, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonledger.operators import insights, marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.operators.skew import frequent_keys, join_frequent
from carbonledger.sources import read_raw, schemas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def allocated(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.01")
    return allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))


def test_lookup_is_broadcast_and_filters_pushed(allocated):
    plan = _plan(allocated)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "PushedFilters: [IsNotNull(product), IsNotNull(emissions_pct_of_total)" in plan
    # the usage scan reads only the columns the allocation needs
    assert "source_file" not in plan and "loaded_at" not in plan


@pytest.mark.parametrize("build", [marts.project_footprint, marts.region_intensity, marts.growth_forecast])
def test_marts_run_without_python(allocated, build):
    plan = _plan(build(allocated))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_project_rank_is_range_partitioned(allocated):
    plan = _plan(marts.project_footprint(allocated))
    # no SQL rank() window over all project rows; ranks come from the stored range assignment
    assert "rank(" not in plan.lower()
    assert "_b:int" in plan


def test_a_hot_sku_is_joined_in_many_tasks(spark):
    """One made-up SKU holds all usage; without broadcasting, its rows must not meet in one task."""
    usage = spark.range(4000).selectExpr(
        "'AWS' AS provider", "concat('p', id) AS project_id", "'vm' AS sku_description", "'north' AS region",
        "'Europe' AS geographic_zone", "'UTC' AS timezone", "false AS is_admin_project", "id / 8e6 AS usage_pct_of_total")
    bills = spark.range(1).selectExpr(
        "'AWS' AS provider", "'vm' AS sku_description", "'Compute' AS usage_category", "false AS is_uncategorized",
        "1L AS product_category_variants", "1000.0D AS total_emissions_kgco2")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64",
               "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        rows = allocate_co2(usage, bills, rows_per_part=500)
        tasks = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 4000 and len(tasks) > 1
        assert max(r["count"] for r in tasks) < 2500
        by_sku = _plan(rows.groupBy("provider", "sku_description").agg(F.sum("co2_allocated_kgco2")))
        assert by_sku.index("Exchange") < by_sku.index("Join")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_keys_are_split_by_their_measured_size(spark):
    """Half of the made-up usage is of one SKU; the bills of the others are joined as they are."""
    usage = spark.range(4000).selectExpr("if(id % 2 = 0, 'hot', concat('sku', id % 1000)) AS sku", "id AS line")
    bills = usage.select("sku").distinct().selectExpr("sku", "length(sku) AS kg")
    assert [tuple(r) for r in frequent_keys(usage, ["sku"], 250).collect()] == [("hot", 8)]
    assert frequent_keys(usage, ["sku"]).isEmpty() and frequent_keys(usage.limit(0), ["sku"]).isEmpty()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plain = usage.join(bills, "sku")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = join_frequent(usage, bills, ["sku"], ["line"], 250)
        assert joined.columns == plain.columns
        assert joined.exceptAll(plain).isEmpty() and joined.count() == 4000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_allocation_state_is_stored_without_a_shuffle(allocated):
    without, with_state = _plan(allocated), _plan(marts.allocation_state(allocated))
    assert with_state.count("Exchange") == without.count("Exchange")


def test_project_rows_are_shuffled_before_they_are_grouped(spark, monkeypatch):
    """Made-up rows, most of them of one project, which is split; its SKUs occur in several categories."""
    monkeypatch.setattr(marts, "ROWS_PER_GROUPING", 100)
    state = spark.range(3000).selectExpr(
        "if(id % 3 = 0, concat('p', id), 'hot') AS project_id", "'north' AS region", "false AS is_admin_project", "'AWS' AS provider",
        "id % 70 AS sku", "if(id % 2 = 0, 'Compute', 'Storage') AS usage_category", "id * 1000000 AS co2_micros", "id = 1 AS is_uncategorized")
    totals = marts.project_totals_from_state(state)
    plan = _plan(totals)
    first = plan[plan.rindex("REPARTITION_BY_NUM"):]
    assert "co2_micros" in first and "sum(co2_micros" not in first
    assert totals.count() == 1001
    hot = totals.where("project_id = 'hot'").first()
    ids = [i for i in range(3000) if i % 3]
    assert (hot.total_co2_kg, hot.co2_compute_kg) == (sum(ids), sum(i for i in ids if i % 2 == 0))
    assert (hot.sku_count, hot.has_uncategorized_skus, hot.co2_other_kg) == (70, True, 0.0)


def test_sku_numbers_differ_when_hashes_collide(spark, monkeypatch):
    """The hash is replaced by one that gives all SKUs the same number at first."""
    bills = spark.createDataFrame([("vm",), ("disk",), ("disk",), (None,)], "sku_description string")
    monkeypatch.setattr(marts.F, "xxhash64", lambda attempt, sku: F.length(sku) * attempt)
    rows = bills.select("sku_description", marts.sku_number(bills).alias("number")).distinct().collect()
    assert {r.sku_description: r.number for r in rows} == {"vm": 2, "disk": 4, None: None}


def test_usage_lines_are_shuffled_once_to_find_redeliveries(spark):
    usage = spark.createDataFrame([], schemas.PROJECT_USAGE_EXPORT).unionByName(
        spark.range(4).selectExpr("'AWS' AS provider", "'p' AS product", "'vm' AS sku_description", "CAST(NULL AS string) AS region",
                                  "1.0D AS emissions_pct_of_total", "concat('file', id % 2) AS source_file", "TIMESTAMP'2026-03-01' AS loaded_at"))
    found = insights.redelivered_usage_rows(usage)
    assert _plan(found).count("Exchange") == 1
    assert [(r.n_files, r.n_rows) for r in found.collect()] == [(2, 4)]

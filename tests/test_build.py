"""Full build, stored marts, reruns and the refresh after new exports."""

from __future__ import annotations

import dataclasses
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.config import DEFAULT
from carbonledger.operators import marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.plans import build as builds
from carbonledger.sources import schemas, scratch_space


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _expected_marts(raw):
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    return (
        _rows(marts.project_footprint(allocated)),
        _rows(marts.region_intensity(allocated)),
        _rows(marts.growth_forecast(allocated)),
    )


def _stored(wh):
    return tuple(_rows(wh.read(m)) for m in builds.MARTS)


def test_full_build_stores_three_marts(spark, warehouse):
    raw = fx.raw(spark)
    counts = dict(map(tuple, builds.full_build(spark, raw, warehouse).collect()))
    assert counts == {"mart_co2_by_project": 6, "mart_co2_by_region": 3, "mart_co2_forecast": 1}
    assert _stored(warehouse) == _expected_marts(raw)


def test_stored_project_mart_is_sorted(spark, warehouse, data_root):
    from carbonledger.sources import read_raw

    builds.full_build(spark, read_raw(spark, f"{data_root}/sf0.01"), warehouse)
    files = sorted(glob.glob(warehouse.location(builds.PROJECT_MART) + "/part-*.parquet"))
    totals = [v for f in files for v in pq.read_table(f, columns=["total_co2_kg"]).column(0).to_pylist()]
    assert totals == sorted(totals, reverse=True)
    files = sorted(glob.glob(warehouse.location(builds.REGION_MART) + "/part-*.parquet"))
    per_project = [v for f in files for v in pq.read_table(f, columns=["co2_per_project_kg"]).column(0).to_pylist()]
    assert per_project == sorted(per_project)


def test_rerun_after_partial_run_gives_same_tables(spark, warehouse):
    raw = fx.raw(spark)
    # a stopped earlier run left a stale, half-written project table behind
    warehouse.write(spark.range(3).withColumn("junk", F.lit("x")), builds.PROJECT_MART)
    builds.full_build(spark, raw, warehouse)
    first = _stored(warehouse)
    builds.full_build(spark, raw, warehouse)
    assert _stored(warehouse) == first == _expected_marts(raw)


def _listing(wh):
    return sorted(glob.glob(wh.root + "/mart_*/*"))


def test_refresh_is_a_no_op_without_new_files(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    before = _listing(warehouse)
    counts = dict(map(tuple, builds.refresh(spark, raw, warehouse).collect()))
    assert _listing(warehouse) == before
    assert counts["mart_co2_by_project"] == 6


def test_refresh_after_new_export_file_equals_full_rebuild(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    # a later export file (made up for the test) adds a new project and repeats a line of the first file
    extra = spark.createDataFrame(
        [
            ("AWS", "p10", "vm", "north.cloud.example", 7.0, "usage-2.csv", fx.LOADED),
            ("AWS", "p1", "vm", "north.cloud.example", 20.0, "usage-2.csv", fx.LOADED),
        ],
        schemas.PROJECT_USAGE_EXPORT,
    )
    grown = fx.raw(spark, raw_usage=raw.usage.unionByName(extra))
    counts = dict(map(tuple, builds.refresh(spark, grown, warehouse).collect()))
    assert _stored(warehouse) == _expected_marts(grown)
    assert counts["mart_co2_by_project"] == 7
    # the new file was folded in as its own batch, next to the full build
    assert len(builds.last_record(warehouse).state) == 2
    # a rerun of the same refresh changes nothing
    builds.refresh(spark, grown, warehouse)
    assert _stored(warehouse) == _expected_marts(grown)
    manifest = {r.source_file for r in spark.read.parquet(builds.last_record(warehouse).inputs).collect()}
    assert {"usage-1.csv", "usage-2.csv", "bills-1.csv"} <= manifest


def test_refresh_restores_a_mart_that_another_job_stored(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    warehouse.write(warehouse.read(builds.REGION_MART).limit(0), builds.REGION_MART)
    builds.refresh(spark, raw, warehouse)
    assert _stored(warehouse) == _expected_marts(raw)


def test_scratch_tables_are_removed_after_the_run(spark, warehouse):
    raw = fx.raw(spark)
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    with scratch_space(spark) as scratch:
        builds.store_project_mart(warehouse, scratch, marts.project_totals(allocated))
        kept = list(scratch.paths)
        assert all(os.path.exists(p.removeprefix("file:")) for p in kept)
    assert kept and not any(os.path.exists(p.removeprefix("file:")) for p in kept)


def test_refresh_after_bill_change_rebuilds(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    bills = fx.BILLS + [("AWS", "egress", "Other", "grid", 25.0)]
    changed = fx.raw(spark, bills=bills)
    builds.refresh(spark, changed, warehouse)
    assert _stored(warehouse) == _expected_marts(changed)
    assert len(builds.last_record(warehouse).state) == 1


def test_refresh_after_removed_usage_file_rebuilds(spark, warehouse):
    raw = fx.raw(spark)
    extra = spark.createDataFrame(
        [("AWS", "p10", "vm", "north.cloud.example", 7.0, "usage-2.csv", fx.LOADED)], schemas.PROJECT_USAGE_EXPORT
    )
    builds.refresh(spark, fx.raw(spark, raw_usage=raw.usage.unionByName(extra)), warehouse)
    builds.refresh(spark, raw, warehouse)
    assert _stored(warehouse) == _expected_marts(raw)


def _with_second_file(spark, raw):
    """The inputs after one more export file, made up for the test."""
    extra = spark.createDataFrame(
        [("AWS", "p10", "vm", "north.cloud.example", 7.0, "usage-2.csv", fx.LOADED)], schemas.PROJECT_USAGE_EXPORT
    )
    return fx.raw(spark, raw_usage=raw.usage.unionByName(extra))


def test_compacted_state_gives_the_same_marts(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    grown = _with_second_file(spark, raw)
    builds.refresh(spark, grown, warehouse)
    record = builds.compact_state(spark, warehouse)
    assert len(record.state) == 1
    with scratch_space(spark) as scratch:
        builds.store_marts(warehouse, scratch, spark.read.parquet(*record.state))
    assert _stored(warehouse) == _expected_marts(grown)


def test_refresh_of_stored_inputs_reads_file_metadata(spark, warehouse, tmp_path):
    from carbonledger.sources import read_raw

    folder = fx.write_raw(fx.raw(spark), str(tmp_path / "data"))
    raw = read_raw(spark, folder)
    manifest = builds.input_manifest(raw).collect()
    assert all(r.file_path and r.checksum is None for r in manifest)
    builds.refresh(spark, raw, warehouse)
    # a new export file lands as another stored file of the usage table
    extra = spark.createDataFrame(
        [("AWS", "p10", "vm", "north.cloud.example", 7.0, "usage-2.csv", fx.LOADED)], schemas.PROJECT_USAGE_EXPORT
    )
    extra.write.mode("append").parquet(f"{folder}/{schemas.USAGE_TABLE}.parquet")
    grown = read_raw(spark, folder)
    builds.refresh(spark, grown, warehouse)
    assert len(builds.last_record(warehouse).state) == 2
    assert _stored(warehouse) == _expected_marts(grown)


def test_increment_stopped_before_its_record_counts_once(spark, warehouse, monkeypatch):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    grown = _with_second_file(spark, raw)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(builds, "store_marts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            builds.refresh(spark, grown, warehouse)
    third = spark.createDataFrame(
        [("AWS", "p11", "vm", "north.cloud.example", 3.0, "usage-3.csv", fx.LOADED)], schemas.PROJECT_USAGE_EXPORT
    )
    grown = fx.raw(spark, raw_usage=grown.usage.unionByName(third))
    builds.refresh(spark, grown, warehouse)
    assert _stored(warehouse) == _expected_marts(grown)


def test_refresh_with_other_parameters_rebuilds(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, raw, warehouse)
    faster = dataclasses.replace(DEFAULT, growth=0.5)
    builds.refresh(spark, raw, warehouse, faster)
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    assert _rows(warehouse.read(builds.FORECAST_MART)) == _rows(marts.growth_forecast(allocated, faster))


def test_full_build_under_dynamic_overwrite_leaves_no_old_batches(spark, warehouse):
    raw = fx.raw(spark)
    builds.refresh(spark, _with_second_file(spark, raw), warehouse)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        builds.full_build(spark, raw, warehouse)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert _stored(warehouse) == _expected_marts(raw)


def test_builds_at_the_same_time_succeed(spark, warehouse):
    raw = fx.raw(spark)
    jobs = [builds.full_build, builds.refresh, builds.full_build, builds.refresh]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = [c.collect() for c in pool.map(lambda job: job(spark, raw, warehouse), jobs)]
    assert all(dict(map(tuple, c))["mart_co2_by_project"] == 6 for c in counts)
    assert _stored(warehouse) == _expected_marts(raw)

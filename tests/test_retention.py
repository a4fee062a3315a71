"""Clean-ups between loads change no later result, also when they are stopped midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.operators import marts, staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.plans import build as builds
from carbonledger.plans import retention
from carbonledger.plans.file_allocation import allocate_new_files, allocation_per_file
from carbonledger.plans.inputs import changes, in_files
from carbonledger.sources import Warehouse, materialize, passing_tables, read_raw, schemas


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files_read(df) -> int:
    """How many files the scan of a collected relation opened, by its own count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


@pytest.fixture()
def landing(spark, tmp_path):
    return fx.write_raw(fx.raw(spark), str(tmp_path / "data"))


def _land(spark, folder, name, percent):
    """One more export file with a single line, made up for the test."""
    line = ("AWS", f"p-{name}", "vm", "north.cloud.example", percent, name, fx.LOADED)
    spark.createDataFrame([line], schemas.PROJECT_USAGE_EXPORT).coalesce(1).write.mode("append").parquet(
        f"{folder}/{schemas.USAGE_TABLE}.parquet")
    return read_raw(spark, folder)


def test_refresh_reads_only_the_new_file(spark, warehouse, landing):
    builds.refresh(spark, read_raw(spark, landing), warehouse)
    raw = _land(spark, landing, "usage-2.csv", 7.0)
    found = changes(raw, spark.read.parquet(builds.last_record(warehouse).inputs))
    assert not found.gone and set(found.arrived) == {schemas.USAGE_TABLE}
    new = in_files(raw.usage, found.arrived[schemas.USAGE_TABLE])
    assert _files_read(new) == 1 < _files_read(raw.usage)
    assert [r.source_file for r in new.collect()] == ["usage-2.csv"]


def test_clean_up_keeps_what_later_refreshes_need(spark, warehouse, landing, monkeypatch):
    for i in range(3):
        raw = _land(spark, landing, f"usage-{i + 2}.csv", 5.0 + i)
        builds.refresh(spark, raw, warehouse)
        allocate_new_files(raw, warehouse)
        before = {name: _rows(warehouse.read(name)) for name in builds.MARTS}
        assert retention.unneeded_versions(warehouse) or i == 0
        if i == 1:
            # Stopped after the first folder, and run again.
            removed = []

            def stop(session, path, remove=retention.remove_written):
                if removed:
                    raise RuntimeError("stopped")
                removed.append(remove(session, path))

            with monkeypatch.context() as patched:
                patched.setattr(retention, "remove_written", stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    retention.clean_up(warehouse)
        assert retention.clean_up(warehouse) == [] and retention.unneeded_versions(warehouse) == []
        assert {name: _rows(warehouse.read(name)) for name in builds.MARTS} == before
    assert len(builds.last_record(warehouse).state) == 3
    allocated = allocate_co2(staging.stage_project_usage(raw.usage, raw.lookup), staging.stage_sku_bills(raw.bills))
    assert before[builds.PROJECT_MART] == _rows(marts.project_footprint(allocated))
    assert before[builds.REGION_MART] == _rows(marts.region_intensity(allocated))
    assert before[builds.FORECAST_MART] == _rows(marts.growth_forecast(allocated))
    per_file = allocation_per_file(warehouse, allocate_new_files(raw, warehouse))
    assert per_file.agg(F.sum("allocated_rows")).first()[0] == allocated.count()


def test_what_others_wrote_is_listed_and_stays(spark, warehouse):
    warehouse.write(spark.range(1), "report")
    other = f"{warehouse.root}/report/{1:020d}-{'a' * 32}"
    spark.range(2).write.parquet(other)
    assert retention.clean_up(warehouse) == [other]
    assert os.path.exists(other) and Warehouse(spark, warehouse.root).read("report").count() == 1


def test_tables_of_a_finished_step_are_removed(spark):
    with passing_tables(spark) as keep:
        (path,) = {f.rsplit("/", 1)[0] for f in materialize(spark, spark.range(3).coalesce(1), "step").inputFiles()}
        assert os.path.exists(path.removeprefix("file://"))
        result = keep(spark.read.parquet(path), "result")
    assert result.count() == 3
    assert not os.path.exists(path.removeprefix("file://"))

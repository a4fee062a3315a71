"""Streaming ingestion and allocation: every file exactly once across restarts."""

from __future__ import annotations

import glob
import os
import shutil

import fixtures as fx
from carbonledger.operators import staging
from carbonledger.operators.allocation import allocate_co2
from carbonledger.operators.marts import non_admin_regional
from carbonledger.plans import jobs
from carbonledger.sources import Warehouse
from carbonledger.streaming import jobs as stream_jobs
from carbonledger.functions import exact_sum, round_decimal
from carbonledger.streaming.usage_stream import (
    Landing,
    allocate_usage,
    ingest_usage,
    read_staged,
    region_running_totals,
)
from pyspark.sql import functions as F


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _land(spark, folder, name, rows):
    """Drop one export file into the landing folder."""
    scratch = f"{folder}-scratch/{name}"
    fx.usage_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(scratch)
    (part,) = glob.glob(f"{scratch}/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_ingest_resumes_without_losing_or_repeating_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "out")
    lookup = fx.lookup_df(spark)
    landing = Landing(folder=landing_dir, pattern="usage-*.parquet", max_files_per_trigger=1)
    first, second = fx.USAGE[:7], fx.USAGE[7:]
    _land(spark, landing_dir, "usage-a", first)
    out = ingest_usage(spark, landing, lookup, root)
    assert len(_bag(read_staged(spark, out))) == 7
    # restart with one new file and the old one still present
    _land(spark, landing_dir, "usage-b", second)
    out = ingest_usage(spark, landing, lookup, root)
    out = ingest_usage(spark, landing, lookup, root)
    raw = fx.usage_df(spark)
    want = staging.stage_project_usage(raw, lookup, carry=("source_file",))
    assert _bag(read_staged(spark, out)) == _bag(want)
    held = spark.read.parquet(out.quarantine)
    assert _bag(held.select(*staging.quarantine_incomplete_usage(raw).columns)) == _bag(
        staging.quarantine_incomplete_usage(raw)
    )


def test_allocation_and_running_totals_match_batch(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    lookup = fx.lookup_df(spark)
    bills = staging.stage_sku_bills(fx.bills_df(spark))
    landing = Landing(folder=landing_dir, pattern="usage-*.parquet", max_files_per_trigger=1)
    _land(spark, landing_dir, "usage-a", fx.USAGE[:6])
    allocate_usage(spark, landing, bills, lookup, str(tmp_path / "alloc"))
    region_running_totals(spark, landing, bills, lookup, str(tmp_path / "totals"))
    _land(spark, landing_dir, "usage-b", fx.USAGE[6:])
    alloc_path = allocate_usage(spark, landing, bills, lookup, str(tmp_path / "alloc"))
    totals_path = region_running_totals(spark, landing, bills, lookup, str(tmp_path / "totals"))

    batch = allocate_co2(staging.stage_project_usage(fx.usage_df(spark), lookup), bills)
    assert _bag(spark.read.parquet(alloc_path).select(*batch.columns)) == _bag(batch)
    want = (
        non_admin_regional(batch)
        .groupBy("region", "provider")
        .agg(F.count(F.lit(1)).alias("allocated_rows"), round_decimal(exact_sum("co2_allocated_kgco2"), 6).alias("total_co2_kg"))
    )
    assert _bag(spark.read.parquet(totals_path)) == _bag(want)


def test_running_totals_are_grouped_in_a_task_for_each_shuffle_partition(spark, tmp_path, monkeypatch):
    plans, save = [], Warehouse.save
    monkeypatch.setattr(Warehouse, "save", lambda wh, df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or save(wh, df, name))
    landing = Landing(folder=str(tmp_path / "landing"), pattern="usage-*.parquet")
    _land(spark, landing.folder, "usage-a", fx.USAGE)
    bills = staging.stage_sku_bills(fx.bills_df(spark))
    region_running_totals(spark, landing, bills, fx.lookup_df(spark), str(tmp_path / "totals"))
    assert plans and all("Exchange" in plan and "Coalesce" not in plan for plan in plans)


def test_jobs_read_a_table_stored_as_a_folder_of_files(spark, tmp_path):
    data_dir = fx.write_raw(fx.raw(spark, usage=fx.USAGE[:6]), str(tmp_path))
    assert _bag(stream_jobs.stream_co2_allocation(spark, data_dir)) == _bag(jobs.allocate_co2_to_usage(spark, data_dir))
    stream_jobs.stream_region_running_totals(spark, data_dir)
    # More files arrive in the folder, and the streams go on from where they stopped.
    fx.usage_df(spark, fx.USAGE[6:]).write.mode("append").parquet(f"{data_dir}/project_usage_export.parquet")
    allocated = jobs.allocate_co2_to_usage(spark, data_dir)
    assert _bag(stream_jobs.stream_co2_allocation(spark, data_dir)) == _bag(allocated)
    staged = stream_jobs.stream_usage_ingest(spark, data_dir).drop("source_file")
    assert _bag(staged) == _bag(jobs.stage_project_usage(spark, data_dir))
    totals = {r.region: r.total_co2_kg for r in stream_jobs.stream_region_running_totals(spark, data_dir).collect()}
    assert totals == {"north": 423.0, "west": 20.0, "nowhere": 20.0}

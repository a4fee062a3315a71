"""Streaming jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

The usage table, one file or a folder of files, is the landing stream; the bill
and the region lookup are read as static tables, and the bill is staged once a run. Each job processes whatever has
not been processed yet and returns the complete output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonledger.config import from_conf
from carbonledger.operators.allocation import ALLOCATION_COLUMNS
from carbonledger.operators.staging import stage_sku_bills
from carbonledger.sources import read_table, schemas, scratch_space, table_path
from carbonledger.streaming.usage_stream import (
    Landing,
    allocate_usage,
    ingest_usage,
    read_staged,
    region_running_totals,
    stream_root,
)


def _landing(spark: SparkSession, data_dir: str) -> Landing:
    table = table_path(data_dir, schemas.USAGE_TABLE)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return Landing(folder=table)
    return Landing(folder=data_dir, pattern=f"{schemas.USAGE_TABLE}*.parquet")


def stream_usage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new usage files as they land and set incomplete lines aside;
    returns every staged row so far, with its export file."""
    landing = _landing(spark, data_dir)
    lookup = read_table(spark, data_dir, schemas.LOOKUP_TABLE)
    outputs = ingest_usage(spark, landing, lookup, stream_root(spark, landing, "usage_ingest"), from_conf(spark))
    return read_staged(spark, outputs)


def stream_co2_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate CO2 to new usage files against the current staged bill;
    returns every allocated row so far."""
    landing, params = _landing(spark, data_dir), from_conf(spark)
    staged = stage_sku_bills(read_table(spark, data_dir, schemas.BILLS_TABLE), params)
    lookup = read_table(spark, data_dir, schemas.LOOKUP_TABLE)
    root = stream_root(spark, landing, "co2_allocation")
    with scratch_space(spark) as scratch:
        path = allocate_usage(spark, landing, scratch.keep(staged, "staged_bills"), lookup, root, params)
    return spark.read.parquet(path).select(*ALLOCATION_COLUMNS)


def stream_region_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running allocated CO2 per region and provider over all files so far."""
    landing, params = _landing(spark, data_dir), from_conf(spark)
    staged = stage_sku_bills(read_table(spark, data_dir, schemas.BILLS_TABLE), params)
    lookup = read_table(spark, data_dir, schemas.LOOKUP_TABLE)
    root = stream_root(spark, landing, "region_totals")
    with scratch_space(spark) as scratch:
        path = region_running_totals(spark, landing, scratch.keep(staged, "staged_bills"), lookup, root, params)
    return spark.read.parquet(path)

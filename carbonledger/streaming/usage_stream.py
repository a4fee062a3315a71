"""Usage export files processed as they land, with Structured Streaming.

The usage export arrives as files in a landing folder. Each stream reads
new files only (the file source records which files it has seen in its
checkpoint), and its sinks are exactly-once: Parquet file sinks commit
through their own metadata log, and the running-totals sink stores a
whole new version per micro-batch. A stop and restart therefore neither loses nor
repeats a file.

Every stream keeps its checkpoint beside its output, in a folder keyed by
the landing folder and file pattern, so two landing folders never share
progress or output.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import micro_sum, round_micros
from carbonledger.operators.allocation import allocate_co2
from carbonledger.operators.marts import CO2, non_admin_regional
from carbonledger.operators.staging import (
    STAGED_USAGE_COLUMNS,
    quarantine_incomplete_usage,
    stage_project_usage,
)
from carbonledger.sources import Warehouse, schemas, warehouse_root


@dataclass(frozen=True)
class Landing:
    """A folder where export files arrive, and the pattern of their names."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int = 100

    def key(self) -> str:
        return hashlib.sha1(f"{self.folder}|{self.pattern}".encode()).hexdigest()[:16]


def stream_root(spark: SparkSession, landing: Landing, name: str) -> str:
    return f"{warehouse_root(spark)}/streams/{name}-{landing.key()}"


def read_usage_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    """New usage export files as a stream, under the declared schema."""
    return (
        spark.readStream.schema(schemas.PROJECT_USAGE_EXPORT)
        .option("pathGlobFilter", landing.pattern)
        .option("maxFilesPerTrigger", landing.max_files_per_trigger)
        .parquet(landing.folder)
    )


def _append_files(df: DataFrame, path: str, checkpoint: str, query_name: str):
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(query_name)
        .trigger(availableNow=True)
        .start()
    )


@dataclass(frozen=True)
class IngestOutputs:
    staged: str
    quarantine: str


def ingest_usage(
    spark: SparkSession,
    landing: Landing,
    lookup: DataFrame,
    root: str,
    params: Parameters = DEFAULT,
) -> IngestOutputs:
    """Stage every new usage line and set incomplete lines aside.

    Runs until all files present at the start are processed, then stops.
    Staged rows keep their ``source_file``; the quarantine keeps the raw
    columns and the reason.
    """
    out = IngestOutputs(staged=f"{root}/staged", quarantine=f"{root}/quarantine")
    staged = stage_project_usage(read_usage_stream(spark, landing), lookup, params, carry=("source_file",))
    held = quarantine_incomplete_usage(read_usage_stream(spark, landing))
    queries = [
        _append_files(staged, out.staged, f"{root}/_checkpoints/staged", f"usage_staged_{landing.key()}"),
        _append_files(held, out.quarantine, f"{root}/_checkpoints/quarantine", f"usage_quarantine_{landing.key()}"),
    ]
    for q in queries:
        q.awaitTermination()
    return out


def allocate_usage(
    spark: SparkSession,
    landing: Landing,
    staged_bills: DataFrame,
    lookup: DataFrame,
    root: str,
    params: Parameters = DEFAULT,
) -> str:
    """Allocate CO2 to new usage lines against the current staged bill.

    The bill side is a static relation, re-read for each micro-batch, so a
    batch always meets the bill as it is when the batch runs.
    """
    usage = stage_project_usage(read_usage_stream(spark, landing), lookup, params)
    path = f"{root}/allocated"
    q = _append_files(
        allocate_co2(usage, staged_bills), path, f"{root}/_checkpoints/allocated", f"usage_alloc_{landing.key()}"
    )
    q.awaitTermination()
    return path


def region_running_totals(
    spark: SparkSession,
    landing: Landing,
    staged_bills: DataFrame,
    lookup: DataFrame,
    root: str,
    params: Parameters = DEFAULT,
) -> str:
    """Running allocated CO2 per (region, provider) as usage files arrive.

    A stateful streaming aggregation: the state holds one exact micro-kg sum
    and count per group (bounded by the number of region and provider
    pairs). Each micro-batch stores the complete current result as a new version of the
    totals table, so a replayed batch is harmless and readers always find a whole table.
    """
    usage = stage_project_usage(read_usage_stream(spark, landing), lookup, params)
    allocated = non_admin_regional(allocate_co2(usage, staged_bills), params)
    totals = allocated.groupBy("region", "provider").agg(
        F.count(F.lit(1)).alias("allocated_rows"),
        micro_sum(CO2).alias("_sum"),
    )
    view = totals.select("region", "provider", "allocated_rows", round_micros(F.col("_sum"), 6).alias("total_co2_kg"))
    stored = Warehouse(spark, root)

    def replace_totals(batch: DataFrame, _batch_id: int) -> None:
        # Not coalesce(1): one task would then hold the groups of every shuffle partition at once.
        stored.save(batch.repartition(1), "totals")

    q = (
        view.writeStream.outputMode("complete")
        .foreachBatch(replace_totals)
        .option("checkpointLocation", f"{root}/_checkpoints/totals")
        .queryName(f"usage_region_totals_{landing.key()}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return stored.location("totals")


def read_staged(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    return spark.read.parquet(outputs.staged).select(*STAGED_USAGE_COLUMNS, "source_file")

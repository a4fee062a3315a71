"""The full build and the refresh after new export files arrive.

``build`` stages both exports, computes the allocation once, stores its
exact summary (the allocation state) and derives the three marts from that
single stored state, so they are consistent with each other and a lost
executor only costs a re-read.

``refresh`` compares the inputs with the record of the last finished build: the
stored files (path, size, modification time) and the parameters. Unchanged inputs
are a no-op; new usage files alone are read, allocated and added to the stored
allocation state, from which the marts (whose shares and ranks span the
whole data set) are derived again; anything else means a full build.

Every run writes its own versions of all tables. Its record, written last,
names them, and with them the batches that make up the state. So a stopped run
leaves nothing that a later one would read, and runs at the same time don't
disturb each other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.operators.allocation import allocate_co2
from carbonledger.operators.marts import (
    allocation_state,
    footprint_from_totals,
    growth_forecast_from_state,
    merge_states,
    project_totals_from_state,
    region_intensity_from_state,
    sku_number,
)
from carbonledger.operators.staging import stage_project_usage, stage_sku_bills
from carbonledger.plans.inputs import changes, describe, in_files, input_manifest
from carbonledger.sources import RawTables, Scratch, Warehouse, schemas, scratch_space

PROJECT_MART = "mart_co2_by_project"
REGION_MART = "mart_co2_by_region"
FORECAST_MART = "mart_co2_forecast"
MARTS = (PROJECT_MART, REGION_MART, FORECAST_MART)
MANIFEST = "_consumed_exports"
STATE = "_allocation_state"
RECORD = "_builds"

@dataclass(frozen=True)
class Record:
    """What a finished build read and wrote; paths are version folders."""

    inputs: str
    parameters: str
    state: list[str]
    marts: dict[str, str]


RECORD_SCHEMA = "inputs string, parameters string, state array<string>, marts map<string, string>"


def terms(params: Parameters) -> str:
    """What stored tables depend on besides the inputs: the parameters, and how the tables are laid out."""
    return f"layout 3, {params!r}"


def last_record(wh: Warehouse) -> Record | None:
    return Record(**wh.read(RECORD).first().asDict()) if wh.exists(RECORD) else None


def store_project_mart(wh: Warehouse, scratch: Scratch, totals: DataFrame) -> str:
    """Share and rank the grouped project totals and store the mart, highest
    total first.

    The totals are written once as a scratch table, where share and rank
    read them. No task holds all projects.
    """
    mart = footprint_from_totals(scratch.keep(totals, "project_totals"), scratch=scratch)
    return wh.save(mart, PROJECT_MART, order_by=[F.col("total_co2_kg").desc_nulls_last()])


def store_region_mart(wh: Warehouse, mart: DataFrame) -> str:
    """Stored as one sorted file: the mart has one row per region key."""
    ordered = mart.coalesce(1).sortWithinPartitions(F.col("co2_per_project_kg").asc_nulls_first())
    return wh.save(ordered, REGION_MART)


def store_forecast(wh: Warehouse, forecast: DataFrame) -> str:
    return wh.save(forecast.coalesce(1), FORECAST_MART)


def store_marts(wh: Warehouse, scratch: Scratch, state: DataFrame, params: Parameters = DEFAULT) -> dict[str, str]:
    """Derive and store the three marts from the stored allocation state."""
    return {
        PROJECT_MART: store_project_mart(wh, scratch, project_totals_from_state(state, params)),
        REGION_MART: store_region_mart(wh, region_intensity_from_state(state, params)),
        FORECAST_MART: store_forecast(wh, growth_forecast_from_state(state, params)),
    }


def add_batch(
    wh: Warehouse, scratch: Scratch, raw: RawTables, usage: DataFrame, inputs: DataFrame, before: list[str], params: Parameters
) -> Record:
    """Allocate ``usage``, add its state to the batches ``before``, and store and record the marts.

    The allocation is computed once and stored as the allocation
    state (micro-kg per project, region, provider, zone and SKU). All
    three marts read the stored state, so they come from one allocation.
    """
    staged = stage_project_usage(usage, raw.lookup, params)
    bills = stage_sku_bills(raw.bills, params)
    state = [*before, wh.save(allocation_state(allocate_co2(staged, bills), sku_number(bills)), STATE)]
    marts = store_marts(wh, scratch, wh.spark.read.parquet(*state), params)
    return write_record(wh, Record(wh.save(inputs.coalesce(1), MANIFEST), terms(params), state, marts))


def write_record(wh: Warehouse, record: Record) -> Record:
    row = (record.inputs, record.parameters, record.state, record.marts)
    wh.save(wh.spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1), RECORD)
    return record


def stored_row_counts(wh: Warehouse, record: Record) -> DataFrame:
    """(table_name, row_count) of the three marts of one build."""
    parts = [
        wh.spark.read.parquet(record.marts[name]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in MARTS
    ]
    return reduce(DataFrame.unionByName, parts)


def full_build(spark: SparkSession, raw: RawTables, wh: Warehouse, params: Parameters = DEFAULT) -> DataFrame:
    """Build everything and record the inputs it was built from.

    The inputs are listed before the build, so files landing meanwhile count as
    new for the next refresh.
    """
    with scratch_space(spark) as scratch:
        inputs = scratch.keep(input_manifest(raw), "input_manifest")
        return stored_row_counts(wh, add_batch(wh, scratch, raw, raw.usage, inputs, [], params))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two relations hold the same rows, each equally often."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _arrived_usage(raw: RawTables, stored: DataFrame, current: DataFrame) -> DataFrame | None:
    """Usage made in memory that is new since ``stored``, if it can be added to its state."""

    def usage(manifest: DataFrame, is_usage: bool) -> DataFrame:
        named = F.col("table_name") == F.lit(schemas.USAGE_TABLE)
        return manifest.where(named if is_usage else ~named)

    if not same_rows(usage(current, False), usage(stored, False)):
        return None
    if not usage(stored, True).exceptAll(usage(current, True)).isEmpty():
        return None
    arrived = usage(current, True).exceptAll(usage(stored, True)).select(F.col("source_file").alias("arrived"))
    return raw.usage.join(arrived, raw.usage["source_file"].eqNullSafe(arrived["arrived"]), "left_semi")


@dataclass(frozen=True)
class Survey:
    """The inputs as they are, and the usage to add to the stored state: None if that can't be kept."""

    manifest: DataFrame
    unchanged: bool
    arrived: DataFrame | None


def survey(raw: RawTables, stored: DataFrame, scratch: Scratch) -> Survey:
    """Compare the inputs with the manifest of an earlier build.

    Its state can be kept when the bill and the lookup are unchanged and every
    usage file seen before is still there: each usage row's allocation depends
    only on the row, its SKU's bill total and the lookup. Then only the new files are read.
    """
    found = changes(raw, stored)
    if found is None:
        current = scratch.keep(input_manifest(raw), "input_manifest")
        if same_rows(current, stored):
            return Survey(stored, True, None)
        return Survey(current, False, _arrived_usage(raw, stored, current))
    if not found.arrived and not found.gone:
        return Survey(stored, True, None)
    if found.gone or set(found.arrived) != {schemas.USAGE_TABLE}:
        return Survey(scratch.keep(input_manifest(raw), "input_manifest"), False, None)
    paths = found.arrived[schemas.USAGE_TABLE]
    described = scratch.keep(describe(schemas.USAGE_TABLE, raw.usage, paths), "input_manifest")
    return Survey(stored.unionByName(described), False, in_files(raw.usage, paths))


def compact_state(spark: SparkSession, wh: Warehouse) -> Record:
    """Fold the batches of the last build's state into one, exactly; its marts stay.

    A maintenance job: every refresh adds a batch, and each is read again by the next.
    """
    record = last_record(wh)
    merged = wh.save(merge_states(spark.read.parquet(*record.state)), STATE)
    return write_record(wh, replace(record, state=[merged]))


def refresh(spark: SparkSession, raw: RawTables, wh: Warehouse, params: Parameters = DEFAULT) -> DataFrame:
    """Bring the stored marts up to date with every loaded export file; row count per mart.

    Unchanged inputs: nothing to do. Only new usage files: their rows are
    allocated and added to the stored state, and the marts are derived again
    from the state (shares and ranks span all rows, but the state holds all
    that they need, so old usage is not read again). Anything else: a full build. A mart that
    another job has stored since is derived again.
    """
    return stored_row_counts(wh, refreshed(spark, raw, wh, params))


def refreshed(spark: SparkSession, raw: RawTables, wh: Warehouse, params: Parameters = DEFAULT) -> Record:
    """The record of a build that holds every loaded export file."""
    record = last_record(wh)
    with scratch_space(spark) as scratch:
        if not record or record.parameters != terms(params):
            inputs = scratch.keep(input_manifest(raw), "input_manifest")
            return add_batch(wh, scratch, raw, raw.usage, inputs, [], params)
        now = survey(raw, spark.read.parquet(record.inputs), scratch)
        if now.arrived is not None:
            return add_batch(wh, scratch, raw, now.arrived, now.manifest, record.state, params)
        if not now.unchanged:
            return add_batch(wh, scratch, raw, raw.usage, now.manifest, [], params)
        if all(wh.location(name) == path for name, path in record.marts.items()):
            return record
        marts = store_marts(wh, scratch, spark.read.parquet(*record.state), params)
        return write_record(wh, replace(record, marts=marts))

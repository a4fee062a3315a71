"""The allocation stored by usage file, extended as files arrive.

It is the one stored copy of the allocation: analyses and marts read it when it was made
from the inputs at hand (:func:`published_allocation`).

A run that changes something writes a record last. The record names the batches
that make up the stored allocation, and the input files, staged bill and region
lookup behind them. A stopped run leaves no record, so nothing that it wrote is
ever read.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import micro_sum, round_micros
from carbonledger.operators.allocation import ALLOCATION_COLUMNS, allocation_pairs
from carbonledger.operators.marts import CO2
from carbonledger.operators.staging import stage_project_usage, stage_sku_bills
from carbonledger.plans.build import same_rows
from carbonledger.plans.inputs import Changes, changes, describe, in_files, input_manifest
from carbonledger.sources import RawTables, Warehouse, schemas

ALLOCATION = "co2_allocated_by_file"
INPUTS = "_allocated_inputs"
RECORD = "_file_allocation_records"
RECORD_SCHEMA = "parameters string, inputs string, bills string, lookup string, batches array<string>"


@dataclass(frozen=True)
class FileAllocation:
    """One state of the stored allocation; all but ``parameters`` are version folders."""

    parameters: str
    inputs: str
    bills: str
    lookup: str
    batches: list[str]


def last_allocation(wh: Warehouse) -> FileAllocation | None:
    return FileAllocation(**wh.read(RECORD).first().asDict()) if wh.exists(RECORD) else None


def lines_per_file(manifest: DataFrame) -> DataFrame:
    usage = manifest.where((F.col("table_name") == F.lit(schemas.USAGE_TABLE)) & (F.col("rows") > 0))
    return usage.groupBy("source_file").agg(F.sum("rows").alias("usage_lines"))


def _same_terms(raw: RawTables, bills: DataFrame, last: FileAllocation, found: Changes | None, read) -> bool:
    """Whether staged bill and lookup are those behind the stored rows; unchanged files are not read."""
    touched = set(found.arrived) | found.gone if found else {schemas.BILLS_TABLE, schemas.LOOKUP_TABLE}
    return (schemas.BILLS_TABLE not in touched or same_rows(bills, read(last.bills))) and (
        schemas.LOOKUP_TABLE not in touched or same_rows(raw.lookup, read(last.lookup))
    )


def allocate_new_files(raw: RawTables, wh: Warehouse, params: Parameters = DEFAULT) -> FileAllocation:
    """Bring the stored allocation up to date with the usage files.

    Only usage files that are not stored yet are read and allocated. When stored files
    were written anew, export files are told apart by name and number of lines. All are
    allocated anew when the staged bill, the lookup or the parameters differ from those behind the
    stored rows, or when an export file has gone or has another number of lines.
    """
    read, last, bills = wh.spark.read.parquet, last_allocation(wh), stage_sku_bills(raw.bills, params)
    found = changes(raw, read(last.inputs)) if last else None
    known = last is not None and last.parameters == repr(params)
    if known and found and not found.arrived and not found.gone:
        return last
    usage, inputs, batches = raw.usage, None, []
    if known and _same_terms(raw, bills, last, found, read):
        if found and not found.gone and set(found.arrived) == {schemas.USAGE_TABLE}:
            paths = found.arrived[schemas.USAGE_TABLE]
            usage, batches = in_files(raw.usage, paths), last.batches
            inputs = wh.save(read(last.inputs).unionByName(describe(schemas.USAGE_TABLE, raw.usage, paths)), INPUTS)
        else:
            inputs = wh.save(input_manifest(raw), INPUTS)
            now, then = lines_per_file(read(inputs)), lines_per_file(read(last.inputs))
            if then.exceptAll(now).isEmpty():
                arrived = now.join(then, "source_file", "left_anti")
                if arrived.isEmpty():
                    return last if found is None else write_record(wh, replace(last, inputs=inputs))
                usage, batches = raw.usage.join(arrived, "source_file", "left_semi"), last.batches
    if batches:
        bills_path, lookup_path = last.bills, last.lookup
    else:
        bills_path, lookup_path = wh.save(bills, "_allocated_bills"), wh.save(raw.lookup, "_allocated_lookup")
    staged = stage_project_usage(usage.select(*raw.usage.columns), read(lookup_path), params, carry=("source_file",))
    allocated = allocation_pairs(staged, read(bills_path)).select(*ALLOCATION_COLUMNS, "source_file")
    inputs = inputs or wh.save(input_manifest(raw), INPUTS)
    batches = [*batches, wh.save(allocated, ALLOCATION)]
    return write_record(wh, FileAllocation(repr(params), inputs, bills_path, lookup_path, batches))


def write_record(wh: Warehouse, now: FileAllocation) -> FileAllocation:
    wh.save(wh.spark.createDataFrame([astuple(now)], RECORD_SCHEMA), RECORD)
    return now


def published_allocation(raw: RawTables, wh: Warehouse, params: Parameters = DEFAULT) -> DataFrame | None:
    """The stored allocation, if it was made from these inputs with these parameters."""
    last = last_allocation(wh)
    if last is None or last.parameters != repr(params):
        return None
    found = changes(raw, wh.spark.read.parquet(last.inputs))
    return None if found is None or found.arrived or found.gone else stored_rows(wh, last)


def stored_rows(wh: Warehouse, stored: FileAllocation) -> DataFrame:
    return wh.spark.read.parquet(*stored.batches).select(*ALLOCATION_COLUMNS)


def allocation_per_file(wh: Warehouse, stored: FileAllocation) -> DataFrame:
    """Raw lines, allocated rows and allocated CO2 of each usage file, those without any included."""
    allocated = wh.spark.read.parquet(*stored.batches).groupBy("source_file").agg(
        F.count("*").alias("allocated_rows"), micro_sum(CO2).alias("_sum")
    )
    return lines_per_file(wh.spark.read.parquet(stored.inputs)).join(allocated, "source_file", "left").select(
        "source_file",
        "usage_lines",
        F.coalesce("allocated_rows", F.lit(0)).alias("allocated_rows"),
        F.coalesce(round_micros(F.col("_sum")), F.lit(0.0)).alias("allocated_co2_kg"),
    )

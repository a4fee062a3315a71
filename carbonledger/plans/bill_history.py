"""Every version of the staged bill, with the time for which it was valid.

The history is stored in batches that never change: a load adds the versions that
its lines give rise to. When a version ended follows from the next one of its bill row, so
no stored row has to be rewritten. A record, written last, names the batches.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import exact_sum, to_double
from carbonledger.functions.numeric import BILL_SCALE
from carbonledger.operators.staging import BILL_KEYS
from carbonledger.sources import Warehouse

HISTORY = "stg_sku_bills_history"
RECORD = "_bill_history_records"
RECORD_SCHEMA = "parameters string, recorded_to timestamp, lines long, batches array<string>"
SUMS = ["amount", "is_uncategorized", "lines"]


@dataclass(frozen=True)
class BillHistory:
    """The batches of the history, and the bill lines that they cover."""

    parameters: str
    recorded_to: object
    lines: int
    batches: list[str]


def bill_versions(lines: DataFrame, before: DataFrame | None, params: Parameters = DEFAULT) -> DataFrame:
    """The versions that begin with each load time of ``lines``, given the latest ones ``before``.

    Lines are summed by load first, so that a version needs one row of each earlier load.
    """
    loads = lines.groupBy(*BILL_KEYS, F.col("loaded_at").alias("valid_from")).agg(
        exact_sum("total_emissions_kgco2", BILL_SCALE).alias("amount"),
        F.bool_or(F.col("product_category") == F.lit(params.uncategorized_label)).alias("is_uncategorized"),
        F.count("*").alias("lines"),
        F.lit(True).alias("new"),
    )
    if before is not None:
        loads = loads.unionByName(before.withColumn("new", F.lit(False)))
    so_far = Window.partitionBy(*BILL_KEYS).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
    return loads.select(
        *BILL_KEYS,
        "valid_from",
        F.sum("amount").over(so_far).cast(f"decimal(38,{BILL_SCALE})").alias("amount"),
        F.bool_or("is_uncategorized").over(so_far).alias("is_uncategorized"),
        F.sum("lines").over(so_far).alias("lines"),
        "new",
    ).where("new").drop("new")


def last_history(wh: Warehouse) -> BillHistory | None:
    return BillHistory(**wh.read(RECORD).first().asDict()) if wh.exists(RECORD) else None


def record_bill_history(raw_bills: DataFrame, wh: Warehouse, params: Parameters = DEFAULT) -> BillHistory:
    """Add the versions of lines loaded since the last record.

    If lines have come or gone among those loaded before, the history is written anew.
    """
    lines = raw_bills.where(F.col("total_emissions_kgco2").isNotNull())
    last = last_history(wh)
    counted = lines.agg(
        F.max("loaded_at").alias("latest"), F.count("*").alias("lines"),
        F.count_if(F.col("loaded_at") <= F.lit(last.recorded_to if last else None)).alias("known"),
    ).first()
    batches, before = [], None
    if last and last.parameters == repr(params) and last.recorded_to and counted.known == last.lines:
        if counted.lines == last.lines:
            return last
        batches, lines = last.batches, lines.where(F.col("loaded_at") > F.lit(last.recorded_to))
        stored = wh.spark.read.parquet(*batches)
        latest = stored.groupBy(*BILL_KEYS).agg(F.max_by(F.struct("valid_from", *SUMS), "valid_from").alias("latest"))
        before = latest.select(*BILL_KEYS, "latest.*")
    stored = [*batches, wh.save(bill_versions(lines, before, params), HISTORY)]
    now = BillHistory(repr(params), counted.latest, counted.lines, stored)
    wh.save(wh.spark.createDataFrame([astuple(now)], RECORD_SCHEMA), RECORD)
    return now


def bill_history(wh: Warehouse, stored: BillHistory) -> DataFrame:
    """All versions: the staged bill at a time t is those with valid_from <= t and valid_to null or after t."""
    following = Window.partitionBy(*BILL_KEYS).orderBy("valid_from")
    return wh.spark.read.parquet(*stored.batches).select(
        *BILL_KEYS,
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        to_double(F.col("amount")).alias("total_emissions_kgco2"),
        "is_uncategorized",
        F.col("lines").alias("product_category_variants"),
    )

"""A small hand-worked case: 10 bill lines, 13 usage lines, 2 lookup rows.

Every value is made up for the tests. Expected outputs were worked out by
hand from the model's rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carbonledger.sources import RawTables, schemas

SUFFIX = ".cloud.example"
LOADED = dt.datetime(2026, 3, 1, 12, 0, 0)

LOOKUP = [
    ("north", "AWS", "Europe", "Europe/Oslo"),
    ("west", "Google", "North America", "America/Denver"),
]

# provider, sku, usage category, product category, kg
BILLS = [
    ("AWS", "vm", "Compute", "grid", 600.0),
    ("AWS", "vm", "Compute", "dedicated", 300.0),
    ("AWS", "vm", "Compute", "Uncategorized", 100.0),
    ("AWS", "disk", "Storage", "grid", 200.0),
    ("AWS", "disk", "Storage", "Uncategorized", None),
    ("AWS", "egress", "Data Transfer", "grid", 50.0),
    ("AWS", "support", "Other", None, 10.0),
    ("GCP", "vm", "Compute", "grid", 400.0),
    ("AWS", "idle", "Compute", "grid", 70.0),
    ("AWS", "ghost", "Storage", "grid", None),
]

# provider, project, sku, region without suffix (None stays None), percent
USAGE = [
    ("AWS", "p1", "vm", "north", 20.0),
    ("AWS", "p1", "disk", "north", 10.0),
    ("AWS", "p2", "vm", "north", 10.0),
    ("AWS", "p2", "vm", "north", 10.0),
    ("AWS", "p2", "egress", "north", 4.0),
    ("GCP", "p3", "vm", "west", 5.0),
    ("AWS", "p4", "disk", "nowhere", 10.0),
    ("AWS", "p5", "support", "north", 10.0),
    ("AWS", "p6", "vm", "admin", 5.0),
    ("AWS", "p7", "ghost", "north", 3.0),
    ("GCP", "p3", "disk", "west", 2.0),
    ("AWS", None, "vm", "north", 11.0),
    ("AWS", "p8", "vm", "north", None),
]


def with_suffix(region):
    return None if region is None else region + SUFFIX


def bills_df(spark: SparkSession, rows=BILLS) -> DataFrame:
    data = [(*r, "bills-1.csv", LOADED) for r in rows]
    return spark.createDataFrame(data, schemas.SKU_BILL_EXPORT)


def usage_df(spark: SparkSession, rows=USAGE, suffix: bool = True) -> DataFrame:
    data = [
        (p, prod, sku, with_suffix(reg) if suffix else reg, pct, "usage-1.csv", LOADED)
        for p, prod, sku, reg, pct in rows
    ]
    return spark.createDataFrame(data, schemas.PROJECT_USAGE_EXPORT)


def lookup_df(spark: SparkSession, rows=LOOKUP) -> DataFrame:
    return spark.createDataFrame(rows, schemas.REGION_LOOKUP)


def raw(spark: SparkSession, bills=BILLS, usage=USAGE, lookup=LOOKUP, raw_usage=None) -> RawTables:
    u = raw_usage if raw_usage is not None else usage_df(spark, usage)
    return RawTables(bills=bills_df(spark, bills), usage=u, lookup=lookup_df(spark, lookup))


def write_raw(tables: RawTables, folder: str) -> str:
    """Store the tables as a data folder the jobs can read."""
    tables.bills.write.mode("overwrite").parquet(f"{folder}/{schemas.BILLS_TABLE}.parquet")
    tables.usage.write.mode("overwrite").parquet(f"{folder}/{schemas.USAGE_TABLE}.parquet")
    tables.lookup.write.mode("overwrite").parquet(f"{folder}/{schemas.LOOKUP_TABLE}.parquet")
    return folder

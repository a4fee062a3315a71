"""Readers for the raw inputs.

A data folder holds one Parquet table per input, named after the table
(``sku_bill_export.parquet``, ``project_usage_export.parquet``,
``region_lookup.parquet``). Reads always pass the declared schema, so Spark
skips schema inference and prunes columns at the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carbonledger.sources import schemas


#: File footers that are read at the same time.
FOOTER_READS = 32


class SchemaMismatchError(ValueError):
    """An export's columns differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of one build."""

    bills: DataFrame
    usage: DataFrame
    lookup: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        bills=read_table(spark, data_dir, schemas.BILLS_TABLE),
        usage=read_table(spark, data_dir, schemas.USAGE_TABLE),
        lookup=read_table(spark, data_dir, schemas.LOOKUP_TABLE),
    )


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless names, order and types equal the declared schema."""
    got, want = _describe(actual), _describe(declared)
    if got != want:
        raise SchemaMismatchError(f"{what}: columns {got} differ from the declared {want}")


def read_parquet_export(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet export files, failing when the schema of any is not the declared one.

    Every file is checked on its own, whatever their number: a merged schema
    would not show that one file lacks a column, which would then load as NULL.
    Spark reads the footers in small jobs on the executors, many at a time.
    """
    export = spark.read.schema(declared).parquet(path)
    with ThreadPoolExecutor(FOOTER_READS) as pool:
        for _ in pool.map(lambda f: check_schema(spark.read.parquet(f).schema, declared, f), export.inputFiles()):
            pass
    return export


def read_csv_export(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read CSV export files under the declared schema.

    ``enforceSchema=False`` checks every file's header against the declared
    names and order; ``FAILFAST`` turns any value that does not parse as its
    declared type into an error instead of a NULL.
    """
    return spark.read.csv(
        path,
        schema=declared,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_export(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    if fmt == "parquet":
        return read_parquet_export(spark, path, declared)
    if fmt == "csv":
        return read_csv_export(spark, path, declared)
    raise ValueError(f"unsupported export format {fmt!r}")


def load_region_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The region lookup as four string columns, rows unchanged."""
    if fmt == "csv":
        return spark.read.csv(path, schema=schemas.REGION_LOOKUP, header=True, enforceSchema=False, mode="FAILFAST")
    return spark.read.schema(schemas.REGION_LOOKUP).parquet(path)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the mapped columns under their new names, in mapping order.

    Names with blanks or symbols (``Emissions kgCO2 % of total emissions``)
    are quoted, so export headers can be used as they are.
    """
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise SchemaMismatchError(f"columns {missing} not found among {df.columns}")
    return df.select(*[df[f"`{old}`"].alias(new) for old, new in mapping.items()])

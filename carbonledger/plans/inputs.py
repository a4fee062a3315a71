"""What a build has read, file by file, and which files came or went since.

A manifest has one row per export file and stored file, with its lines and its latest load
time. Stored files are recognised by path, size and modification time, which a listing gives
without opening them, so later runs read new files only. Tables that don't come from files
(made in memory) are described by a checksum of their rows instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carbonledger.sources import RawTables, schemas

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("latest_load", T.TimestampType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
    ]
)
STORED_FILE = ["file_path", "file_size", "file_modified"]
_METADATA = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]


@dataclass(frozen=True)
class Changes:
    """Stored files per table that are new since a manifest, and tables that lost or changed one."""

    arrived: dict[str, list[str]]
    gone: set[str]


def _tables(raw: RawTables) -> dict[str, DataFrame]:
    return {schemas.BILLS_TABLE: raw.bills, schemas.USAGE_TABLE: raw.usage, schemas.LOOKUP_TABLE: raw.lookup}


def reads_files(df: DataFrame) -> bool:
    try:
        df.select("_metadata.file_path").schema
    except AnalysisException:
        return False
    return True


def _listed(df: DataFrame) -> DataFrame:
    """The stored files behind a table, as they are now. No file is opened."""
    spark, paths = df.sparkSession, [unquote(p) for p in df.inputFiles()]
    if not paths:
        return spark.createDataFrame([], T.StructType([MANIFEST_SCHEMA[k] for k in STORED_FILE]))
    files = spark.read.format("binaryFile").load(paths)
    return files.select(*[F.col(c).alias(k) for c, k in zip(_METADATA, STORED_FILE)])


def in_files(df: DataFrame, paths: list[str]) -> DataFrame:
    """The rows of ``df`` that lie in the given stored files; Spark opens no others."""
    return df.where(F.col("_metadata.file_path").isin(paths))


def describe(name: str, df: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """The manifest rows of one table, or of its stored files ``paths`` alone.

    Reads the columns ``source_file`` and ``loaded_at``. A stored file without rows has one row too.
    """

    def own(column: str, kind: str) -> F.Column:
        return F.col(column) if column in df.columns else F.lit(None).cast(kind)

    stored = reads_files(df)
    keys = [F.col(c).alias(k) for c, k in zip(_METADATA, STORED_FILE)] if stored else [
        F.lit(None).cast(MANIFEST_SCHEMA[k].dataType).alias(k) for k in STORED_FILE
    ]
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    checked = F.lit(None).cast("decimal(38,0)") if stored else row_hash
    rows = df if paths is None else in_files(df, paths)
    lines = rows.select(own("source_file", "string").alias("source_file"), *keys, own("loaded_at", "timestamp").alias("at"), checked.alias("hash"))
    found = lines.groupBy("source_file", *STORED_FILE).agg(
        F.count("*").alias("rows"), F.max("at").alias("latest_load"), F.sum("hash").alias("checksum")
    )
    if stored:
        files = _listed(df)
        files = files if paths is None else files.where(F.col("file_path").isin(paths))
        found = files.join(found, STORED_FILE, "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return found.select(F.lit(name).alias("table_name"), "*").select(
        *[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields]
    )


def input_manifest(raw: RawTables) -> DataFrame:
    """What the inputs hold: lines per export file and stored file, per table."""
    return reduce(DataFrame.unionByName, [describe(name, df) for name, df in _tables(raw).items()])


def changes(raw: RawTables, manifest: DataFrame) -> Changes | None:
    """How the stored files differ from those in ``manifest``; None if a table comes from no file.

    Only the names of files that differ reach the driver, which holds the names of all files
    anyway, as Spark lists them there.
    """
    tables = _tables(raw)
    if not all(reads_files(df) for df in tables.values()):
        return None
    now = reduce(DataFrame.unionByName, [_listed(df).withColumn("table_name", F.lit(name)) for name, df in tables.items()])
    then = manifest.select("table_name", *STORED_FILE).distinct()
    keys = ["table_name", *STORED_FILE]
    joined = now.withColumn("now", F.lit(True)).join(then.withColumn("then", F.lit(True)), keys, "full")
    found = joined.where("now IS NULL OR then IS NULL").select("table_name", "file_path", "now").collect()
    arrived: dict[str, list[str]] = {}
    for row in found:
        if row.now:
            arrived.setdefault(row.table_name, []).append(row.file_path)
    return Changes(arrived, {row.table_name for row in found if not row.now})


def latest_loads(raw: RawTables, manifest: DataFrame | None) -> dict[str, DataFrame]:
    """``loaded_at`` values of both exports, among them the latest.

    From ``manifest`` where that covers the files, and else from the files that it lacks. Tables
    that lost or changed a file are read themselves.
    """
    exports = {schemas.BILLS_TABLE: raw.bills, schemas.USAGE_TABLE: raw.usage}
    found = changes(raw, manifest) if manifest is not None else None
    if found is None:
        return {name: df.select("loaded_at") for name, df in exports.items()}
    loads = {}
    for name, df in exports.items():
        known = manifest.where(F.col("table_name") == F.lit(name)).select(F.col("latest_load").alias("loaded_at"))
        if name in found.gone:
            known = df.select("loaded_at")
        elif name in found.arrived:
            known = known.unionByName(in_files(df, found.arrived[name]).select("loaded_at"))
        loads[name] = known
    return loads

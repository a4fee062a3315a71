"""Where results go: stored tables, published views and scratch tables.

* Stored tables (raw loads, marts, reports, quarantines) live under the
  warehouse root: ``spark.carbonledger.warehouse`` when set, otherwise a
  ``carbonledger`` folder in ``spark.sql.warehouse.dir``. Every write of a
  table goes to a new version folder. The newest version that Spark has marked
  as complete is the table, so a reader never sees half a write, jobs that run
  together don't touch each other's files, and a failed write changes nothing.
  Records of builds point to versions of any age, so never remove versions by
  age: :mod:`carbonledger.plans.retention` tells which ones nothing needs.
* Scratch tables cut long lineages and share a result between jobs. They
  go to the cluster's shared checkpoint folder (``spark.checkpoint.dir``). A
  local session that names none gets a folder under the warehouse; on a
  cluster the setting is required.
* A relation that is only scanned and joined to broadcast tables is cheap
  to recompute; jobs read it again rather than store it.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

WAREHOUSE_CONF = "spark.carbonledger.warehouse"

#: Folders that this process has written. No others are ever removed.
_written: set[str] = set()
#: Scratch tables of the innermost :func:`passing_tables` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def write_folder(df: DataFrame, path: str, mark_complete: bool = True) -> str:
    """Write ``df`` as Parquet to a new folder."""
    _written.add(path)
    writer = df.write if mark_complete else df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path)
    return path


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process wrote it.

    Its mark of completeness goes first, so that a stopped removal leaves nothing that looks whole.
    """
    if path not in _written:
        return False
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    fs.delete(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False)
    fs.delete(folder, True)
    _written.discard(path)
    return True


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carbonledger"
    return root.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            require_local(sc.master)
        sc.setCheckpointDir(configured or f"{warehouse_root(spark)}/_checkpoints")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def require_local(master: str) -> None:
    """Fail unless every task runs on the driver's machine and sees its folders."""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")


#: Names of version folders: the time of the write, then a random part.
VERSION = re.compile(r"\d{20}-[0-9a-f]{32}")


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of table ``name``, oldest first."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        complete = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))
        return [f"{self.root}/{name}/{v}" for v in sorted(s.getPath().getParent().getName() for s in complete)]

    def tables(self) -> dict[str, list[str]]:
        """Every table's version folders, oldest first, also those of stopped writes."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        found: dict[str, list[str]] = {}
        for status in root.getFileSystem(conf).globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/*")) or []:
            version = status.getPath().getName()
            if VERSION.fullmatch(version):
                name = status.getPath().getParent().getName()
                found.setdefault(name, []).append(f"{self.root}/{name}/{version}")
        return {name: sorted(paths) for name, paths in found.items()}

    def location(self, name: str) -> str:
        """Folder of the current version of table ``name``."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no complete version of {name} under {self.root}")
        return versions[-1]

    def save(self, df: DataFrame, name: str, order_by: list[Column] | None = None) -> str:
        """Store ``df`` as the new version of table ``name`` and return its folder.

        With ``order_by`` the rows are range-partitioned and sorted, so the
        part files hold them in that order.
        """
        if order_by:
            df = df.orderBy(*order_by)
        path = f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex}"
        return write_folder(df, path)

    def write(self, df: DataFrame, name: str, order_by: list[Column] | None = None) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return that version."""
        return self.spark.read.parquet(self.save(df, name, order_by))

    def replace_together(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Store new versions of several tables, and make them current only when all are written."""
        paths = {name: f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            write_folder(df, paths[name], mark_complete=False)
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths.values():
            mark = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
            mark.getFileSystem(conf).create(mark).close()
        return paths

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))


def _scratch_table(spark: SparkSession, df: DataFrame, name: str) -> str:
    return write_folder(df, f"{scratch_root(spark)}/carbonledger/{name}-{uuid.uuid4().hex}")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then share one computed result, and a lost executor costs a
    re-read of the stored files instead of a recomputation of the lineage.
    """
    path = _scratch_table(spark, df, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove what :func:`materialize` writes inside the block at its end.

    Gives a function that stores a named table which stays, for the result of the block.
    """
    paths: list[str] = []
    token = _passing.set(paths)
    try:
        yield lambda df, name: spark.read.parquet(_scratch_table(spark, df, name))
    finally:
        _passing.reset(token)
        for path in paths:
            remove_written(spark, path)


class Scratch:
    """Scratch tables of one run, removed together when the run is done.

    Only folders this object created are removed, and only after the run's
    results are stored elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{scratch_root(self.spark)}/carbonledger/{name}-{uuid.uuid4().hex}"
        self.paths.append(path)
        return self.spark.read.parquet(write_folder(df, path))

    def clear(self) -> None:
        for path in self.paths:
            remove_written(self.spark, path)
        self.paths.clear()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Scratch tables for the duration of a block."""
    scratch = Scratch(spark)
    try:
        yield scratch
    finally:
        scratch.clear()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation for later steps and SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df

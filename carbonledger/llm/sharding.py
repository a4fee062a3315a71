"""Spread documents over shards so that few of them move when a shard comes or goes.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming its next free slot, until the table is
full. A document's key selects a slot, and so its shard.
"""

from __future__ import annotations

from itertools import count
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, over 100 times the number of shards it is meant for, so that shares differ by about 1%.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the place in ``shards`` of the shard that claimed it. ``size`` must be a prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one, and no more than the table has slots")
    following = [crc32(f"first {s}".encode()) % size for s in shards]
    step = [1 + crc32(f"step {s}".encode()) % (size - 1) for s in shards]
    table, claimed = [-1] * size, 0
    while True:
        for shard in range(len(shards)):
            while table[following[shard]] >= 0:
                following[shard] = (following[shard] + step[shard]) % size
            table[following[shard]] = shard
            claimed += 1
            if claimed == size:
                return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The rows with a last column ``shard``, one of the names in ``shards``.

    Equal keys share a shard; so do all rows without a key. An existing column
    named shard is replaced.
    """
    # One row per slot, whatever the number of rows.
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    free = next(name for i in count() if (name := f"slot{i}") not in map(str.lower, rows.columns))
    slots = rows.sparkSession.range(1).select(F.posexplode(owners).alias(free, "owner")).select(
        free, F.array(*map(F.lit, shards))[F.col("owner").cast("int")].alias("shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return rows.withColumn(free, slot).drop("shard").join(F.broadcast(slots), free).drop(free)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the training shard, one of 256, that each belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, "doc_id", [f"shard-{i:03d}" for i in range(256)])

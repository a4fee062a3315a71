"""How rows are dealt over tasks: joins in which a few keys hold much of the large side, and groups of few rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may join; a more frequent key is split.
ROWS_PER_PART = 1_000_000
#: A key is split in parts of no less than this share of all rows, so fewer than so many keys are split.
MOST_PARTS = 1_000
#: Rows that a task groups when most groups have few rows.
ROWS_PER_GROUPING = 500_000


def deal_groups(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``rows``, of which there are about ``count``, with equal ``keys`` in the same task.

    Grouping by these keys (and more) then needs no further shuffle. It suits groups of few rows, which
    hardly shrink when they are combined per input file first, while that takes memory in
    proportion to the file. The number of tasks follows the number of rows, so the memory of each stays the same.
    """
    tasks = max(ceil(count / ROWS_PER_GROUPING), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def planned_broadcast(df: DataFrame) -> bool:
    """Whether the planner expects ``df`` to be small enough for a broadcast join."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def frequent_keys(rows: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """The keys with too many rows for one task, and in how many parts each is split.

    Fewer than ``MOST_PARTS`` rows, however large the table is.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    part = F.greatest(F.lit(rows_per_part), counts.select(F.sum("_rows") / MOST_PARTS).scalar())
    return counts.select(*keys, F.ceil(F.col("_rows") / part).cast("int").alias("_parts")).where("_parts > 1")


def join_frequent(many: DataFrame, few: DataFrame, keys: list[str], spread_by: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Inner join of ``many`` rows a key with ``few``; frequent keys are joined in several tasks.

    If ``few`` is to be broadcast, no row moves and nothing needs splitting. Otherwise the
    frequent keys are measured; their rows are dealt over parts by a hash of the columns
    ``spread_by``, and only their rows in ``few`` are repeated for each part. A stream is joined
    as it is, since its batches are of limited size.
    """
    if many.isStreaming or planned_broadcast(few):
        return many.join(few, keys, "inner")
    frequent = frequent_keys(many, keys, rows_per_part)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = many.join(F.broadcast(frequent), keys, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts).cast("int"))
    repeated = few.join(F.broadcast(frequent), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [*keys, "_part"], "inner").drop("_part")

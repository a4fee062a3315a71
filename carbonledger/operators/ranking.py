"""Shares of a grand total and ranks over whole relations, built to scale.

A SQL ``sum(x) over ()`` or ``rank() over (order by x)`` without a partition
moves every row into one task. The operators here keep the work spread out:

* :func:`share_of_total` divides by a grand total computed as a scalar
  subquery -- one aggregate, partial sums per task, a single value handed to
  every task.
* :func:`global_rank` ranks the *distinct* values (duplicates collapse in the
  map-side aggregation), range-partitions them into contiguous value ranges,
  ranks inside each range in parallel and adds the number of rows in earlier
  ranges. Equal values share a range, so ties and gaps are those
  of SQL ``rank()``, exactly.
* :func:`top_k_per_group` finds the rows ranked within the first ``k`` of
  their group in two rounds: first inside salted sub-groups, then over the
  few survivors, so one huge group never sorts in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonledger.functions import micro_sum, micros, micros_to_double, round_half_away
from carbonledger.sources.sinks import Scratch, materialize


def share_of_total(df: DataFrame, value: str, places: int = 4) -> Column:
    """``value / sum(value over all rows of df) * 100``, rounded.

    ``value`` holds at most 6 decimals; the grand total is its exact sum,
    turned into a double before the division. A zero total raises Spark's
    division-by-zero error.
    """
    total = df.select(micros_to_double(micro_sum(value))).scalar()
    return round_half_away(F.col(value) / total * F.lit(100), places)


def share_within(value: str, places: int = 4) -> Column:
    """The same share as :func:`share_of_total`, as a window over all rows.

    For relations of bounded size only (one row per region or category): the
    window puts every row in one task, but needs no second pass over the input.
    """
    total = micros_to_double(F.sum(micros(value)).over(Window.partitionBy()))
    return round_half_away(F.col(value) / total * F.lit(100), places)


def global_rank(
    df: DataFrame,
    value: str,
    out: str = "rank",
    descending: bool = True,
    buckets: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Append ``out``: SQL ``rank()`` over all rows ordered by ``value``.

    Descending order puts NULLs last and ascending order first, as Spark's
    ``rank()`` does. The distinct values are range-partitioned (Spark samples
    the bounds, as for a sort) into ``buckets`` contiguous value ranges --
    by default the shuffle partition count. Each range is ranked on its own;
    the per-range offsets are a table of at most ``buckets`` rows, the only
    data that is broadcast. The range assignment is written once to the
    checkpoint folder: ranks inside a range and the sizes of earlier ranges
    must come from the same assignment, and a sampled range split is not
    guaranteed to repeat if computed twice. With ``scratch`` the table is
    removed together with the caller's other scratch tables.
    """
    spark = df.sparkSession
    n = max(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_first()
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    assigned = counts.repartitionByRange(n, order).withColumn("_b", F.spark_partition_id())
    ranged = scratch.keep(assigned, "rank_ranges") if scratch else materialize(spark, assigned, "rank_ranges")
    before_in_range = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    local = ranged.select("_v", "_b", before_in_range.alias("_before"))
    sizes = ranged.groupBy("_b").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_b").select(
        "_v", (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias(out)
    )
    return df.join(ranked, df[value].eqNullSafe(ranked["_v"]), "inner").drop("_v")


def small_rank(value: str, descending: bool) -> Column:
    """SQL ``rank()`` over a whole relation, for relations of bounded size.

    Runs in one task; use it only where the row count is fixed by a lookup
    (regions, zones), never for per-project or per-row data.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    return F.rank().over(Window.orderBy(order)).cast("long")


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    k: int,
    salt_cols: list[str],
    out: str = "group_rank",
    salts: int = 32,
) -> DataFrame:
    """Rows whose ``rank()`` within their group, by ``value`` descending, is at most ``k``.

    Round one ranks inside (group, salt) sub-groups and keeps ranks up to
    ``k``: every row larger than a winner is itself a winner, so no winner
    is lost. Round two ranks the survivors -- at most ``salts * k`` rows per
    group plus ties -- and gives each winner its exact group rank.
    """
    order = F.col(value).desc_nulls_last()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    first = salted.withColumn(
        "_r1", F.rank().over(Window.partitionBy(*group_cols, "_salt").orderBy(order))
    ).where(F.col("_r1") <= k)
    second = first.withColumn(out, F.rank().over(Window.partitionBy(*group_cols).orderBy(order)).cast("long"))
    return second.where(F.col(out) <= k).drop("_salt", "_r1")

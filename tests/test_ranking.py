"""Distributed rank, share and top-k against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carbonledger.operators.ranking import global_rank, share_of_total, share_within, top_k_per_group


def _values(n, seed):
    rnd = random.Random(seed)
    # many ties, some NULLs and one hot value holding a third of the rows
    vals = []
    for i in range(n):
        if i % 3 == 0:
            vals.append(5.0)
        elif i % 17 == 0:
            vals.append(None)
        else:
            vals.append(float(rnd.randint(0, 60)))
    return vals


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_equals_sql_rank(spark, descending, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(_values(600, 7))], "id long, v double").repartition(5)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first()
    want = dict(df.select("id", F.rank().over(Window.orderBy(order)).alias("r")).collect())
    got = dict(global_rank(df, "v", out="r", descending=descending, buckets=buckets).select("id", "r").collect())
    assert got == want


def test_global_rank_brute_force_definition(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0, 0.5]
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v double")
    got = dict(global_rank(df, "v", out="r", buckets=4).select("id", "r").collect())
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(1 for w in vals if w > v)


def test_share_of_total(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id long, x double")
    got = dict(df.select("id", share_of_total(df, "x", 4).alias("p")).collect())
    assert got == {1: 25.0, 2: 75.0}
    assert dict(df.select("id", share_within("x", 4).alias("p")).collect()) == got


def test_top_k_per_group_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        group = "hot" if i % 2 == 0 else f"g{i % 7}"
        rows.append((group, f"p{i}", float(rnd.randint(0, 30))))
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = {
        (r.g, r.id): r.rk
        for r in top_k_per_group(df, ["g"], "v", 10, salt_cols=["id"], out="rk", salts=8).collect()
    }
    want = {}
    for g, pid, v in rows:
        rank = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if rank <= 10:
            want[(g, pid)] = rank
    assert got == want

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from carbonledger.functions import (
    clean_region,
    exact_sum,
    micro_sum,
    micros,
    round_decimal,
    round_half_away,
    round_micros,
)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.125,), (1.005,), (None,)], "x double")
    rows = df.select(round_half_away("x", 0).alias("a"), round_half_away("x", 2).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        (3.0, 2.5),
        (-3.0, -2.5),
        (0.0, 0.13),
        (-0.0, -0.13),
        (1.0, 1.0),  # 1.005 is stored just below the half
        (None, None),
    ]


def test_exact_sum_ignores_partitioning(spark):
    vals = [(0.1 * i + 0.000001 * (i % 7),) for i in range(2000)]
    df = spark.createDataFrame(vals, "x double")
    results = set()
    for parts in (1, 3, 17):
        (r,) = df.repartition(parts).agg(round_decimal(exact_sum("x"), 4).alias("s")).collect()
        results.add(r.s)
    assert len(results) == 1


def test_decimal_round_half_up(spark):
    df = spark.createDataFrame([(0.00005,), (0.00005,), (-0.000025,)], "x double")
    (r,) = df.agg(round_decimal(exact_sum("x"), 4).alias("s")).collect()
    assert r.s == 0.0001  # 0.000075 rounds up


def test_clean_region_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("a.cloud.example",), ("a.cloud.example.cloud.example",), ("A.CLOUD.EXAMPLE",), ("axcloudxexample",), (None,)],
        "r string",
    )
    got = [r[0] for r in df.select(clean_region("r", ".cloud.example")).collect()]
    assert got == ["a", "a", "A.CLOUD.EXAMPLE", "axcloudxexample", None]



@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15), max_value=10**15), min_size=1, max_size=300))
def test_round_micros_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m long")
    places = (0, 1, 2, 4, 6)
    rows = df.select("m", *[round_micros(df["m"], p).alias(f"r{p}") for p in places]).collect()
    for row in rows:
        exact = Decimal(row.m) / Decimal(10**6)
        for p in places:
            want = float(exact.quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP))
            assert row[f"r{p}"] == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=300))
def test_micro_sum_is_exact_for_six_place_values(spark, values):
    df = spark.createDataFrame([(v / 10**6,) for v in values], "x double")
    (total,) = df.agg(micro_sum("x")).first()
    assert total == sum(values)
    assert [r[0] for r in df.select(micros("x")).collect()] == values

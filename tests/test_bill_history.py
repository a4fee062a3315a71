"""The stored history grows with each load and gives back the staged bill of any time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carbonledger.operators.staging import STAGED_BILL_COLUMNS, stage_sku_bills
from carbonledger.plans import bill_history as histories
from carbonledger.sources import schemas

DAYS = [dt.datetime(2026, 1, day) for day in (1, 5, 9)]
# provider, SKU, usage category, product category, kg, day of the load; made up for the test.
LINES = [
    ("AWS", "vm", "Compute", "grid", 10.0, 0), ("AWS", "vm", "Compute", "grid", 10.0, 0), ("AWS", "disk", None, None, 2.5, 0),
    ("AWS", "vm", "Compute", "Uncategorized", -1.5, 1), (None, "disk", "Storage", "grid", 7.0, 1), ("AWS", "disk", None, "grid", None, 1),
    ("AWS", "vm", "Compute", None, 4.0, 2), ("AWS", "disk", None, "grid", 0.1, 2),
]


def _bills(spark, loads):
    rows = [(*line[:5], f"b{line[5]}", DAYS[line[5]]) for line in LINES if line[5] < loads]
    return spark.createDataFrame(rows, schemas.SKU_BILL_EXPORT)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_load_adds_versions(spark, warehouse, monkeypatch):
    for loads in (1, 2, 3):
        bills = _bills(spark, loads)
        if loads == 2:
            with monkeypatch.context() as patched:
                patched.setattr(histories, "astuple", lambda _: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    histories.record_bill_history(bills, warehouse)
        stored = histories.record_bill_history(bills, warehouse)
        assert len(stored.batches) == loads and histories.record_bill_history(bills, warehouse) == stored
        found = histories.bill_history(warehouse, stored)
        for day in DAYS[:loads]:
            then = F.lit(day)
            valid = found.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
            assert _rows(valid.select(*STAGED_BILL_COLUMNS)) == _rows(stage_sku_bills(bills.where(F.col("loaded_at") <= then)))


def test_a_late_line_of_an_old_load_rewrites_the_history(spark, warehouse):
    histories.record_bill_history(_bills(spark, 2).where("total_emissions_kgco2 > 0"), warehouse)
    stored = histories.record_bill_history(_bills(spark, 3), warehouse)
    assert len(stored.batches) == 1
    alone = histories.record_bill_history(_bills(spark, 3), type(warehouse)(spark, warehouse.root + "-alone"))
    assert _rows(histories.bill_history(warehouse, stored)) == _rows(histories.bill_history(warehouse, alone))


def test_without_lines(spark, warehouse):
    none = _bills(spark, 1).limit(0)
    assert histories.bill_history(warehouse, histories.record_bill_history(none, warehouse)).count() == 0

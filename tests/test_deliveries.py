"""CSV deliveries: values survive, and a file that doesn't fit changes nothing. All lines are made up."""

from __future__ import annotations

import pytest

from carbonledger.sources.deliveries import load_csv_deliveries

USAGE = "provider,Product,SKU Description,Region,Emissions kgCO2 % of total emissions\n"
BILL = "provider,SKU Description,Usage category,Product category,Total emissions kgCO2\n"
GOOD = USAGE + 'AWS, p1 ,"a ""b"", c\\\nd",,0.1\n"",p2,Größe,R1,\n,P2,x,R1,""\n'


def _deliver(folder, usage, bill=BILL + "AWS,x,Compute,,1.5\n"):
    for name, text in (("usage/2026-01/u.csv", usage), ("bill/b.csv", bill)):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder / "usage"), str(folder / "bill")


def test_values_survive(spark, warehouse, tmp_path):
    loaded = load_csv_deliveries(spark, *_deliver(tmp_path, GOOD), warehouse)
    assert {tuple(r) for r in loaded.collect()} == {
        ("project_usage_export", "2026-01/u.csv", "AWS", " p1 ", 'a "b", c\\\nd', None, 0.1, None, None, None),
        ("project_usage_export", "2026-01/u.csv", "", "p2", "Größe", "R1", None, None, None, None),
        ("project_usage_export", "2026-01/u.csv", None, "P2", "x", "R1", None, None, None, None),
        ("sku_bill_export", "b.csv", "AWS", None, "x", None, None, "Compute", None, 1.5),
    }
    assert warehouse.read("raw_project_usage").count() == 3
    assert warehouse.read("raw_sku_bills").where("loaded_at IS NOT NULL").count() == 1


@pytest.mark.parametrize(
    "bill",
    [
        BILL + "AWS,x,Compute,,many\n",
        BILL.replace("Usage category,Product category", "Product category,Usage category") + "AWS,x,,Compute,1\n",
        BILL.replace(",Product category", "") + "AWS,x,Compute,1\n",
        BILL.replace("SKU Description", "SKU") + "AWS,x,Compute,,1\n",
        "AWS,x,Compute,,1\n",
        "",
    ],
    ids=["number", "reordered", "missing", "renamed", "no header", "empty file"],
)
def test_a_bad_file_leaves_both_tables(spark, warehouse, tmp_path, bill):
    load_csv_deliveries(spark, *_deliver(tmp_path / "good", GOOD), warehouse)
    before = [warehouse.location(t) for t in ("raw_project_usage", "raw_sku_bills")]
    with pytest.raises(Exception):
        load_csv_deliveries(spark, *_deliver(tmp_path / "bad", GOOD, bill), warehouse)
    assert [warehouse.location(t) for t in ("raw_project_usage", "raw_sku_bills")] == before

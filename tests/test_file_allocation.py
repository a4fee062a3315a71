"""The allocation stored by file equals one over all lines, in whatever order files arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

import fixtures as fx
from carbonledger.plans.file_allocation import allocate_new_files, allocation_per_file


def _raw(spark, files, bills=fx.BILLS):
    """Usage in files of three lines each, of which those in ``files`` have arrived."""
    usage = [fx.usage_df(spark, fx.USAGE[i * 3 : i * 3 + 3]).withColumn("source_file", F.lit(f"u{i}")) for i in files]
    together = usage[0]
    for more in usage[1:]:
        together = together.unionByName(more)
    return replace(fx.raw(spark, bills=bills), usage=together)


def test_new_files_are_added_and_a_new_bill_starts_over(spark, warehouse):
    first = allocate_new_files(_raw(spark, [2, 0]), warehouse)
    assert allocate_new_files(_raw(spark, [0, 2]), warehouse) == first
    # An interrupted run: its batch is written, its record isn't.
    warehouse.save(spark.read.parquet(*first.batches), "co2_allocated_by_file")
    second = allocate_new_files(_raw(spark, [0, 1, 2, 3, 4]), warehouse)
    assert second.batches[0] == first.batches[0] and len(second.batches) == 2
    rows = {r.source_file: tuple(r)[1:] for r in allocation_per_file(warehouse, second).collect()}
    # u0: 20% of 1000 kg, 10% of 200 kg and 10% of 1000 kg; u4 holds one line without a percentage.
    assert rows == {"u0": (3, 3, 320.0), "u1": (3, 3, 122.0), "u2": (3, 3, 71.0), "u3": (3, 0, 0.0), "u4": (1, 0, 0.0)}

    dearer = [(*b[:4], 2 * b[4] if b[4] else b[4]) for b in fx.BILLS]
    third = allocate_new_files(_raw(spark, [0, 1, 2, 3, 4], dearer), warehouse)
    assert len(third.batches) == 1
    assert {r.source_file: r.allocated_co2_kg for r in allocation_per_file(warehouse, third).collect()}["u0"] == 640.0

"""Compare the members of groups of any size, in blocks of bounded size.

A group is cut into blocks, and every two blocks meet once. What a comparison
returns is not its pairs but a forest that connects what is linked, so the
output grows with the members and not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members of a block. Two blocks are in memory at once.
BLOCK_ROWS = 512


def meet_in_blocks(rows: DataFrame, group: str, member: str, size: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with a column ``meeting``, repeated so that any two members of a group share a meeting.

    ``size`` holds the number of rows in the group.
    """
    blocks = F.ceil(F.col(size) / block_rows)
    own = F.pmod(F.xxhash64(member), blocks)
    return rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumn(
        "meeting", F.xxhash64(group, F.least(own, "_other"), F.greatest(own, "_other"))
    ).drop("_other")


def compare_groups(
    rows: DataFrame, key: str, compare: Callable[[pa.RecordBatch, np.ndarray], dict], schema: str, *columns: str | Column
) -> DataFrame:
    """Apply ``compare`` to whole groups: it gets many groups at once, and where each begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, key):
            keys = part[key].to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            yield pa.RecordBatch.from_pydict(compare(part, first))

    return rows.select(key, *columns).repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (rest and rest[-1][key][-1].as_py() != keys[0]):
            split = last or 0
            yield_now = [*rest, batch.slice(0, split)] if split else rest
            yield pa.concat_batches(yield_now)
            rest = [batch.slice(split)]
        else:
            rest.append(batch)
    if rest:
        yield pa.concat_batches(rest)


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links (left, right) connect it with."""
    root = np.arange(n)
    while len(left):
        before = root.copy()
        least = np.minimum(root[left], root[right])
        for side in (left, right):
            np.minimum.at(root, side, least)
            np.minimum.at(root, before[side], least)
        root = root[root]
        if (root == before).all():
            break
    return root

"""Pack documents into as few training sequences as possible.

Only the histogram of piece lengths is needed to choose how sequences are
filled. A configuration is a multiset of lengths that fits one sequence. The
linear program over all configurations is solved by multiplicative weights:
lengths carry prices, a knapsack recurrence finds the dearest configuration,
and the lengths that it covers get cheaper. The solution is rounded down, and
the lengths left over are placed by best fit. All of this works on counts, so
its cost depends on the sequence length and not on the number of documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carbonledger.llm.byte_bpe import ByteBpe
from carbonledger.llm.columnar import slices
from carbonledger.sources.sinks import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
#: How fast a length gets cheaper as configurations cover it.
PRICE_STEP = 3.0
#: Part of the scarcest length's demand that one step covers.
SHARE = 0.5


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and cut those longer than ``capacity``.

    All pieces of a cut document but the first are full. ``place`` numbers a
    task's pieces of one length.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe.load(tokenizer))

    def cut(batches):
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for part in slices(batches, "text"):
            encoded = bpe.value.encode(part["text"])
            total = np.diff(encoded.starts) + 1
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - capacity * (pieces - 1)
            start = np.where(piece == 0, 0, first[row] + capacity * (piece - 1))
            length = np.where(piece == 0, first[row], capacity)
            ids, last = encoded.ids.astype("<u4"), np.array([end_id], "<u4")
            crc = []
            for a, n, full in zip((encoded.starts[row] + start).tolist(), length.tolist(), (start + length == total[row]).tolist()):
                crc.append(zlib.crc32(last, zlib.crc32(ids[a : a + n - 1])) if full else zlib.crc32(ids[a : a + n]))
            order = np.argsort(length, kind="stable")
            sizes = length[order]
            place = np.empty(len(length), np.int64)
            place[order] = seen[sizes] + np.arange(len(sizes)) - np.searchsorted(sizes, sizes)
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "task": pa.array(np.full(len(row), task), pa.int32()),
                "place": pa.array(place),
            })

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def dearest_configuration(price: np.ndarray) -> Counter:
    """The lengths that fit one sequence and have the highest total price. ``price[n]`` is that of length n."""
    capacity = len(price) - 1
    worth, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = price[1 : room + 1] + worth[room - 1 :: -1][:room]
        taken[room] = 1 + int(options.argmax())
        worth[room] = options[taken[room] - 1]
        if worth[room] <= worth[room - 1]:
            worth[room], taken[room] = worth[room - 1], 0
    found, room = Counter(), capacity
    while room > 0:
        if taken[room]:
            found[int(taken[room])] += 1
        room -= int(taken[room]) or 1
    return found


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Configurations and how many sequences each fills, so that every piece has a place."""
    demand, sizes = np.zeros(capacity + 1), np.arange(capacity + 1) / capacity
    for length, n in histogram.items():
        demand[length] = n
    wanted, covered, amounts = demand > 0, np.zeros(capacity + 1), Counter()
    while (covered[wanted] < 1).any():
        chosen = dearest_configuration(np.where(wanted, sizes * np.exp(-PRICE_STEP * covered), 0))
        amount = SHARE * min(demand[n] / k for n, k in chosen.items())
        for n, k in chosen.items():
            covered[n] += amount * k / demand[n]
        amounts[tuple(sorted(chosen.items()))] += amount
    left, plan = demand.astype(np.int64), []
    for chosen, amount in sorted(amounts.items(), key=lambda x: (-sum(n * k for n, k in x[0]), -x[1])):
        copies = min(int(amount), *(int(left[n]) // k for n, k in chosen))
        if copies:
            plan.append((Counter(dict(chosen)), copies))
            for n, k in chosen:
                left[n] -= copies * k
    return best_fit(plan, left, capacity)


def best_fit(plan: list[tuple[Counter, int]], left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Place the remaining lengths, longest first, where the least room stays; alike sequences are filled together."""
    groups = {i: group for i, group in enumerate(plan)}
    room = sorted((capacity - sum(n * k for n, k in c.items()), i) for i, (c, _) in groups.items())
    for length in range(capacity, 0, -1):
        rest = int(left[length])
        while rest:
            at = bisect_left(room, (length, -1))
            free, i = room.pop(at) if at < len(room) else (capacity, len(groups))
            chosen, copies = groups.get(i, (Counter(), rest))
            each = min(free // length, rest)
            filled = min(copies, rest // each)
            groups[i] = (chosen + Counter({length: each}), filled)
            insort(room, (free - each * length, i))
            if chosen and copies > filled:
                groups[len(groups)] = (chosen, copies - filled)
                insort(room, (free, len(groups) - 1))
            rest -= each * filled
    return list(groups.values())


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: where it comes from, and its sequence and offset there.

    A null or empty text is a piece of one token, the end. Repeated rows are
    packed as documents of their own. Columns other than doc_id and text are
    ignored; without documents there are no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(spark, cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(by_task.select("length", "task", before.alias("before")), ["length", "task"]).withColumn(
        "number", F.col("before") + F.col("place")
    )
    places, sequence, used = [], 0, Counter()
    for chosen, copies in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in chosen.items():
            places.append((length, used[length], used[length] + each * copies, each, sequence, offset))
            used[length] += each * copies
            offset += each * length
        sequence += copies
    # A few rows per length and configuration, whatever the number of documents.
    table = F.broadcast(spark.createDataFrame(
        places, "length long, first long, after long, each long, first_sequence long, first_offset long"))
    within = F.col("number") - F.col("first")
    return (
        numbered.join(table, "length")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("after")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + within % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

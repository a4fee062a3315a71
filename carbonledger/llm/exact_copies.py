"""Exact duplicates by naming blocks.

Texts are cut into blocks of one size. The distinct blocks are sorted and
named by integers; then the distinct pairs of neighbouring names are sorted
and named, and so on, until one name stands for each whole text. Two texts of
as many blocks have one name exactly when they are identical.

Blocks travel under a 128-bit key. Their contents are compared once; should two
different blocks ever share a key, all keys are drawn again.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from carbonledger.llm.byte_bpe import text_bytes
from carbonledger.llm.columnar import lower_ascii, map_texts
from carbonledger.sources.sinks import materialize

BLOCK_BYTES = 8192


def text_blocks(docs: DataFrame, seed: int, key_bytes: int = 16) -> DataFrame:
    """The blocks of each text, lower-cased in A-Z: doc_id, block, blocks, key (high, low) and content.

    An empty text has one empty block.
    """

    def cut(part: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(pc.ascii_lower(part["text"]))
        size = np.diff(offsets)
        blocks = np.maximum(1, -(-size // BLOCK_BYTES))
        row = np.repeat(np.arange(len(size)), blocks)
        block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = offsets[row] + BLOCK_BYTES * block
        content = pa.BinaryArray.from_buffers(pa.binary(), len(row), [
            None, pa.py_buffer(np.append(start, offsets[-1]).astype(np.int32)), pa.py_buffer(data)])
        keys = b"".join(xxh3_128_digest(b, seed)[:key_bytes].rjust(16, b"\0") for b in content.to_pylist())
        keys = np.frombuffer(keys, ">i8").astype(np.int64).reshape(-1, 2)
        return {
            "doc_id": part["doc_id"].take(pa.array(row)),
            "block": pa.array(block, pa.int64()), "blocks": pa.array(blocks[row], pa.int64()),
            "high": pa.array(keys[:, 0].copy()), "low": pa.array(keys[:, 1].copy()), "content": content,
        }

    return map_texts(docs, cut, "doc_id long, block long, blocks long, high long, low long, content binary")


def sorted_names(rows: DataFrame, high: str = "high", low: str = "low") -> DataFrame:
    """An integer name for each distinct pair (high, low), in their order."""
    # Stored, as the numbers depend on how the sort was partitioned.
    return materialize(
        rows.sparkSession,
        rows.select(high, low).distinct().orderBy(high, low).withColumn("name", F.monotonically_increasing_id()),
        "names",
    )


def name_texts(docs: DataFrame, key_bytes: int = 16) -> DataFrame:
    """doc_id, level and name: texts are identical, but for the case of A-Z, exactly when both agree."""
    spark = docs.sparkSession
    for seed in count():
        blocks = text_blocks(docs, seed, key_bytes)
        keys = materialize(
            spark,
            blocks.select("high", "low", "content").distinct().groupBy("high", "low").agg(F.count("*").alias("contents")),
            "block-keys",
        )
        if keys.where("contents > 1").isEmpty():
            break
    names = sorted_names(keys)
    rows = materialize(spark, blocks.drop("content").distinct().join(names, ["high", "low"])
                       .select("doc_id", "block", "blocks", "name"), "named-blocks")
    level, named = 0, []
    while True:
        named.append(rows.where("blocks = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        rest = rows.where("blocks > 1")
        if rest.isEmpty():
            break
        level += 1
        half = lambda side: F.max(F.when(F.col("block") % 2 == side, F.col("name")))
        pairs = (
            rest.groupBy("doc_id", F.expr("block div 2").alias("block"), F.expr("(blocks + 1) div 2").alias("blocks"))
            .agg(half(0).alias("high"), F.coalesce(half(1), F.lit(-1)).alias("low"))
        )
        pairs = materialize(spark, pairs, "name-pairs")
        rows = materialize(spark, pairs.join(sorted_names(pairs), ["high", "low"])
                           .select("doc_id", "block", "blocks", "name"), "named-blocks")
    out = named[0]
    for more in named[1:]:
        out = out.union(more)
    return out


def find_copies(docs: DataFrame, key_bytes: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size and kept.

    Of identical texts, lower-cased in A-Z, the one with the largest doc_id is
    kept. Null counts as an empty text. doc_id names a document: a row that
    occurs twice counts once, and rows without a doc_id are not reported.
    Columns other than doc_id and text are ignored.
    """
    names = name_texts(docs.where("doc_id IS NOT NULL"), key_bytes)
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies and which copy stays, with a digest to compare with other corpora."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = lower_ascii(F.coalesce("text", F.lit("")))
    digests = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    return find_copies(docs).join(digests, "doc_id")

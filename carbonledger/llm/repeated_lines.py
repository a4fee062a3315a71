"""Remove lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from carbonledger.llm.columnar import map_texts

BLANKS = " \t\n\v\f\r"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, version, line (its position) and 128-bit key (high, low) of every line long enough to be compared.

    Lines are equal when they are so without white space at their ends and in
    lower case.
    """

    def keys(part: pa.RecordBatch) -> dict:
        lists = pc.split_pattern(part["text"], "\n")
        lines = pc.ascii_lower(pc.ascii_trim(lists.flatten(), characters=BLANKS))
        row = pc.list_parent_indices(lists).to_numpy()
        offsets = np.asarray(lists.offsets)
        line = np.arange(len(row)) - (offsets - offsets[0])[row]
        long = np.flatnonzero(pc.greater_equal(pc.utf8_length(lines), min_chars).to_numpy(zero_copy_only=False))
        digests = b"".join(xxh3_128_digest(x) for x in lines.take(pa.array(long)).cast(pa.binary()).to_pylist())
        digests = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2)
        return {
            "doc_id": part["doc_id"].take(pa.array(row[long])), "version": part["version"].take(pa.array(row[long])), "line": pa.array(line[long], pa.int32()),
            "high": pa.array(digests[:, 0].copy()), "low": pa.array(digests[:, 1].copy()),
        }

    return map_texts(docs, keys, "doc_id long, version long, line int, high long, low long", columns=("doc_id", "version", "text"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and the remaining text of every document.

    A line of at least ``min_chars`` characters that occurs in ``min_docs``
    documents or more stays only in the one with the largest doc_id. A null or
    empty text is one empty line. doc_id names a document, which may have several
    texts; rows without one keep all their lines. Columns other than doc_id and text are ignored.
    """
    # Tells apart the texts of one document.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    lines = line_keys(docs.where("doc_id IS NOT NULL"), min_chars)
    shared = (
        lines.select("high", "low", "doc_id").distinct()
        .groupBy("high", "low").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        lines.join(shared, ["high", "low"]).where("doc_id != keeper")
        .groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped"))
    )

    def reassemble(part: pa.RecordBatch) -> dict:
        lists = pc.split_pattern(part["text"], "\n")
        offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        stays = np.ones(offsets[-1], bool)
        gone = part["dropped"]
        if gone.null_count < len(gone):
            stays[offsets[pc.list_parent_indices(gone).to_numpy()] + gone.flatten().to_numpy()] = False
        kept = np.concatenate(([0], np.cumsum(stays)))[offsets]
        lines = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), lists.flatten().filter(pa.array(stays)))
        return {
            "doc_id": part["doc_id"],
            "n_lines": pa.array(np.diff(offsets), pa.int64()),
            "n_dropped": pa.array(np.diff(offsets) - np.diff(kept), pa.int64()),
            "text": pc.binary_join(lines, "\n"),
        }

    return map_texts(
        docs.join(dropped, ["doc_id", "version"], "left"), reassemble,
        "doc_id long, n_lines long, n_dropped long, text string", columns=("doc_id", "text", "dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses as repeated, and a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)

"""Encode texts to token ids and decode them again.

Inside a task, texts are cut into pre-tokens; a table of the distinct ones is
encoded once and its ids are joined back by position. Decoding looks every id
up in the table of pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.byte_bpe import ByteBpe
from carbonledger.llm.columnar import map_texts, slices


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document.

    ids holds the token ids as little-endian unsigned 32-bit integers in one
    binary value. Null and empty texts have no ids. Repeated rows give
    repeated results; columns other than doc_id and text are ignored.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe.load(tokenizer))

    def encode(part: pa.RecordBatch) -> dict:
        encoded = bpe.value.encode(part["text"])
        return {
            "doc_id": part["doc_id"],
            "n_tokens": pa.array(np.diff(encoded.starts), pa.int64()),
            "ids": packed_ids(encoded.ids, encoded.starts),
        }

    return map_texts(docs, encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to rows of doc_id, n_tokens and ids; null ids give an empty text."""
    bpe = encoded.sparkSession.sparkContext.broadcast(ByteBpe.load(tokenizer))

    def decode(batches):
        for part in slices(batches, "ids"):
            texts = [bpe.value.decode(np.frombuffer(ids or b"", "<u4")) for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {c: part[c] for c in ("doc_id", "n_tokens", "ids")} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            )

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, text string"
    )


def packed_ids(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The id sequences between neighbouring ``starts`` as binary values."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(starts) - 1,
        [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))],
    )


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare tokenizer versions."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

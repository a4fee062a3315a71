"""Count a document's tokens without keeping them.

Pre-tokens are held as ragged integer arrays and merged in step by rank (see
``byte_bpe``); what is counted is the symbols that survive.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carbonledger.llm.byte_bpe import ByteBpe
from carbonledger.llm.columnar import map_texts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: its bytes, its tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a JSON file with a byte-level BPE model. Null and empty
    texts have 0 bytes and 0 tokens. Documents are independent: repeated rows
    give repeated results, and columns other than doc_id and text are ignored.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe.load(tokenizer))

    def count(part: pa.RecordBatch) -> dict:
        tokens = bpe.value.count(part["text"])
        return {
            "doc_id": part["doc_id"],
            "n_bytes": pc.binary_length(part["text"]).cast(pa.int64()),
            "n_tokens": pa.array(tokens, pa.int64()),
            "over_limit": pa.array(tokens > limit),
        }

    return map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, for budgets and for finding texts beyond a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). All but the last return the
documents they keep, with the same columns; the last says where every token
goes. A stage sees only what the stages before it have kept, and decides on each
row by itself, also when rows share a doc_id or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.exact_copies import find_copies
from carbonledger.llm.near_copies import find_near_copies
from carbonledger.llm.packing import pack_documents
from carbonledger.llm.quality import grade_documents, rate
from carbonledger.sources.sinks import materialize, passing_tables


#: Holds each row's own number within a stage. Documents have no column of this name.
ROW = "corpus_pipeline.row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a number of their own, stored so that it stays the same."""
    return materialize(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(rows: DataFrame) -> DataFrame:
    """Row numbers in place of document ids, so that an operator decides on each row."""
    return rows.select(F.col(f"`{ROW}`").alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not a doc_id in ``dropped``."""
    gone = dropped.select(F.col("doc_id").alias("gone"))
    return rows.join(gone, rows[f"`{ROW}`"] == gone["gone"], "left_anti").drop(ROW)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk and toxic texts, as learnt from the rated documents."""
    rows = _numbered(spark, docs)
    grades = rate(spark.read.parquet(f"{data_dir}/labels.parquet")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    rated = rows.select(F.col(f"`{ROW}`").alias("row"), "doc_id").join(grades.dropDuplicates(["doc_id"]), "doc_id")
    grades = rated.select(F.col("row").alias("doc_id"), "grade")
    return _without(rows, grade_documents(_by_row(rows), grades).where("NOT selected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of identical texts."""
    rows = _numbered(spark, docs)
    return _without(rows, find_copies(_by_row(rows)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of every group of texts that share 80% of their five-word shingles."""
    rows = _numbered(spark, docs)
    return _without(rows, find_near_copies(_by_row(rows)).where("NOT kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all remaining texts in sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is stored before the next stage reads it.

    What a stage stores on its way is removed when it is done. Columns other than doc_id and text
    pass through the filtering stages unchanged. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        with passing_tables(spark) as keep:
            docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

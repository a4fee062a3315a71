"""The filtering stages of the corpus pipeline on repeated and missing document ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_whole_pipeline(spark, tmp_path):
    """A made-up corpus with a column of a stage's own name, and an empty one."""
    rng = random.Random(9)

    def text(end=""):
        return " ".join("".join(rng.choices("aeioulnrst", k=5)) + end for _ in range(60))

    good = [text() for _ in range(120)]
    near = good[0].rsplit(" ", 1)[0] + " changed"
    texts = good + [text("$$") for _ in range(120)] + [good[1], good[1].upper(), near]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    marks = [(i, int(i < 120), 0) for i in range(240)]
    for name, size in (("full", len(rows)), ("empty", 0)):
        docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long").limit(size)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int").limit(size)
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    kept = {r.doc_id for r in pieces}
    # Of a copied and of a nearly copied text one stays each.
    assert len(kept) == 120 and len(kept & {0, 242}) == 1 and len(kept & {1, 240, 241}) == 1
    assert kept - {0, 1, 240, 241, 242} == set(range(2, 120))
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    docs = spark.read.parquet(f"{tmp_path}/full/documents.parquet")
    assert corpus_pipeline.drop_exact_copies(spark, docs, "").columns == docs.columns


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_row_by_row(spark, stage):
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (None, c), (None, a), (None, None)]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text or "" for r in kept.collect()) == ["", a, b, c]


def test_junk_is_dropped_row_by_row(spark, tmp_path):
    """Texts and marks are made up: junk has signs after its words."""
    rng = random.Random(5)

    def text(end):
        return " ".join("".join(rng.choices("aeioulnrst", k=5)) + end for _ in range(60))

    rows = [(i, text("$$" if i % 2 else "")) for i in range(400)]
    marks = [(i, 1 - i % 2, 0) for i in range(400)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, more = text(""), text("")
    rows += [(None, text("$$")), (None, more), (900, good), (900, text("$$"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).where("doc_id IS NULL OR doc_id = 900")
    assert sorted(r.text for r in kept.collect()) == sorted([good, more])

"""Quality grades, language-model scores and shards."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from conftest import lower
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carbonledger.llm.language_model import score_texts
from carbonledger.llm.quality import grade_documents, rate
from carbonledger.llm.sharding import assign_shards, fill_table


def test_grades_of_held_out_texts(spark):
    """Texts and ratings are made up: junk has signs after words, toxic texts one of two insults."""
    rng, rows = random.Random(3), []
    for i in range(600):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        grade = rng.choice([0, 1, 2, 2])
        if grade == 0:
            words = [w + "$$" for w in words]
        if grade == 1:
            words[rng.randrange(len(words))] = rng.choice(["nitwit", "blockhead"])
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = {r.doc_id: r for r in grade_documents(docs, docs.where("doc_id % 3 != 0").drop("text")).collect()}
    tested = [(graded[i], grade) for i, _, grade in rows if i % 3 == 0]
    assert sum(r.selected == (grade == 2) for r, grade in tested) >= 0.95 * len(tested)
    means = [sum(r.expected_grade for r, g in tested if g == k) / sum(g == k for _, g in tested) for k in range(3)]
    assert means == sorted(means)


def test_grades_without_ratings_select_everything(docs, no_docs, texts):
    none = docs.select("doc_id", F.lit(None).cast("int").alias("grade"))
    assert all(r.selected for r in grade_documents(docs, none).collect())
    some = docs.select("doc_id", F.lit(2).alias("grade"))
    assert grade_documents(docs, some).count() == len(texts)
    assert grade_documents(no_docs, some).count() == 0


def test_rating_of_reviewers_marks(spark):
    marks = spark.createDataFrame([(1, 0, 1), (2, 1, 1), (3, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.grade for r in rate(marks).collect()} == {1: 0, 2: 1, 3: 2, 4: None}


def test_scores(docs, no_docs, texts):
    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), "\n"]

    counts = Counter(t for k, text in texts.items() if k % 5 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    got = score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    assert {r.doc_id for r in got} == texts.keys()
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 5 == 0, len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    assert score_texts(no_docs, F.lit(False)).count() == 0


def test_held_out_texts_gain_from_context(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    sums = score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_scores_depend_on_the_words_before(spark):
    """Made-up texts in which 'cat' and 'hat', words with the same end, each have their place."""
    rows = [(i, "the cat wore a hat") for i in range(2000)] + [(2000, "the hat wore a cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(docs, F.col("doc_id").isin(0, 2000)).where("held_out").collect()}
    assert math.isclose(scores[0].base_score, scores[2000].base_score)
    assert scores[0].score > scores[2000].score + 0.1


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 4099), fill_table(names[:-1], 4099)
    share = Counter(before)
    assert max(share.values()) - min(share.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 4099
    rows = spark.range(2000).withColumn("shard", F.lit(1)).withColumn("key", F.when(F.col("id") > 9, F.col("id") % 700))
    placed = assign_shards(rows, "key", names, 4099)
    assert placed.count() == 2000 and placed.columns == ["id", "key", "shard"]
    assert placed.groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1").isEmpty()
    assert assign_shards(rows.limit(0), "key", names, 4099).count() == 0


def test_shards_equal_a_lookup_row_by_row(spark):
    names, size = [f"s{i}" for i in range(7)], 101
    table = fill_table(names, size)
    ids = [*range(300), None, 5, 5]
    rows = spark.createDataFrame([(i, "kept") for i in ids], "doc_id long, slot0 string")
    placed = assign_shards(rows, "doc_id", names, size)
    assert placed.columns == ["doc_id", "slot0", "shard"]

    def shard(i):
        hashed = 42 if i is None else xxh64_intdigest(i.to_bytes(8, "little"), 42)
        return names[table[(hashed - (1 << 64) * (hashed >> 63)) % size]]

    assert Counter(map(tuple, placed.collect())) == Counter((i, "kept", shard(i)) for i in ids)

"""Language identification: the network's arithmetic, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from carbonledger.llm.languages import FILTERS, STRIDE, WIDTHS, WINDOW, ByteNetwork, identify_languages


def chances(net: ByteNetwork, text: str) -> np.ndarray:
    """The means over all windows, one response at a time."""
    data = text.encode().lower()
    found = []
    for start in range(0, max(1, len(data) - WINDOW + STRIDE), STRIDE):
        x = data[start : start + WINDOW].ljust(WINDOW, b"\0")
        hidden = [
            max(0, max(sum(net.filters[w][k, x[at + k], f] for k in range(w)) for at in range(WINDOW - w + 1)))
            for w in WIDTHS for f in range(FILTERS)
        ]
        raised = np.exp(np.array(hidden) @ net.weights + net.bias)
        found.append(raised / raised.sum())
    return np.mean(found, axis=0)


def test_chances_equal_a_plain_convolution():
    rng = np.random.default_rng(2)
    net = ByteNetwork(
        ["x", "y", "z"], {w: rng.normal(size=(w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, 3)).astype(np.float32), np.zeros(3, np.float32),
    )
    texts = ["", "a", "Été " * 30, "x" * WINDOW, "Ab" * 128 + "c", "one two " * 100]
    got = net.chances(pa.array(texts))
    for text, row in zip(texts, got):
        assert np.allclose(row, chances(net, text), atol=1e-4), text[:9]


def test_languages_of_held_out_texts(spark):
    """Made-up languages: each has letters of its own in some of its words."""
    rng = random.Random(4)

    def text(lang):
        own = {"aa": "aeiou", "bb": "äöütz", "cc": "дежик"}[lang]
        words = ["".join(rng.choices(own if rng.random() < 0.6 else "lmnrst", k=rng.randint(2, 7))) for _ in range(rng.randint(1, 300))]
        return " ".join(words)

    langs = [rng.choice(["aa", "bb", "cc"]) for _ in range(900)]
    rows = [(i, text(lang), lang, "noise") for i, lang in enumerate(langs)]
    odd = [(1000, None, "aa", ""), (1001, "", "aa", ""), (1002, "12 $ 3", "bb", ""), (None, "дежик дежик", None, ""), (5, rows[5][1], langs[5], "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, nth string")
    got = identify_languages(docs, docs.where("doc_id % 3 != 0")).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in got)
    tested = [r.lang_pred == langs[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum(tested) >= 0.95 * len(tested)
    found = {r.doc_id: r for r in got}
    assert [(found[k].lang_pred, found[k].score) for k in (1000, 1001, 1002)] == [("und", 0)] * 3
    assert found[None].lang_pred == "cc"
    assert len({(r.lang_pred, r.score) for r in got if r.doc_id == 5}) == 1


def test_without_labels_no_language_is_named(docs, no_docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    got = identify_languages(docs, unlabelled).collect()
    assert len(got) == len(texts) and {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}
    one = docs.withColumn("lang", F.lit("xx"))
    assert {r.lang_pred for r in identify_languages(docs, one).collect()} == {"und", "xx"}
    assert identify_languages(no_docs, one).count() == 0

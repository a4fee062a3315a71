"""Grade texts by ordinal regression on rated examples.

Texts are rated junk (0), fluent but toxic (1) or good (2). One set of weights
over hashed features of the text gives a score, and ordered thresholds on the
score separate the grades: P(grade <= k) = sigmoid(threshold_k - score). That
yields an expected grade, and the chance of the best grade, by which texts are
selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.byte_bpe import text_bytes
from carbonledger.llm.columnar import hash_words, map_texts, split_words

FEATURES = 1 << 18
#: Lengths of the word beginnings that count as stems.
STEMS = (5, 7)
#: Rated texts that the model is fitted on, at most. Every text is graded.
SAMPLE_ROWS = 10_000
#: A feature gets a weight if the best grade is rarer among its texts by so many standard errors.
#: What speaks for a text is common to most texts, and would outweigh a single mark against it.
MIN_EVIDENCE = 2.5
STEP_SIZE = 0.5
#: Least chance of the best grade for a text to be selected.
MIN_CHANCE = 0.5


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct feature numbers of each text, one text after another, and where each begins.

    A text has its words, their stems and last three characters, and the bins of
    four shares: capitals, signs, repeated words and white space.
    """
    words, starts = split_words(texts)
    count = np.diff(starts)
    row = np.repeat(np.arange(len(texts)), count)
    parts = [words, pc.utf8_slice_codeunits(words, -3), *(pc.utf8_slice_codeunits(words, 0, n) for n in STEMS)]
    hashed = [hash_words(part, seed) % FEATURES for seed, part in enumerate(parts)]
    keys = np.unique(np.concatenate([(row.astype(np.int64) << 32) | h.astype(np.int64) for h in hashed]))
    distinct = np.bincount(np.unique((row.astype(np.int64) << 32) | hashed[0].astype(np.int64)) >> 32, minlength=len(texts))

    data, offsets = text_bytes(texts)
    size = np.maximum(1, np.diff(offsets))

    def share(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return np.diff(total[offsets]) / size

    letters = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) | (data >= 128)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    shares = [share((data >= 65) & (data <= 90)), share(~letters & ~blank), 1 - distinct / np.maximum(1, count), share(blank)]
    bins = [(np.arange(len(texts)) << 32) | (FEATURES + 32 * k + np.minimum(31, (32 * s).astype(np.int64)))
            for k, s in enumerate(shares)]
    keys = np.sort(np.concatenate([keys, *bins]))
    return keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int = 3, steps: int = 400,
            penalty: float = 1e-5) -> GradeModel:
        """Maximum likelihood with a quadratic penalty, by gradient steps with moments."""
        n = len(grades)
        row = np.repeat(np.arange(n), np.diff(starts))
        seen = np.bincount(features, minlength=FEATURES + 128)
        best = (grades == n_grades - 1).astype(float)
        excess = np.bincount(features, (best - best.mean())[row], minlength=len(seen))
        used = (-excess >= MIN_EVIDENCE * best.std() * np.sqrt(seen))[features] & (best.std() > 0)
        features, row = features[used], row[used]
        shares = (np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] + 1) / (n + 2)
        # Thresholds are the first one and the logarithms of the steps to the next.
        levels = np.log(shares / (1 - shares))
        cuts = np.concatenate((levels[:1], np.log(np.maximum(np.diff(levels), 0.1))))
        parameters = np.concatenate((np.zeros(FEATURES + 128), cuts))
        first, second = np.zeros_like(parameters), np.zeros_like(parameters)
        at = np.arange(n)
        for step in range(1, steps + 1):
            weights, cuts = parameters[: -len(cuts)], parameters[-len(cuts):]
            thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
            below = _below(thresholds, np.bincount(row, weights[features], minlength=n))
            chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-9)
            slope = below * (1 - below)
            upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
            gradient = np.empty_like(parameters)
            gradient[: -len(cuts)] = np.bincount(features, ((upper - lower) / n)[row], minlength=len(weights)) + penalty * weights
            by_threshold = np.array([(lower[grades == k + 1].sum() - upper[grades == k].sum()) / n for k in range(len(cuts))])
            later = np.cumsum(by_threshold[::-1])[::-1]
            gradient[-len(cuts):] = later * np.concatenate(([1], np.exp(cuts[1:])))
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient**2
            parameters = parameters - STEP_SIZE * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, cuts = parameters[: -len(cuts)], parameters[-len(cuts):]
        return cls(weights.astype(np.float32), np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:])))))

    def grade(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and chance of the best grade of each text."""
        total = np.concatenate(([0], np.cumsum(self.weights[features], dtype=np.float64)))
        below = _below(self.thresholds, np.diff(total[starts]))
        return (1 - below[:, 1:-1]).sum(1), 1 - below[:, -2]


def _below(thresholds: np.ndarray, score: np.ndarray) -> np.ndarray:
    """P(grade < k) for k from 0 to the number of grades."""
    inner = 1 / (1 + np.exp(-np.clip(thresholds - score[:, None], -50, 50)))
    return np.concatenate((np.zeros((len(score), 1)), inner, np.ones((len(score), 1))), axis=1)


def fit_grades(docs: DataFrame, grades: DataFrame) -> GradeModel | None:
    """Fit on a fixed sample of the rated texts (doc_id, grade); None when nothing is rated."""
    rated = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade").dropDuplicates(["doc_id"])
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def run(part: pa.RecordBatch) -> dict:
        features, starts = text_features(part["text"])
        lists = pa.ListArray.from_arrays(starts.astype(np.int32), features.astype(np.int32))
        return {"doc_id": part["doc_id"], "grade": part["grade"], "features": lists}

    found = map_texts(texts, run, "doc_id long, grade int, features array<int>", columns=("doc_id", "text", "grade"))
    table = found.toArrow().sort_by("doc_id").combine_chunks()
    if not len(table):
        return None
    lists = pa.concat_arrays(table["features"].chunks)
    return GradeModel.fit(lists.flatten().to_numpy(), np.asarray(lists.offsets), table["grade"].to_numpy())


def rate(labels: DataFrame) -> DataFrame:
    """doc_id and grade from the reviewers' marks quality and toxic."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(docs: DataFrame, grades: DataFrame) -> DataFrame:
    """doc_id, expected_grade, best_chance and selected of every document.

    ``grades`` holds doc_id and grade, from 0 to 2. Null and empty texts are
    graded as texts without words. Without rated texts everything is selected, with
    null grades. Repeated rows give repeated results; columns other than doc_id
    and text are ignored.
    """
    model = fit_grades(docs, grades)
    if model is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("expected_grade"), none.alias("best_chance"), F.lit(True).alias("selected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> dict:
        expected, best = shared.value.grade(*text_features(part["text"]))
        return {"doc_id": part["doc_id"], "expected_grade": pa.array(expected), "best_chance": pa.array(best),
                "selected": pa.array(best >= MIN_CHANCE)}

    return map_texts(docs, run, "doc_id long, expected_grade double, best_chance double, selected boolean")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of every document, from the reviewers' marks on some of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_documents(docs, rate(spark.read.parquet(f"{data_dir}/labels.parquet")))

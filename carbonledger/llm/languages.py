"""Tell the language of texts with a convolutional network over their bytes.

A text is read in windows of fixed length that overlap, so that none of its bytes
is left out. Filters of several widths slide over a window; the highest response of
each filter goes to a softmax over the languages, and a text's chances are the means
over its windows. The network is fitted on windows of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonledger.llm.byte_bpe import text_bytes
from carbonledger.llm.columnar import map_texts

#: Bytes of a window. Windows share the bytes that the widest filter would miss between them.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
STRIDE = WINDOW - max(WIDTHS) + 1
#: Windows looked at together; keeps the responses in the processor's cache.
TOGETHER = 64
#: Texts per language that the network is fitted on, at most, and windows from each. Every text is classified.
SAMPLE_TEXTS = 1_000
SAMPLE_WINDOWS = 4
SAMPLE_PARTS = 64
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each window begins in the texts' bytes, and the text it belongs to."""
    _, offsets = text_bytes(texts)
    count = np.maximum(1, -(-(np.diff(offsets) - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[owner] + STRIDE * nth, owner


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of windows, one a row, with A-Z in lower case and zeros behind the end of the text."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    found = np.where(inside, data[np.minimum(at, max(0, len(data) - 1))] if len(data) else 0, 0).astype(np.uint8)
    return found + 32 * ((found >= 65) & (found <= 90)).astype(np.uint8)


@dataclass(frozen=True)
class ByteNetwork:
    """``filters[w][k]`` is the response of the filters of width w to each byte at place k."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, cut: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 128,
            rate: float = 0.01, seed: int = 1) -> ByteNetwork:
        """Least cross-entropy by gradient steps with moments.

        Half of the windows are cut short at random, so that short texts are learnt as well.
        """
        rng = np.random.default_rng(seed)
        p = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        p["weights"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        p["bias"] = np.zeros(len(languages), np.float32)
        first = {k: np.zeros_like(v) for k, v in p.items()}
        second = {k: np.zeros_like(v) for k, v in p.items()}
        share = np.bincount(labels, minlength=len(languages)) / len(labels)
        chance = (1 / share)[labels] / (1 / share)[labels].sum()
        for step in range(1, steps + 1):
            chosen = rng.choice(len(cut), batch, p=chance)
            length = np.where(rng.random(batch) < 0.5, WINDOW, (WINDOW ** rng.random(batch)).astype(int) + 4)
            x = np.where(np.arange(WINDOW) < length[:, None], cut[chosen], 0)
            highest, at = zip(*(_responses(p[w], x) for w in WIDTHS))
            hidden = np.maximum(np.concatenate(highest, axis=1), 0)
            error = _softmax(hidden @ p["weights"] + p["bias"])
            error[np.arange(batch), labels[chosen]] -= 1
            error /= batch
            back = (error @ p["weights"].T) * (hidden > 0)
            gradient = {"weights": hidden.T @ error, "bias": error.sum(0)}
            for i, w in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradient[w] = np.zeros_like(p[w])
                for k in range(w):
                    seen = x[np.arange(batch)[:, None], at[i] + k].astype(np.int64)
                    cells = seen * FILTERS + np.arange(FILTERS)
                    gradient[w][k] = np.bincount(cells.ravel(), part.ravel(), 256 * FILTERS).reshape(256, FILTERS)
            for k, g in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                p[k] = (p[k] - rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return cls(languages, {w: p[w] for w in WIDTHS}, p["weights"], p["bias"])

    def pair_tables(self) -> dict[tuple[int, int], np.ndarray]:
        """Responses to two neighbouring bytes at once, which halves the look-ups."""
        return {
            (w, k): (f[k][:, None] + f[k + 1][None] if k + 1 < w else np.repeat(f[k][:, None], 256, 1)).reshape(-1, FILTERS)
            for w, f in self.filters.items() for k in range(0, w, 2)
        }

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The chance of each language for each text."""
        data, offsets = text_bytes(texts)
        starts, owner = windows(texts)
        tables, total = self.pair_tables(), np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(starts), TOGETHER):
            own = owner[i : i + TOGETHER]
            x = cut_windows(data, starts[i : i + TOGETHER], offsets[own + 1]).astype(np.intp)
            pairs = (x[:, :-1] << 8) | x[:, 1:]
            hidden = []
            for w in WIDTHS:
                places = WINDOW - w + 1
                # A single last byte is looked up as the first one of a pair; the last window place has none after it.
                response = tables[w, 0].take(pairs[:, :places], axis=0)
                for k in range(2, w, 2):
                    ahead = pairs[:, k : k + places] if k + 1 < w else x[:, k : k + places] << 8
                    response += tables[w, k].take(ahead, axis=0)
                hidden.append(response.max(axis=1))
            found = _softmax(np.maximum(np.concatenate(hidden, axis=1), 0) @ self.weights + self.bias)
            np.add.at(total, own, found)
        return total / np.bincount(owner, minlength=len(texts))[:, None]


def _responses(filters: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest response of each filter in each window, and its place."""
    places = x.shape[1] - len(filters) + 1
    response = sum(filters[k].take(x[:, k : k + places], axis=0) for k in range(len(filters)))
    at = response.argmax(axis=1)
    return np.take_along_axis(response, at[:, None], 1)[:, 0], at


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame) -> ByteNetwork | None:
    """Fit on a fixed sample of the labelled texts (doc_id, text, lang); None when there are none."""
    # First within parts of a language, so that no task reads all texts of a frequent one.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(SAMPLE_PARTS))
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = known.select("doc_id", "lang")
    for keys in (["lang", part], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        chosen = chosen.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_TEXTS)
    texts = known.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")

    def run(part: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(part["text"])
        starts, owner = windows(part["text"])
        size = np.bincount(owner, minlength=len(offsets) - 1)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        # Evenly spaced windows of each text.
        step = np.maximum(1, size // SAMPLE_WINDOWS)[owner]
        used = np.flatnonzero((nth % step == 0) & (nth // step < SAMPLE_WINDOWS))
        cut = cut_windows(data, starts[used], offsets[owner[used] + 1])
        at = pa.array(owner[used])
        return {"doc_id": part["doc_id"].take(at), "nth": pa.array(nth[used]), "lang": part["lang"].take(at),
                "bytes": pa.array([row.tobytes() for row in cut], pa.binary())}

    found = map_texts(texts, run, "doc_id long, nth long, lang string, bytes binary", columns=("doc_id", "text", "lang"))
    table = found.toArrow().sort_by([("doc_id", "ascending"), ("nth", "ascending"), ("bytes", "ascending")])
    if not len(table):
        return None
    languages = sorted(set(table["lang"].to_pylist()))
    labels = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    cut = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return ByteNetwork.fit(cut, labels, languages)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (the chance of that language) of every document.

    ``labelled`` holds doc_id, text and lang of the texts to learn from; those without a
    language or a letter teach nothing. A text that is null or has no letter is ``und``
    with score 0, as is every text when nothing is labelled. Repeated rows give repeated
    results, and other columns are ignored.
    """
    model = fit_languages(labelled)
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> dict:
        chances = shared.value.chances(part["text"])
        best = chances.argmax(axis=1)
        lettered = pc.match_substring_regex(part["text"], r"\p{L}")
        return {
            "doc_id": part["doc_id"],
            "lang_pred": pc.if_else(lettered, pa.array(shared.value.languages).take(pa.array(best)), UNKNOWN),
            "score": pc.if_else(lettered, pa.array(np.minimum(1, chances[np.arange(len(best)), best])), 0.0),
        }

    return map_texts(docs, run, "doc_id long, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~_held_out(F.col("doc_id"))))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

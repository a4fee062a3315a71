"""Near duplicates by the overlap of their word shingles.

1. A text becomes its set of shingles, and the set a sketch: for each of
   ``REGISTERS`` hash functions the smallest value over the set, on an
   exponential scale and truncated to 16 bits. Sketches of parts merge by
   taking the larger register.
2. Texts with identical sets are represented by one of them.
3. Runs of registers are bucket keys. Within a bucket, the overlap of two sets is
   estimated from how many registers are larger, equal and smaller, by maximum
   likelihood; likely links join texts into candidate clusters.
4. Within a cluster, every link is decided on the full sets.

No step lists the pairs of a group: comparisons run in blocks and return
forests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from carbonledger.llm.blocks import compare_groups, forest, meet_in_blocks
from carbonledger.llm.columnar import hash_words, map_texts, split_words
from carbonledger.llm.components import connected_components
from carbonledger.sources.sinks import materialize

BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register values; the closer to 1, the finer.
BASE = 1.001
#: Estimates may fall this far below the threshold, over six standard deviations, and still be checked.
MARGIN = 0.17

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_WORD_FACTORS = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    flat, starts = split_words(texts)
    hashed = hash_words(flat)
    n = len(hashed)
    sums = np.zeros(max(0, n - words + 1), np.uint64)
    for k in range(words):
        sums += hashed[k : n - words + 1 + k] * _WORD_FACTORS[k % 64] if n >= words else 0
    sums = mix(sums)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= words:
            found = np.sort(sums[a : b - words + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            short = (hashed[a:b] * _WORD_FACTORS[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, one row each; an empty set has zeros."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    full = [i for i, s in enumerate(sets) if len(s)]
    at = 0
    while at < len(full):
        end, size = at, 0
        while end < len(full) and (end == at or size + len(sets[full[end]]) <= 1 << 14):
            size, end = size + len(sets[full[end]]), end + 1
        values = np.concatenate([sets[i] for i in full[at:end]])
        low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in full[at : end - 1])])
        least = np.stack([np.minimum.reduceat(low * f + high, starts) for f in _FACTORS], axis=1)
        rate = -np.log1p(-(least + 0.5) / 2**32)
        out[full[at:end]] = np.clip(1 - np.floor(np.log(rate / 20) / np.log(BASE)), 0, 2**16 - 1)
        at = end
    return out


def likely_overlap(larger: np.ndarray, smaller: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the register comparisons of two sets most likely.

    ``larger`` and ``smaller`` count the registers that are so in the left set;
    ``left`` and ``right`` are the sizes of the sets.
    """
    u, v = left / (left + right), right / (left + right)
    most = np.minimum(u / v, v / u)
    low, high = np.zeros(len(u)), most

    def fit(j: np.ndarray) -> np.ndarray:
        chance = [-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j)]
        a, b = (np.clip(c, 1e-9, 1) for c in chance)
        return larger * np.log(a) + smaller * np.log(b) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - a - b, 1e-9, 1))

    for _ in range(20):
        third = (high - low) / 3
        better = fit(low + third) < fit(high - third)
        low, high = np.where(better, low + third, low), np.where(better, high, high - third)
    return (low + high) / 2


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a key of the whole set, registers and bucket keys of each document."""

    def run(part: pa.RecordBatch) -> dict:
        sets = shingle_sets(part["text"], words)
        registers = sketch(sets)
        keys = np.frombuffer(b"".join(xxh3_128_digest(s.tobytes()) for s in sets), ">i8").reshape(-1, 2).astype(np.int64)
        banded = registers.reshape(len(sets), BANDS, BAND_REGISTERS).astype(np.uint64)
        buckets = np.full((len(sets), BANDS), 0, np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_REGISTERS):
            buckets = mix(buckets * _WORD_FACTORS[k] + banded[:, :, k])
        return {
            "doc_id": part["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "high": pa.array(keys[:, 0].copy()), "low": pa.array(keys[:, 1].copy()),
            "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32), buckets.ravel().view(np.int64)),
        }

    return map_texts(
        docs, run, "doc_id long, n_shingles long, high long, low long, registers binary, buckets array<long>"
    )


def likely_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all sets of a bucket whose estimated overlap may reach the threshold."""
    members = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    meetings = meet_in_blocks(members.join(shared, "bucket"), "bucket", "doc_id", "members")

    def compare(part: pa.RecordBatch, first: np.ndarray) -> dict:
        ids, size = part["doc_id"].to_numpy(), part["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(part["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS).astype(np.int32)
        end = np.repeat(first[1:], np.diff(first))
        left, right = [], []
        for lag in range(1, int(np.diff(first).max())):
            a = np.flatnonzero(np.arange(len(ids)) + lag < end)
            a = a[np.minimum(size[a], size[a + lag]) >= threshold * np.maximum(size[a], size[a + lag])]
            for at in range(0, len(a), 1 << 13):
                x = a[at : at + (1 << 13)]
                difference = registers[x] - registers[x + lag]
                overlap = likely_overlap((difference > 0).sum(1), (difference < 0).sum(1), size[x], size[x + lag])
                left.append(x[overlap >= threshold - MARGIN])
                right.append(left[-1] + lag)
        return _links(ids, np.concatenate([*left, first[:0]]), np.concatenate([*right, first[:0]]))

    rows = meetings.join(sets.select("doc_id", "n_shingles", "registers"), "doc_id")
    return compare_groups(rows, "meeting", compare, "a long, b long", "doc_id", "n_shingles", "registers").distinct()


def verified_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts of a cluster (id, component) whose full sets overlap enough."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    members = clusters.join(sizes, "component").withColumnRenamed("id", "doc_id")
    # The clusters grow with the documents, so they are not to be broadcast.
    texts = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
    meetings = meet_in_blocks(texts, "component", "doc_id", "members")

    def compare(part: pa.RecordBatch, first: np.ndarray) -> dict:
        ids = part["doc_id"].to_numpy()
        left, right = [first[:0]], [first[:0]]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            x, y = overlapping(shingle_sets(part["text"].slice(a, b - a), words), percent)
            left.append(x + a)
            right.append(y + a)
        return _links(ids, np.concatenate(left), np.concatenate(right))

    return compare_groups(meetings, "meeting", compare, "a long, b long", "doc_id", "text").distinct()


def overlapping(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` percent of their union."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(seen > 1) - 1
    shared = seen[shingle] > 1
    owner, shingle = owner[shared], number[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(shingle, (at, at + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], shingle[a:b] - at] = 1
        common += holds @ holds.T
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    return np.nonzero(np.triu(linked, 1))


def _links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> dict:
    root = forest(len(ids), left, right)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return {"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])}


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the intersection of their sets of ``words``-word
    shingles is at least ``percent`` percent of the union. component_id is the
    smallest doc_id that links lead to; that document is kept. Texts without words
    (null, empty, blank) are linked with nothing and kept. doc_id names a
    document; a row that occurs twice counts once, and rows without a doc_id are not
    reported. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = materialize(spark, sketches(docs, words), "sketches")
    same = found.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first_id"))
    sets = found.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    clusters = connected_components(likely_links(sets, percent / 100))
    components = connected_components(verified_links(docs, clusters, words, percent))
    members = found.where("n_shingles > 0").select("doc_id", "n_shingles", "high", "low").join(same, ["high", "low"])
    linked = members.join(components, F.col("first_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    alone = found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).dropDuplicates(["doc_id"]).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)

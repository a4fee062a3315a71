"""Score texts with a maximum-entropy language model.

The next word is reached by a series of decisions, down a tree whose
leaves are the words. Each decision is a maximum-entropy model of its own: it
starts from the word counts, and hashed features of the words before (the last
word, n-grams and skip-grams) move it. So context tells any two words
apart, also those of one class, the words with the same last two characters,
which are neighbours in the tree. The table of feature weights grows with the
corpus.

Words too rare for a leaf of their own share one with a few others of their
class, where each has its smoothed share of the counts. A word never seen in
training is the unseen word of such a leaf, so the probabilities of all texts
add up to one.

Weights are learnt by distributed gradient steps: in each round every task
descends over its part of the corpus, and the changes are averaged per feature.
Every training text is used in one round.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.llm.blocks import compare_groups
from carbonledger.llm.columnar import SLICE_BYTES, hash_words, map_texts, slices, split_words
from carbonledger.sources.sinks import materialize

#: Classes, the last of which holds only the end of a text.
CLASSES = 64
END_CLASS, END_WORD = np.int32(CLASSES - 1), np.uint64(1)
#: The words before that make one feature each: the last one, the last two, and skips further back.
CONTEXTS = ((1,), (1, 2), (2, 3), (3, 4), (1, 4))
ROUNDS, BATCH_WORDS, STEP_SIZE = 3, 512, 0.01
#: The table of weights has a row for about so many training tokens, and at least ``LEAST_BITS`` bits of rows.
TOKENS_A_ROW, LEAST_BITS = 1024, 16
#: Rows that travel together.
BLOCK_ROWS = 256
#: Ways that a decision can go, and the log probability of those that lead nowhere.
WAYS, NEVER = 16, -60.0
#: So many frequent words at most have a leaf of their own, and their counts at hand in every task; those of all others are joined.
FREQUENT_WORDS = 500_000
#: Distinct words for which each class gets one more leaf for its rare words.
WORDS_A_LEAF = 4096


@dataclass
class Tokens:
    """Texts as numbers of distinct words, each text followed by its end."""

    word: np.ndarray
    kind: np.ndarray
    which: np.ndarray
    starts: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Hash and class of the distinct words, the word of each token, and where each text begins."""
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    ends = starts[1:] + np.arange(len(texts))
    inner = np.ones(len(words) + len(texts), bool)
    inner[ends] = False
    which = np.zeros(len(inner), np.int32)
    which[inner] = coded.indices.to_numpy() + 1
    word = hash_words(coded.dictionary) | np.uint64(2)
    kind = hash_words(pc.utf8_slice_codeunits(coded.dictionary, -2), 1) % np.uint64(END_CLASS)
    return Tokens(np.append(END_WORD, word), np.append(END_CLASS, kind.astype(np.int32)), which, np.append(0, ends + 1))


def context_features(text: Tokens) -> np.ndarray:
    """A 32-bit hash for each feature of each token; what lies before a text counts as an end."""
    place = np.arange(len(text.which)) - np.repeat(text.starts[:-1], np.diff(text.starts))
    before = {}
    for back in (1, 2, 3, 4):
        number = np.zeros(len(place), np.int32)
        number[back:] = text.which[:-back]
        number[place < back] = 0
        # The same word at another distance is another feature.
        before[back] = (_mix(text.word + np.uint64(back)) >> np.uint64(32)).astype(np.uint32)[number]
    return np.stack([
        sum((before[back] for back in chosen), np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) for k, chosen in enumerate(CONTEXTS)
    ])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class WordTree:
    """A tree over leaves in a given order, split evenly by weight, so that frequent words are near its root.

    ``up`` is the decision above each leaf, and then above each decision;
    ``way`` is the way taken there. ``prior`` holds the log probabilities of all
    ways of a decision.
    """

    up: np.ndarray
    way: np.ndarray
    prior: np.ndarray

    @classmethod
    def grow(cls, weight: np.ndarray) -> WordTree:
        n = len(weight)
        total = np.concatenate(([0.0], np.cumsum(weight, dtype=np.float64)))
        up, way = np.full(2 * n, -1, np.int32), np.zeros(2 * n, np.int8)
        prior = np.full((n, WAYS), NEVER, np.float32)
        low, high, node, made = np.array([0]), np.array([n]), np.array([0]), 1
        while len(node):
            above, taken, whole = node, np.zeros(len(node), np.int8), total[high] - total[low]
            half = WAYS // 2
            while half:
                more = np.flatnonzero(high - low > 1)
                middle = (total[low[more]] + total[high[more]]) / 2
                cut = np.searchsorted(total, middle)
                cut -= middle - total[cut - 1] < total[cut] - middle
                cut = np.clip(cut, low[more] + 1, high[more] - 1)
                low, end = np.concatenate((low, cut)), high[more]
                high[more] = cut
                high, above = np.concatenate((high, end)), np.concatenate((above, above[more]))
                taken, whole = np.concatenate((taken, taken[more] + half)), np.concatenate((whole, whole[more]))
                half //= 2
            prior[above, taken] = np.log((total[high] - total[low]) / whole)
            inner = high - low > 1
            node = np.where(inner, n + made + np.cumsum(inner) - 1, low)
            up[node], way[node] = above, taken
            made += int(inner.sum())
            low, high, node = low[inner], high[inner], node[inner] - n
        return cls(up[: n + made], way[: n + made], prior[:made])

    def paths(self, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The decisions above each leaf and the ways taken, one leaf after the other, and where each leaf's begin."""
        n, at, nodes, ways = len(self.up) - len(self.prior), leaf, [], []
        while not nodes or (self.up[at] >= 0).any():
            nodes.append(self.up[at])
            ways.append(self.way[at])
            at = np.where(nodes[-1] >= 0, nodes[-1] + n, at)
        nodes, ways = np.stack(nodes, 1), np.stack(ways, 1)
        there = nodes >= 0
        return nodes[there], ways[there], np.concatenate(([0], np.cumsum(there.sum(1))))


@dataclass
class WordModel:
    """The tree of words, and what each feature adds to the log probabilities of a decision's ways.

    ``known`` are the hashes of the frequent words in order, ``count`` their
    counts and ``leaf`` their leaves. ``shared_leaf`` are the leaves of rare
    words, a row for each class. ``share`` is the weight of each leaf.
    """

    tree: WordTree
    known: np.ndarray
    count: np.ndarray
    leaf: np.ndarray
    shared_leaf: np.ndarray
    share: np.ndarray
    weights: np.ndarray

    def find(self, text: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct word: whether it is a frequent one, its count if so, and its leaf."""
        word = text.word.view(np.int64)
        leaf = self.shared_leaf[text.kind, word % self.shared_leaf.shape[1]]
        if not len(self.known):
            return np.zeros(len(word), bool), np.zeros(len(word)), leaf
        at = np.minimum(np.searchsorted(self.known, word), len(self.known) - 1)
        hit = self.known[at] == word
        return hit, np.where(hit, self.count[at], 0), np.where(hit, self.leaf[at], leaf)

    def _decisions(self, text: Tokens, leaf: np.ndarray):
        """Batches of tokens: where each one's decisions begin, the ways taken, the chances of all ways, the rows used."""
        node, way, begin = self.tree.paths(leaf)
        code = (_mix(node.astype(np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
        depth, features, shift = np.diff(begin), context_features(text), np.uint32(33 - len(self.weights).bit_length())
        for at in range(0, len(text.which), BATCH_WORDS):
            word = text.which[at : at + BATCH_WORDS]
            deep = depth[word]
            first = np.cumsum(deep) - deep
            step = np.arange(first[-1] + deep[-1]) + np.repeat(begin[word] - first, deep)
            rows = np.repeat(features[:, at : at + BATCH_WORDS], deep, axis=1)
            rows += code[step]
            rows = (rows >> shift).astype(np.intp)
            chance = self.tree.prior.take(node[step], axis=0)
            for row in rows:
                chance += self.weights.take(row, axis=0)
            np.exp(np.minimum(chance, 80, out=chance), out=chance)
            chance /= (chance @ np.ones(WAYS, np.float32))[:, None]
            yield first, way[step], chance, rows

    def log_chance(self, text: Tokens, leaf: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token's leaf."""
        return np.concatenate([
            np.add.reduceat(np.log10(np.maximum(chance[np.arange(len(way)), way], 1e-30)), first, dtype=np.float64)
            for first, way, chance, _ in self._decisions(text, leaf)
        ])

    def learn(self, text: Tokens) -> None:
        """Descend along the gradient, batch by batch; tokens of a batch that share a row move it once."""
        whole_rows = self.weights.view(f"V{self.weights.itemsize * WAYS}")[:, 0]
        for _, way, gradient, rows in self._decisions(text, self.find(text)[2]):
            gradient *= -STEP_SIZE
            gradient[np.arange(len(way)), way] += STEP_SIZE
            for row in rows:
                moved = self.weights.take(row, axis=0)
                moved += gradient
                whole_rows[row] = moved.view(whole_rows.dtype)[:, 0]


def count_words(docs: DataFrame) -> DataFrame:
    """word (a 64-bit hash), kind (its class) and n of all tokens."""

    def run(part: pa.RecordBatch) -> dict:
        text = tokens(part["text"])
        n = np.bincount(text.which, minlength=len(text.word))
        return {"word": pa.array(text.word.view(np.int64)), "kind": pa.array(text.kind), "n": pa.array(n, pa.int64())}

    return map_texts(docs, run, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


def plant(counts: DataFrame, least: int, distinct: int, n_tokens: int) -> WordModel:
    """The model that knows the word counts and no context yet; words counted ``least`` times get their own leaf."""
    frequent = counts.where(F.col("n") >= least).select("word", "kind", "n").toArrow().sort_by("word")
    word, kind, n = (frequent[c].to_numpy() for c in ("word", "kind", "n"))
    shared = np.ones((CLASSES, 1 + distinct // WORDS_A_LEAF))
    place = F.pmod("word", F.lit(shared.shape[1]))
    rest = counts.where(F.col("n") < least).groupBy("kind", place.alias("place")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    shared[rest["kind"].to_numpy(), rest["place"].to_numpy()] += rest["n"].to_numpy()

    # Leaves of a class are neighbours, those of its rare words last.
    order = np.argsort(np.concatenate((kind * 2, np.repeat(np.arange(CLASSES) * 2 + 1, shared.shape[1]))), kind="stable")
    share = np.concatenate((n + 1.0, shared.ravel()))[order]
    leaf = np.empty(len(order), np.int32)
    leaf[order] = np.arange(len(order))
    rows = 1 << max(LEAST_BITS, int(n_tokens // TOKENS_A_ROW).bit_length())
    return WordModel(WordTree.grow(share), word, n, leaf[: len(word)], leaf[len(word) :].reshape(shared.shape), share,
                     np.zeros((rows, WAYS), np.float32))


def train(docs: DataFrame, model: WordModel) -> None:
    """Learn the weights from all ``docs``, a part of them in each round.

    A round has as many tasks as run at once: each sends the whole table, so
    what is sent grows with the table and not with its square.
    """
    spark = docs.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def descend(batches):
            before = shared.value.weights
            own = replace(shared.value, weights=before.copy())
            for part in slices(batches, "text", SLICE_BYTES):
                own.learn(tokens(part["text"]))
            for at in range(0, len(before), BLOCK_ROWS):
                change = own.weights[at : at + BLOCK_ROWS] - before[at : at + BLOCK_ROWS]
                if change.any():
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([at], pa.int64()), "change": pa.array([change.tobytes()], pa.binary())})

        def average(part: pa.RecordBatch, first: np.ndarray) -> dict:
            """The mean over the tasks that moved a row."""
            change = np.frombuffer(b"".join(part["change"].to_pylist()), np.float32).reshape(-1, BLOCK_ROWS, WAYS)
            movers = np.add.reduceat(change.any(2, keepdims=True), first[:-1], axis=0, dtype=np.float32)
            mean = np.add.reduceat(change, first[:-1], axis=0) / np.maximum(movers, 1)
            return {"block": part["block"].take(pa.array(first[:-1])),
                    "change": pa.array([block.tobytes() for block in mean], pa.binary())}

        part = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select(F.coalesce("text", F.lit("")).alias("text"))
        changes = part.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(descend, "block long, change binary")
        for r in compare_groups(changes, "block", average, "block long, change binary", "change").toLocalIterator():
            model.weights[r.block : r.block + BLOCK_ROWS] += np.frombuffer(r.change, np.float32).reshape(-1, WAYS)
        shared.unpersist()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document, with its log10 probability under the model and under word counts alone.

    Documents where ``held_out`` is true are scored but not learnt from. Null
    texts count as empty ones: a single token, the end. Repeated rows are
    separate texts; columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = materialize(spark, count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The words above the least count for which they are few enough.
    least, words = 1 << 62, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += r.words
        if words > FREQUENT_WORDS:
            break
        least = r.n
    model = plant(counts, least, distinct, total)
    train(training, model)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", SLICE_BYTES):
            text = tokens(part["text"])
            known, n, leaf = shared.value.find(text)
            score = shared.value.log_chance(text, leaf) - np.log10(shared.value.share)[leaf][text.which]
            hit, word, starts = known[text.which], text.word.view(np.int64)[text.which], text.starts
            rest = np.concatenate(([0], np.cumsum(~hit)))
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(row, row + len(part))), "doc_id": part["doc_id"], "held_out": part["held_out"],
                "n_tokens": pa.array(np.diff(starts), pa.int64()),
                "n_known": pa.array(np.add.reduceat(hit, starts[:-1], dtype=np.int64)),
                "log_counts": pa.array(np.add.reduceat(np.log10(n + 1)[text.which], starts[:-1])),
                "leaves": pa.array(np.add.reduceat(score, starts[:-1])),
                "rare": pa.ListArray.from_arrays(rest[starts].astype(np.int32), word[~hit]),
            })
            row += len(part)

    scored = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
             "leaves double, rare array<long>")
    scored = materialize(spark, scored, "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts"))
    )
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (log_counts + F.col("leaves")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them, to find text unlike the rest of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)

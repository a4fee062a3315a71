"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in two halves, each with a codebook of its own, and the
pairs of centres form a grid of cells. A vector lives in the cell of its
nearest centres. It visits cells in the order of their distance, as a
multi-sequence traversal does, and stops where no cell can hold a vector that
is similar enough; so none is missed. What it meets there is compared in double
precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.blocks import compare_groups, forest
from carbonledger.llm.components import connected_components
from carbonledger.sources.sinks import materialize

#: Centres per half, and the vectors they are fitted on. Both bound cost, not results.
CENTRES, SAMPLE_ROWS = 8, 20_000
#: Vectors of one cell, and visitors to it, that are compared at once.
BLOCK_ROWS = 2048


def unit_halves(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded to ``width``, and their two halves."""
    flat, offsets = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.asarray(vectors.offsets)
    size = np.diff(offsets)
    unit = np.zeros((len(vectors), width))
    unit[np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(offsets[:-1] - offsets[0], size)] = flat
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    half = width // 2
    return unit, np.stack([np.pad(unit[:, :half], ((0, 0), (0, width - 2 * half))), unit[:, half:]])


def fit_centres(halves: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Codebooks of both halves by k-means."""
    books = []
    for points in halves:
        centres = points[np.linspace(0, len(points) - 1, min(CENTRES, len(points))).astype(int)].copy()
        for _ in range(rounds):
            nearest = _squares(points, centres).argmin(1)
            for k in range(len(centres)):
                if (own := nearest == k).any():
                    centres[k] = points[own].mean(0)
        books.append(centres)
    return np.stack(books)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def visited_cells(halves: np.ndarray, books: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and the cells they visit, and each row's own cell.

    A centre's region begins at the plane half-way to the row's own centre. Cells
    are visited while the squared distances to both planes add up to ``reach``
    at most.
    """
    gaps, own = [], []
    for points, centres in zip(halves, books):
        squares = _squares(points, centres)
        nearest = squares.argmin(1)
        between = np.sqrt(np.maximum(_squares(centres, centres), 0))[nearest]
        gap = (squares - squares.min(1, keepdims=True)) / np.maximum(2 * between, 1e-12)
        gap[between < 1e-9] = 0
        gaps.append(gap**2)
        own.append(nearest)
    total = gaps[0][:, :, None] + gaps[1][:, None, :]
    row, first, second = np.nonzero(total <= reach * (1 + 1e-6) + 1e-9)
    return row, first * books.shape[1] + second, own[0] * books.shape[1] + own[1]


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a label, a direction, and only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )


def find_similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked when their labels and dimensions are equal and their
    cosine is at least ``cosine``. Vectors that are null, empty or zero, hold
    null or non-finite components or have no label are linked with nothing and kept.
    Rows without a vec_id are not reported; columns other than vec_id, label
    and embedding are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "label", "embedding")
    # Identical vectors are represented by one of them, with their number.
    copies = usable(vectors).groupBy("label", "embedding")
    classes = materialize(spark, copies.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    width = classes.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return vectors.where("vec_id IS NOT NULL").select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.select("embedding").orderBy(F.xxhash64("first_id")).limit(SAMPLE_ROWS).toArrow()["embedding"].combine_chunks()
    books = fit_centres(unit_halves(sample, width)[1])
    reach = 2 - 2 * cosine

    def place(batches):
        for part in batches:
            row, cell, own = visited_cells(unit_halves(part["embedding"], width)[1], books, reach)
            # Of two cells, vectors of the first visit the second, and both sides count what they meet.
            row, cell = row[cell >= own[row]], cell[cell >= own[row]]
            yield pa.RecordBatch.from_pydict(
                {c: part[c].take(pa.array(row)) for c in ("first_id", "label", "copies", "embedding")}
                | {"cell": pa.array(cell, pa.int32()), "home": pa.array(cell == own[row])})

    visits = classes.mapInArrow(
        place, "first_id long, label int, copies long, embedding array<float>, cell int, home boolean"
    ).withColumn("size", F.size("embedding"))
    visits = materialize(spark, visits, "visits")
    sizes = visits.groupBy("label", "size", "cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("visiting"), F.ceil(F.count_if("home") / BLOCK_ROWS).alias("living")
    ).where("living > 0")
    placed = visits.join(sizes, ["label", "size", "cell"])
    # Every block of visitors meets every block of residents once.
    meetings = None
    for lives, own, other in ((False, "visiting", "living"), (True, "living", "visiting")):
        side = placed.where("home") if lives else placed
        side = side.withColumn("_own", F.pmod(F.xxhash64("first_id"), own)).withColumn(
            "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        pair = ("_other", "_own") if lives else ("_own", "_other")
        side = side.select(F.xxhash64("label", "size", "cell", *pair).alias("meeting"),
                           "first_id", "copies", "embedding", "home", F.lit(lives).alias("lives"))
        meetings = side if meetings is None else meetings.union(side)

    def compare(part: pa.RecordBatch, first: np.ndarray) -> dict:
        ids, copies = part["first_id"].to_numpy(), part["copies"].to_numpy()
        lives, home = (part[c].to_numpy(zero_copy_only=False) for c in ("lives", "home"))
        unit = unit_halves(part["embedding"], width)[0]
        out = {"id": [first[:0]], "links": [first[:0]], "linked": [first[:0]]}
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            here, guests = a + np.flatnonzero(lives[a:b]), a + np.flatnonzero(~lives[a:b])
            near = (unit[guests] @ unit[here].T >= cosine) & (ids[guests][:, None] != ids[here])
            x, y = np.nonzero(near)
            nodes, place = np.unique(ids[a:b], return_inverse=True)
            root = nodes[forest(len(nodes), place[guests[x] - a], place[here[y] - a])]
            foreign = ~home[guests]
            for rows, links in ((guests, near @ copies[here]), (here, copies[guests[foreign]] @ near[foreign])):
                some = links > 0
                out["id"].append(ids[rows[some]])
                out["links"].append(links[some])
                out["linked"].append(root[place[rows[some] - a]])
        return {k: pa.array(np.concatenate(v), pa.int64()) for k, v in out.items()}

    met = materialize(spark, compare_groups(
        meetings, "meeting", compare, "id long, links long, linked long", "first_id", "copies", "embedding", "home", "lives"), "met")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(met.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    found = (
        classes.join(links, F.col("first_id") == links["id"], "left").drop("id")
        .join(components, F.col("first_id") == components["id"], "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = usable(vectors).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    everything = vectors.where("vec_id IS NOT NULL").select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return everything.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                             component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that say the same under one label."""
    return find_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

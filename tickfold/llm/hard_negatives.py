"""Hard negatives for contrastive training, found with an inverted multi-index."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.llm.vectors import matrix, products, scaled, usable
from tickfold.session import cut

LOWEST, HIGHEST = -(2**62), 2**62
FOUND = "anchor_id long, window long, vec_id long, score long"


def fit_codebooks(sample: np.ndarray, words: int, rounds: int = 10) -> list[np.ndarray]:
    """K-means centres of the first and of the second half of the components."""
    books = []
    for half in np.split(sample.astype(float), [sample.shape[1] // 2], axis=1):
        centres = np.unique(half, axis=0)
        centres = centres[:: max(1, len(centres) // words)][:words] if len(centres) else np.zeros((1, half.shape[1]))
        for _ in range(rounds if len(half) else 0):
            nearest = _distances(half, centres).argmin(axis=1)
            members = np.bincount(nearest, minlength=len(centres))
            for axis in range(half.shape[1]):
                sums = np.bincount(nearest, half[:, axis], len(centres))
                centres[:, axis] = np.where(members > 0, sums / np.maximum(members, 1), centres[:, axis])
        books.append(centres)
    return books


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


class MultiIndex:
    """Vectors in cells, each a pair of a centre of the first half and one of
    the second. No vector of a cell scores above the sum of its two half
    bounds: the centre's own score and what the vectors nearest to that centre
    can add within their radius."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.middle, self.radii = books, books[0].shape[1], []
        cells = np.zeros(len(vectors), np.int64)
        for half, book in zip(np.split(vectors.astype(float), [self.middle], axis=1), books):
            far = _distances(half, book)
            nearest = far.argmin(axis=1)
            radius = np.zeros(len(book))
            np.maximum.at(radius, nearest, far.min(axis=1))
            self.radii.append(radius)
            cells = cells * len(book) + nearest
        self.rows = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.rows], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, vector: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Every cell's rows, by falling bound on their scores with ``vector``.

        Both halves' centres are sorted by bound. The best pair is first; each
        pair taken from the heap lets in the next one of its row, and the first
        of a row the first of the next row."""
        bounds = []
        for half, book, radius in zip(np.split(vector.astype(float), [self.middle]), self.books, self.radii):
            bounds.append(book @ half + math.sqrt(half @ half) * radius)
        (a, b), (first, second) = bounds, [np.argsort(-x) for x in bounds]
        a, b, width = a[first].tolist(), b[second].tolist(), len(self.books[1])
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * width + second[j]
            # A little more than the bound makes up for rounding.
            yield 1 - bound + abs(bound) * 1e-9, self.rows[self.starts[cell] : self.starts[cell + 1]]
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


def _search(
    index: MultiIndex, vectors: np.ndarray, allowed: np.ndarray, vector: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the ``k`` best allowed vectors in each window of
    scores, ties to the smaller row. A window is certain once no cell left can
    reach its ``k``-th score, or its lower end; cells are visited until all are."""
    floors = [low for low, high in windows if low <= high]
    if not floors:
        return [(np.zeros(0, np.int64),) * 2 for _ in windows]
    waiting, rows, scores = [], np.zeros(0, np.int64), np.zeros(0, np.int64)

    def take() -> None:
        nonlocal rows, scores, floors
        new = np.concatenate(waiting)
        new = new[allowed[new]]
        rows, scores = np.append(rows, new), np.append(scores, products(vector[None], vectors[new])[0])
        waiting.clear()
        inside = [scores[(scores >= low) & (scores <= high)] for low, high in windows]
        floors = [
            np.partition(found, len(found) - k)[len(found) - k] if len(found) >= k else low
            for found, (low, high) in zip(inside, windows) if low <= high
        ]

    size = 0
    for bound, cell in index.visit(vector):
        if bound < min(floors):
            break
        if len(cell):
            waiting.append(cell)
            size += len(cell)
            if size > 256 + len(rows):
                take()
                size = 0
    if waiting:
        take()
    best = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        inside = inside[np.lexsort((rows[inside], -scores[inside]))[:k]]
        best.append((rows[inside], scores[inside]))
    return best


def _best_in_windows(
    vectors: DataFrame, asked: DataFrame, books: list[np.ndarray], k: int, same: bool, vectors_per_block: int,
    anchors_per_block: int,
) -> DataFrame:
    """For each window of each anchor the ``k`` best vectors of its own label,
    or of all others. ``asked`` has ``anchor_id, anchor_label, anchor`` and the
    windows as arrays ``window`` (its name), ``low`` and ``high``. Every block
    of vectors meets every block of anchors and answers with its ``k`` best."""
    width = sum(book.shape[1] for book in books)
    blocks = math.ceil(vectors.count() / vectors_per_block) or 1
    anchor_blocks = math.ceil(asked.count() / anchors_per_block) or 1
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def block_of(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = vectors.withColumn("block", block_of("vec_id", blocks)).withColumn("part", every(anchor_blocks))
    routed = asked.withColumn("part", block_of("anchor_id", anchor_blocks)).withColumn("block", every(blocks))

    def solve(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(block):
            if block["vec_id"].duplicated().any():
                block = block.assign(order=block["vector"].map(tuple)).sort_values(["vec_id", "label", "order"])
            block = block.drop_duplicates("vec_id").sort_values("vec_id", ignore_index=True)
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            known = matrix(block["vector"], width)
            index = MultiIndex(known, shared.value)
            columns = ["anchor_id", "anchor_label", "window", "low", "high"]
            for own, row in zip(matrix(anchors["anchor"], width), anchors[columns].itertuples()):
                allowed = ((labels == row.anchor_label) == same) & (ids != row.anchor_id)
                windows = list(zip(row.low.tolist(), row.high.tolist()))
                for name, (rows, scores) in zip(row.window, _search(index, known, allowed, own, windows, k)):
                    out.append(pd.DataFrame({"anchor_id": row.anchor_id, "window": name, "vec_id": ids[rows], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame(columns=["anchor_id", "window", "vec_id", "score"], dtype=np.int64)

    found = routed.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(solve, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: Column, percent: int) -> Column:
    """``percent`` of an integer score, rounded down without floating point."""
    scaled_up = score * F.lit(int(percent)).cast("long")
    return F.call_function("div", scaled_up - F.pmod(scaled_up, F.lit(100)), F.lit(100))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
    centres: int = 8, sample: int = 4096, vectors_per_block: int = 8192, anchors_per_block: int = 4096,
) -> DataFrame:
    """For each anchor and each of its positives, the vectors of other labels
    that come close to the positive without being suspiciously like it.

    Both tables have ``vec_id``, ``label`` (long) and ``vector`` (array of
    long); other columns are ignored. An anchor's positives are the
    ``positives`` vectors of its own label with the highest inner product. Its
    negatives for one of them have a score between ``lowest`` and ``highest``
    percent of the positive's, and the ``negatives`` highest are returned:
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Ties go to the smaller ``vec_id``.

    Rows with a null in one of the columns take no part. Of rows that repeat a
    ``vec_id`` the one with the smallest label and vector counts. Vectors of
    different length are compared as if filled up with zeros. An anchor is
    never its own positive. Anchors without positives, positives without
    negatives and empty tables give no rows. 100 times a score must fit a long.

    The centres of the cells come from at most ``sample`` vectors. They decide
    how early a search ends, never what it finds.
    """
    own = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector"]
    known, asked = (t.select(*own).dropna() for t in (vectors, anchors))
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    books = fit_codebooks(matrix(chosen["vector"], width), centres)
    asked = asked.groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "anchor_id", F.col("row.label").alias("anchor_label"), F.slice("row.vector", 1, max(1, width)).alias("anchor")
    )
    sizes = vectors_per_block, anchors_per_block

    everything = {"window": 0, "low": LOWEST, "high": HIGHEST}
    whole = asked.withColumns({name: F.array(F.lit(value).cast("long")) for name, value in everything.items()})
    near = cut(_best_in_windows(known, whole, books, positives, True, *sizes).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ))
    score = F.col("positive_score")
    limits = F.struct(
        F.col("positive_id").alias("window"),
        (-_percent(-score, lowest)).alias("low"),
        _percent(score, highest).alias("high"),
    )
    ranges = near.groupBy("anchor_id").agg(F.collect_list(limits).alias("w")).select(
        "anchor_id", *[F.col(f"w.{name}").alias(name) for name in ("window", "low", "high")]
    )
    found = _best_in_windows(known, asked.join(ranges, "anchor_id"), books, negatives, False, *sizes)
    return found.withColumnRenamed("window", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. The labels of every seventh
    are moved on by one, so that near neighbours with another label exist."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embeddings.select("vec_id", label.alias("label"), scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))

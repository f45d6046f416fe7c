"""Exact top-k search by inner product, as a Voronoi join."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.llm.vectors import matrix, products, scaled, usable
from tickfold.session import cut

PLACED = "vec_id long, vector array<long>, cell int, reach double"
FOUND = "query_id long, vec_id long, score long"


def _place(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Put each vector into the cell of its nearest pivot."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def place(parts):
        pivots = shared.value.astype(float)
        for part in parts:
            own = matrix(part["vector"], pivots.shape[1]).astype(float)
            far = (own**2).sum(1)[:, None] - 2 * own @ pivots.T + (pivots**2).sum(1)
            part["cell"] = far.argmin(axis=1).astype(np.int32)
            part["reach"] = np.sqrt(np.maximum(far.min(axis=1), 0))
            yield part

    return vectors.select("vec_id", "vector").mapInPandas(place, PLACED)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 128, vectors_per_block: int = 8192,
    queries_per_block: int = 1024,
) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, ties
    to the smaller ``vec_id``: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``.

    Both tables have ``vec_id`` and ``vector`` (array of long); a query is
    not compared with the vector of its own ``vec_id``. Rows with a null in
    either column take no part. Vectors of different length are compared as
    if filled up with zeros. Repeated rows are found repeatedly. With fewer
    than ``k`` other vectors all are returned; empty tables give no rows.
    Scores must fit a long.

    Vectors are grouped by the nearest of ``pivots`` vectors. A cell's pivot
    and radius bound the scores in it, and the pivots' own scores give each
    query a score that its ``k`` best reach at least. A query is copied only
    to cells whose bound reaches that. Cells are cut into blocks, so that no
    task grows with the largest cell, and each block returns its ``k`` best.
    """
    known = vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    chosen = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    centre = matrix(pd.Series([r["vector"] for r in chosen]), width)
    centre_ids = np.array([r["vec_id"] for r in chosen], np.int64)
    placed = cut(_place(known, centre if len(centre) else np.zeros((1, width), np.int64)))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("radius")).orderBy("cell").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast((centre, centre_ids, cells))

    def route(parts):
        centre, centre_ids, cells = shared.value
        for part in parts:
            own = matrix(part["vector"].map(lambda v: v[:width]), width)
            scores = products(own, centre)
            # Pivots are vectors too: the k-th best of them is a lower bound.
            others = np.where(part["vec_id"].to_numpy()[:, None] == centre_ids, np.iinfo(np.int64).min, scores)
            floor = np.sort(others, axis=1)[:, -k].astype(float) if others.shape[1] >= k else np.full(len(part), -np.inf)
            length = np.sqrt((own.astype(float) ** 2).sum(axis=1))
            best = scores[:, cells["cell"]] + length[:, None] * cells["radius"].to_numpy()
            part["cells"] = [cells["cell"].to_numpy()[row] for row in best * (1 + 1e-9 * np.sign(best)) + 1 >= floor[:, None]]
            yield part

    asked = queries.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    if cells.empty:
        return asked.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    query_blocks = math.ceil(asked.count() / queries_per_block) or 1
    blocks = F.element_at(F.lit([math.ceil(n / vectors_per_block) for n in cells.set_index("cell")["n"].reindex(range(max(1, len(centre))), fill_value=1)]), F.col("cell") + 1)
    routed = (
        asked.mapInPandas(route, "vec_id long, vector array<long>, cells array<int>")
        .select("vec_id", "vector", F.explode("cells").alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    dealt = placed.select(
        "vec_id", "vector", "cell", F.pmod(F.xxhash64(F.lit(1), "vec_id"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )

    def solve(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        block = block.sort_values("vec_id", ignore_index=True)
        ids, asking = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        scores = products(matrix(queries["vector"].map(lambda v: v[:width]), width), matrix(block["vector"], width))
        out = []
        for query, own in zip(asking, scores):
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                kth = -np.partition(-own[others], k - 1)[k - 1]
                others = others[own[others] >= kth]
                others = others[np.argsort(-own[others], kind="stable")[:k]]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[others], "score": own[others]}))
        return pd.concat(out)

    keys = "cell", "block", "query_block"
    found = routed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(solve, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))

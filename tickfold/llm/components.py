"""Connected components of a graph that may be of any size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.session import cut


def with_group_total(rows: DataFrame, key: str, value: str, total: Callable[[str], Column], merge: Callable[[str], Column], parts: int) -> DataFrame:
    """``rows`` with a column ``total`` over all rows of the same ``key``.

    Rows are dealt to ``parts`` parts of their group by ``value``, and the
    total goes to each part by itself, so that no task gets a whole large
    group. ``merge`` makes one total of those of the parts.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(value), F.lit(parts)))
    partial = rows.groupBy(key, "part").agg(total(value).alias("total"))
    whole = partial.groupBy(key).agg(merge("total").alias("total"))
    return rows.join(partial.select(key, "part").join(whole, key), [key, "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked with, in any
    number of steps) for every node of ``edges`` (``a``, ``b``: long) but the
    roots themselves.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to its smallest one, then link the smaller neighbours likewise.
    The number of rounds grows with the logarithm of the longest chain.
    Links to oneself and repeated links don't matter; no links give no rows.
    The links of one node are spread over as many parts as the root of the
    number of all links, so a node that most others hang on is no task's own.
    """
    edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    size, state = edges.count(), None
    while size:
        parts = math.isqrt(size) + 1
        lowest = lambda links: with_group_total(links, "a", "b", F.min, F.min, parts)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "total").alias("b")).distinct()
        small = lowest(large)
        small = small.select("a", F.col("total").alias("b")).unionByName(
            small.where("b > total").select(F.col("b").alias("a"), F.col("total").alias("b"))
        )
        edges = cut(small.distinct())
        before, state = state, edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        size = state[0]
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

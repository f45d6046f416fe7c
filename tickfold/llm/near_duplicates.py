"""Join documents whose word shingles overlap."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components, with_group_total
from tickfold.llm.words import ALPHANUMERIC, words
from tickfold.session import cut

STEP = np.uint64(0x9E3779B97F4A7C15)
HELD_TEXTS = 5000  # texts of one branch that are compared at a time, besides its leaders


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter
    text is one run."""
    text = words(text, ALPHANUMERIC)
    if not text:
        return np.zeros(0, np.uint64)
    if len(hashes) > 300_000:
        hashes.clear()
    own = np.fromiter(map(hashes.__getitem__, text), np.uint64, len(text))
    runs = max(1, len(own) - size + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(min(size, len(own))):
        out = (out ^ (out >> np.uint64(31))) * STEP + own[i : i + runs]
    return np.unique(out)


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Shorten the matched prefix until the forest finds a pair at the
    threshold with the wanted probability."""
    for length in range(depth, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def _sketches(documents: DataFrame, size: int, values: int) -> DataFrame:
    """Per document, a digest of its shingle set and a MinHash signature."""

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        factors = np.random.default_rng(1).integers(0, 2**63, values).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        for part in parts:
            rows = []
            for doc, text in zip(part["doc_id"], part["text"]):
                own = shingles(text, size, hashes)
                if not len(own):
                    continue
                lowest = np.full(values, 2**64 - 1, np.uint64)
                for at in range(0, len(own), 2000):
                    mixed = np.multiply.outer(factors, own[at : at + 2000] ^ (own[at : at + 2000] >> np.uint64(29)))
                    lowest = np.minimum(lowest, mixed.min(axis=1))
                rows.append((doc, xxhash.xxh3_128_digest(own.tobytes()), (lowest >> np.uint64(32)).astype(np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "content", "signature"])

    return documents.mapInPandas(sketch, "doc_id long, content binary, signature binary")


def _forest_links(texts: DataFrame, trees: int, length: int, threshold: float) -> DataFrame:
    """Links that keep together whatever might be similar.

    Each tree sorts the signatures by their own part; texts that share its
    first ``length`` values lie in one branch. Within a branch every text is
    compared with a few leaders only: a text near a leader is settled, and by
    the triangle inequality of the Jaccard distance all its partners are at
    most twice the allowed distance from that leader, so they get linked to
    it too. The signatures estimate the distances; half the allowed distance
    is added for their error.
    """
    width = 4 * length
    parts = F.array(*[F.substring("signature", 1 + tree * width, width) for tree in range(trees)])
    branches = texts.select("doc_id", F.posexplode(parts).alias("tree", "part"))
    branches = branches.select("doc_id", F.xxhash64("tree", "part").alias("branch"))
    shared = branches.groupBy("branch").agg(F.count("*").alias("n")).where("n > 1").select("branch")
    members = branches.join(shared, "branch").join(texts.select("doc_id", "signature"), "doc_id")
    near, wide = threshold, 1 - 3 * (1 - threshold)

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        branch, ids, signatures = None, [], []

        def links() -> pd.DataFrame:
            """Every text at hand with the first leader it hangs together
            with. Only the leaders are kept for the rest of the branch."""
            leaders = []
            all_ids, own = np.array(ids, np.int64), np.frombuffer(b"".join(signatures), np.uint32).reshape(len(ids), -1)
            left, root = np.arange(len(ids)), np.arange(len(ids))
            while len(left):
                leaders.append(left[0])
                alike = (own[left] == own[left[0]]).mean(axis=1)
                near_by = root[left[alike >= wide]]
                root[np.isin(root, near_by)] = near_by.min()
                far = alike < near
                far[0] = False
                left = left[far]
            ids[:], signatures[:] = [ids[i] for i in leaders], [signatures[i] for i in leaders]
            return pd.DataFrame({"a": all_ids, "b": all_ids[root]})[root != np.arange(len(root))]

        found, full = [], HELD_TEXTS
        for part in parts:
            for key, doc, signature in zip(part["branch"], part["doc_id"], part["signature"]):
                if key != branch:
                    if len(ids) > 1:
                        found.append(links())
                    branch, ids, signatures, full = key, [], [], HELD_TEXTS
                elif len(ids) >= full:
                    found.append(links())
                    full = 2 * len(ids) + HELD_TEXTS
                ids.append(doc)
                signatures.append(signature)
            if found:
                yield pd.concat(found).drop_duplicates()
                found = []
        if len(ids) > 1:
            yield links()

    sorted_members = members.repartition("branch").sortWithinPartitions("branch", "doc_id")
    return sorted_members.select("branch", "doc_id", "signature").mapInPandas(link, "a long, b long").distinct()


def _similar(one: list[np.ndarray], other: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``one`` (rows) and ``other`` (columns) reach the exact
    Jaccard similarity."""
    sizes = [np.array([len(s) for s in side], float) for side in (one, other)]
    _, known = np.unique(np.concatenate(one + other), return_inverse=True)
    owner = np.repeat(np.arange(len(one) + len(other)), np.concatenate(sizes).astype(int))
    common = np.zeros((len(one), len(other)))
    order = np.argsort(known, kind="stable")
    known, owner = known[order], owner[order]
    for low in range(0, int(known[-1]) + 1, 8192):
        a, b = np.searchsorted(known, [low, low + 8192])
        holds = np.zeros((len(one) + len(other), 8192), np.float32)
        holds[owner[a:b], known[a:b] - low] = 1
        common += holds[: len(one)] @ holds[len(one) :].T
    return common >= threshold * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-9


def _verify(documents: DataFrame, clusters: DataFrame, size: int, threshold: float, block: int) -> DataFrame:
    """Exact similarities inside clusters of (``doc_id``, ``content``,
    ``copies``, ``cluster``, ``n``): rows of ``a``, ``b`` (a link that joins ``a`` to its
    class) and ``links`` (partners of ``a`` found here, with their copies).

    A cluster of more than ``block`` texts is cut into blocks, and each pair
    of blocks is a group of its own.
    """

    def shingle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for part in parts:
            part["text"] = [shingles(t, size, hashes).tobytes() for t in part["text"]]
            # Of rows that repeat a document, those with its chosen text.
            chosen = [xxhash.xxh3_128_digest(t) == bytes(c) for t, c in zip(part["text"], part["content"])]
            yield part[chosen].drop(columns="content")

    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = clusters.select("doc_id", "content", "copies", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("own"))
    sets = documents.join(placed, "doc_id").select("doc_id", "content", "copies", "cluster", "blocks", "own", "text").mapInPandas(
        shingle, "doc_id long, copies long, cluster long, blocks int, own int, text binary"
    )
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")}
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        i, j = part["i"].iloc[0], part["j"].iloc[0]
        own = [np.frombuffer(t, np.uint64) for t in part["text"]]
        rows, columns = np.flatnonzero(part["own"] == i), np.flatnonzero(part["own"] == j)
        if not len(rows) or not len(columns):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)
        alike = np.zeros((len(part), len(part)), bool)
        alike[np.ix_(rows, columns)] = _similar([own[x] for x in rows], [own[x] for x in columns], threshold)
        alike |= alike.T
        np.fill_diagonal(alike, False)
        root = np.arange(len(part))
        while True:  # the smallest linked text, step by step
            lower = np.minimum(root, np.where(alike, root[None, :], len(part)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        ids = part["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root], "links": alike @ part["copies"].to_numpy()})

    return pairs.groupBy("cluster", "i", "j").applyInPandas(compare, "a long, b long, links long")


def near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5, trees: int = 16, depth: int = 8,
    recall: float = 0.999, block: int = 256,
) -> DataFrame:
    """One row for each ``doc_id`` of ``documents`` (``doc_id``, ``text``):
    ``class_id``, the smallest ``doc_id`` it is linked with in any number of
    steps, and ``n_links``, the number of other documents whose shingle sets
    have a Jaccard similarity of at least ``threshold`` with its own.

    Documents with equal shingle sets are compared once for all of them. A
    forest of MinHash prefix trees proposes groups (a pair at the threshold
    is found with probability ``recall`` at least, a closer one more surely);
    inside them every similarity is worked out exactly.

    A text without words (null or empty, too) is linked with nothing. Rows
    without a ``doc_id`` are left out; rows that repeat one are one document,
    with the text whose shingles have the smallest digest. Other columns are
    ignored.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    length = prefix_length(threshold, trees, depth, recall)
    sketches = cut(_sketches(documents, shingle_words, trees * length)).groupBy("doc_id").agg(
        F.min("content").alias("content"), F.min_by("signature", "content").alias("signature")
    )
    texts = cut(sketches.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    clusters = connected_components(_forest_links(texts, trees, length, threshold))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("doc_id"), "cluster").distinct())
    members = with_group_total(members, "cluster", "doc_id", F.count, F.sum, math.isqrt(clusters.count()) + 1)
    members = members.withColumnRenamed("total", "n").join(texts.select("doc_id", "content", "copies"), "doc_id")
    verified = cut(_verify(documents, members, shingle_words, threshold, block))
    classes = connected_components(verified.select("a", "b"))
    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = texts.select("content", "copies", F.col("doc_id").alias("node")).join(links, "node", "left").join(classes, "node", "left")
    found = found.select("content", F.coalesce("root", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = sketches.select("doc_id", "content").join(found, "content").select("doc_id", "class_id", "n_links")
    ids = documents.select("doc_id").distinct().join(known, "doc_id", "left")
    return ids.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_join(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies and the number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

"""Drop lines that several documents share from all but one of them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm import perfect_hash
from tickfold.session import cut

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ARRAYS = "shard long, lines long, levels array<binary>, fingerprints binary, owners binary, counts binary"


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_refs(documents: DataFrame, min_chars: int, shards: int) -> DataFrame:
    """One row for each line long enough to count: its document, position and
    two independent 64-bit hashes of its key."""
    lines = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"),
        F.posexplode(split_lines(F.col("text"))).alias("pos", "line"),
    )
    key = F.translate(F.btrim("line", F.lit(SPACE)), UPPER, LOWER)
    return (
        lines.select("doc_id", "row", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "row", "pos", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
        .withColumn("shard", F.pmod("hash", F.lit(shards)))
    )


def _index(refs: DataFrame) -> DataFrame:
    """Per shard, a perfect hash over the lines that at least two documents
    hold, and arrays with each line's fingerprint, owning document and number
    of occurrences. Lines are counted on the map side first, so a line that
    is everywhere costs no more than any other."""
    keys = refs.groupBy("shard", "hash", "check").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n")
    )

    def pack(lines: pd.DataFrame) -> pd.DataFrame:
        shared = lines[lines["owner"] < lines["last"]].drop_duplicates("hash")
        hashes = shared["hash"].to_numpy(np.int64).view(np.uint64)
        levels = perfect_hash.build(hashes)
        order = np.argsort(perfect_hash.slots(levels, hashes))
        arrays = [shared[c].to_numpy(np.int64)[order].tobytes() for c in ("check", "owner", "n")]
        return pd.DataFrame([[lines["shard"].iloc[0], int(lines["n"].sum()), levels, *arrays]])

    return keys.groupBy("shard").applyInPandas(pack, ARRAYS)


def _probe(refs: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The lines of ``refs`` that the arrays give to another document."""
    if refs.empty or index.empty:
        return refs[["doc_id", "row", "pos"]]
    arrays = index.iloc[0]
    slot = perfect_hash.slots(list(arrays["levels"]), refs["hash"].to_numpy(np.int64).view(np.uint64))
    fingerprints = np.frombuffer(arrays["fingerprints"] + bytes(8), np.int64)  # slot -1 reads the spare last place
    owners = np.frombuffer(arrays["owners"] + bytes(8), np.int64)
    shared = (slot >= 0) & (fingerprints[slot] == refs["check"].to_numpy())
    return refs.loc[shared & (owners[slot] != refs["doc_id"].to_numpy()), ["doc_id", "row", "pos"]]


def drop_shared_lines(
    documents: DataFrame, min_chars: int = 10, documents_per_shard: int = 20_000, lines_per_task: int = 1_000_000
) -> DataFrame:
    """``documents`` (``doc_id``, ``text``, any other columns) with each shared
    line kept only in the document with the smallest ``doc_id`` that holds it.

    Lines are equal if they are so without white space at both ends and with
    A-Z lower-cased. Lines shorter than ``min_chars`` code points stay. The
    columns ``n_lines`` (before) and ``n_dropped`` are added, replacing any of
    those names.

    A null text counts as one empty line and becomes the empty text. Rows
    without a ``doc_id`` neither lose lines nor make others lose them. Rows
    that repeat a ``doc_id`` are one document: each keeps what its id owns.
    An empty table gives an empty table.

    Documents send two hashes for each line to the shard that holds its
    arrays; the lines themselves are not joined. A shard that more than
    ``lines_per_task`` lines ask for is copied to several tasks.
    """
    shards = math.ceil(documents.count() / documents_per_shard) or 1
    refs = _line_refs(documents, min_chars, shards)
    index = cut(_index(refs))
    copies = {r["shard"]: math.ceil(r["lines"] / lines_per_task) for r in index.select("shard", "lines").collect()}
    split = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in (copies or {0: 1}).items() for x in kv]), F.col("shard")), F.lit(1))
    index = index.withColumn("copy", F.explode(F.sequence(F.lit(0), split.cast("int") - 1)))
    refs = refs.withColumn("copy", F.pmod(F.xxhash64("row"), split).cast("int"))
    lost = (
        refs.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
        .applyInPandas(_probe, "doc_id long, row long, pos int")
        .groupBy("doc_id", "row").agg(F.collect_set("pos").alias("lost"))
        .select(F.col("doc_id").alias("lost_doc"), F.col("row").alias("lost_row"), "lost")
    )
    whole = documents.select(F.struct("*").alias("doc"))
    joined = whole.join(
        lost, (F.col("doc.doc_id") == F.col("lost_doc")) & (F.xxhash64("doc.doc_id", "doc.text") == F.col("lost_row")), "left"
    ).select("doc", "lost", split_lines(F.col("doc.text")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    text = F.when(F.col("lost").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    added = joined.select("doc", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                          F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))
    own = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return added.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in own], "n_lines", "n_dropped")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus, how many lines it had and lost, and a
    digest of the text that stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )

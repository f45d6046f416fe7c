"""Find passages of benchmark items inside documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import ALPHANUMERIC, words

FOUND = "n_words long, n_hit long, hits binary, items array<string>"


def _batches(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in lots of about ``max_words`` words, so that what is
    broadcast at once has a bound whatever the size of the benchmark."""
    lot, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        lot.append((row[0], words(row[1], ALPHANUMERIC)))
        size += len(lot[-1][1])
        if size >= max_words:
            yield lot
            lot, size = [], 0
    yield lot


def _frequencies(documents: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                found.update(filter(shared.value.__contains__, words(text, ALPHANUMERIC)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    counts = documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def _index(items: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], window: int) -> dict:
    """Windows by their rarest word: ``{word: {(offset, length): {window: items}}}``.

    Full containment of a window leaves a prefix of one word in the order of
    rarity, so only documents with that word can hold the window.
    """
    index: dict = {}
    for item, text in items:
        size = min(window, len(text))
        for start in range(len(text) - size + 1 if size else 0):
            span = tuple(text[start : start + size])
            at = min(range(size), key=lambda i: (frequency.get(span[i], 0), span[i]))
            index.setdefault(span[at], {}).setdefault((at, size), {}).setdefault(span, set()).add(item)
    return index


def _search(text: list[bytes], index: dict, hits: bytearray) -> set[str]:
    """Mark the words of ``text`` that lie in windows; return their items."""
    found: set = set()
    if index.keys().isdisjoint(text):
        return found
    for i, word in enumerate(text):
        for (offset, size), spans in index.get(word, {}).items():
            start = i - offset
            if start < 0 or start + size > len(text):
                continue
            items = spans.get(tuple(text[start : start + size]))
            if items:
                hits[start : start + size] = b"\1" * size
                found |= items
    return found


def _searcher(index: Broadcast):
    """A column function that adds the finds of one index to earlier ones."""

    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, hits, items in zip(texts, before["hits"], before["items"]):
            text = words(text, ALPHANUMERIC)
            hits = bytearray(len(text) if hits is None else hits)
            found = _search(text, index.value, hits) | set(() if items is None else items)
            n_hit = sum(hits)
            rows.append((len(text), n_hit, bytes(hits) if n_hit else None, sorted(found - {None})))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return F.pandas_udf(search, FOUND)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, words_per_pass: int = 1_000_000
) -> DataFrame:
    """``documents`` (``text``, any other columns) with a column ``found``:
    ``n_words``, ``n_hit`` (words inside a passage), ``hits`` (one byte for
    each word, 1 if hit; null if none is) and ``items`` (sorted ids whose
    passages occur).

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. A null text has no words, so such documents and items match
    nothing. Passages of an item without an id are hit but give no item.
    Repeated documents are searched like any other, repeated items count
    once. A column named ``found`` is replaced.

    Documents are never shuffled. They are read once for the frequencies of
    the benchmark's words and once for the search; benchmarks above
    ``words_per_pass`` words take further passes.
    """
    spark = documents.sparkSession
    documents = documents.withColumn("found", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    plain = documents.select("text")
    for lot in _batches(benchmark, words_per_pass):
        vocabulary = {w for _, text in lot for w in text}
        frequency = _frequencies(plain, vocabulary) if vocabulary else {}
        index = spark.sparkContext.broadcast(_index(lot, frequency, window))

        documents = documents.withColumn("found", _searcher(index)("text", "found"))
    return documents


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus, how much of it repeats benchmark items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )

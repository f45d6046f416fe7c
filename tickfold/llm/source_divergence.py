"""How far the word use of each source departs from the others of its language."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.llm import perfect_hash
from tickfold.llm.words import folding, words
from tickfold.session import cut

# Terms are runs of ASCII letters and anything beyond ASCII.
LETTERS = folding(bytes(b for b in range(128) if not chr(b).isalpha()))
SCALE = 10**9

INDEX = "lang string, shards long, shard long, terms long, levels array<binary>, starts binary, text binary"
COUNTS = "lang string, source string, shard long, slot int, n long"
COMPARED = "source string, part string, item string, value long"


@dataclass
class Shard:
    """The terms of one shard, numbered by a perfect hash and stored in that
    order, so that a term which is not among them is recognised."""

    levels: list[bytes]
    starts: np.ndarray
    text: bytes

    def __post_init__(self) -> None:
        hashed = sum(int(np.unpackbits(np.frombuffer(bits, np.uint8)).sum()) for bits in self.levels)
        # Terms whose 64-bit hash another one has taken come last.
        self.others = {self.term(n): n for n in range(hashed, len(self.starts) - 1)}

    def term(self, slot: int) -> bytes:
        return self.text[self.starts[slot] : self.starts[slot + 1]]

    def slots(self, terms: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """The number of each term, or -1."""
        found = perfect_hash.slots(self.levels, hashes)
        for n, (term, slot) in enumerate(zip(terms, found.tolist())):
            if slot < 0 or self.term(slot) != term:
                found[n] = self.others.get(term, -1)
        return found


class Vocabulary:
    """The broadcast shards of one language, their slots numbered on."""

    def __init__(self, packed: list[tuple]):
        self.shards = packed[0][0]
        self.numbers = np.array([row[1] for row in packed])
        self.parts = [Shard(levels, np.frombuffer(starts, np.int64), text) for _, _, levels, starts, text in packed]
        self.first = np.cumsum([0, *(len(part.starts) - 1 for part in self.parts)])
        self.size = int(self.first[-1])

    def places(self, terms: list[bytes]) -> dict[bytes, int]:
        """The place of each term, or -1."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))
        shard_of = hashes.view(np.int64) % self.shards
        order, found = np.argsort(shard_of, kind="stable"), np.full(len(terms), -1, np.int64)
        starts, ends = (np.searchsorted(shard_of[order], self.numbers, side) for side in ("left", "right"))
        for part, first, start, end in zip(self.parts, self.first, starts, ends):
            chunk = order[start:end]
            slots = part.slots([terms[n] for n in chunk], hashes[chunk])
            found[chunk] = np.where(slots >= 0, slots + first, -1)
        return dict(zip(terms, found.tolist()))

    def split(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and slot of each place."""
        part = np.searchsorted(self.first, places, "right") - 1
        return self.numbers[part], (places - self.first[part]).astype(np.int32)


def _pack(terms: pd.DataFrame) -> pd.DataFrame:
    """One shard's terms as a row of ``INDEX``."""
    hashes = terms["hash"].to_numpy(np.int64).view(np.uint64)
    hashes, first = np.unique(hashes, return_index=True)
    levels = perfect_hash.build(hashes)
    order = np.empty(len(first), np.int64)
    order[perfect_hash.slots(levels, hashes)] = first
    rest = np.setdiff1d(np.arange(len(terms)), first)
    stored = [terms["term"].iloc[n] for n in [*order, *rest]]
    starts = np.cumsum([0, *map(len, stored)], dtype=np.int64)
    row = [*terms[["lang", "shards", "shard"]].iloc[0], len(stored), levels, starts.tobytes(), b"".join(stored)]
    return pd.DataFrame([row])


def frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term`` (binary) of the terms that at least ``min_documents``
    documents of a language hold. Each batch of texts is counted first, so that
    a term which is everywhere is shuffled once a batch."""

    def count(parts):
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                held = Counter()
                for text in texts:
                    held.update(set(words(text, LETTERS)))
                yield pd.DataFrame({"lang": lang, "term": list(held), "n": list(held.values())})

    counted = documents.select("lang", "text").mapInPandas(count, "lang string, term binary, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).drop("n")


def _recount(documents: DataFrame, index: DataFrame, slots_held: int) -> DataFrame:
    """Occurrences of the index's terms by language and source. Terms are
    looked up once for all sources of a language in a batch. Each task adds
    into one dense array for each group, with a place for every term of the
    language, and hands them over whenever they hold ``slots_held`` numbers."""
    packed: dict[str, list[tuple]] = {}
    for row in index.orderBy("lang", "shard").toLocalIterator():
        shard = row["shard"], list(map(bytes, row["levels"])), bytes(row["starts"]), bytes(row["text"])
        packed.setdefault(row["lang"], []).append((row["shards"], *shard))
    shared = documents.sparkSession.sparkContext.broadcast(packed)

    def count(parts):
        ready: dict[str, Vocabulary] = {}
        dense: dict[tuple[str, str], np.ndarray] = {}

        def hand_over():
            for (lang, source), counts in dense.items():
                places = np.flatnonzero(counts)
                shard, slot = ready[lang].split(places)
                yield pd.DataFrame({"lang": lang, "source": source, "shard": shard, "slot": slot, "n": counts[places]})
            dense.clear()

        for part in parts:
            for lang, rows in part.groupby("lang"):
                if lang not in shared.value:
                    continue
                if lang not in ready:
                    ready[lang] = Vocabulary(shared.value[lang])
                vocabulary = ready[lang]
                held = {}
                for source, texts in rows.groupby("source")["text"]:
                    held[source] = Counter()
                    for text in texts:
                        held[source].update(words(text, LETTERS))
                places = vocabulary.places(list(set().union(*held.values())))
                for source, counts in held.items():
                    at = np.fromiter(map(places.__getitem__, counts), np.int64, len(counts))
                    n = np.fromiter(counts.values(), np.int64, len(counts))
                    if (lang, source) not in dense:
                        dense[lang, source] = np.zeros(vocabulary.size, np.int64)
                    dense[lang, source][at[at >= 0]] += n[at >= 0]
                    if sum(map(len, dense.values())) > slots_held:
                        yield from hand_over()
        yield from hand_over()

    counted = documents.select("lang", "source", "text").mapInPandas(count, COUNTS)
    found = cut(counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")))
    shared.destroy()
    return found


def _share(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / totals), three digits at a time so that
    no step leaves 64 bits."""
    share, left = np.zeros(counts.shape, np.int64), counts + 1
    whole, left = left // totals, left % totals
    for _ in range(3):
        left = left * 1000
        share, left = share * 1000 + left // totals, left % totals
    return 1 + whole * SCALE + share


def _compare(top: int):
    def compare(counts: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """One shard's part in the sums of all pairs of sources, and each
        source's ``top`` terms."""
        row = shard.iloc[0]
        sources, totals = list(row["sources"]), np.asarray(row["totals"], np.int64)
        terms = Shard([], np.frombuffer(row["starts"], np.int64), row["text"]) if len(counts) else None
        dense = np.zeros((len(sources), row["terms"]), np.int64)
        place = {source: n for n, source in enumerate(sources)}
        dense[counts["source"].map(place).to_numpy(np.int64), counts["slot"].to_numpy(np.int64)] = counts["n"]
        own = _share(dense, totals[:, None] + row["kept"])
        common = _share(dense.sum(axis=0), totals.sum() + row["kept"])
        out = []
        for n, source in enumerate(sources):
            sums = ((own[n] - own) ** 2 // own).sum(axis=1)
            others = np.arange(len(sources)) != n
            out.append(pd.DataFrame({"source": source, "part": "pair", "item": np.array(sources, object)[others], "value": sums[others]}))
            slots = np.flatnonzero((dense[n] > 0) & (own[n] > common))
            values = (own[n] - common)[slots] ** 2 // common[slots]
            if len(slots) > top:
                least = np.partition(values, len(values) - top)[len(values) - top]
                slots, values = slots[values >= least], values[values >= least]
            best = sorted((-value, terms.term(slot)) for value, slot in zip(values.tolist(), slots.tolist()))[:top]
            out.append(pd.DataFrame({
                "source": source, "part": "term", "item": [term.decode("utf-8", "replace") for _, term in best],
                "value": [-value for value, _ in best],
            }))
        found = pd.concat([part for part in out if len(part)] or out[:1])
        found.insert(0, "lang", row["lang"])
        return found

    return compare


def source_divergence(
    documents: DataFrame, min_documents: int = 3, top: int = 200, terms_per_shard: int = 4096,
    bytes_per_pass: int = 64 * 2**20, slots_held: int = 8_000_000,
) -> DataFrame:
    """Compare how the sources of each language use its frequent terms.

    ``documents`` has ``lang``, ``source`` and ``text``; nulls count as empty
    and other columns are ignored. A language's terms are those that at least
    ``min_documents`` of its documents hold. A group (a source in a language)
    uses a term with share ``p = 1 + floor(10^9 * (n + 1) / (N + V))``, where n
    is how often it occurs there, N the sum of n and V the number of terms.
    Between shares p and q lies ``floor((p - q)^2 / q)``.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row
    for every other source of the language with the sum over all terms; part
    ``term`` has the ``top`` terms that the group uses more than its language
    does. Ranks go by falling value, then by item.

    Groups without terms take part, with equal shares; a language without any
    frequent term has pairs of value 0. An empty table gives no rows. Rows that
    repeat are documents of their own.

    The frequent terms are packed into shards of about ``terms_per_shard``,
    each a perfect hash beside the terms themselves. Shards of at most
    ``bytes_per_pass`` are broadcast at a time, and the corpus is counted once
    for each such lot, so memory does not grow with the vocabulary. The
    comparison holds one shard for all sources of a language; its result has
    all their pairs, so their number is small against that of documents.
    """
    rows = documents.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = cut(frequent_terms(rows, min_documents))
    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / terms_per_shard).alias("shards"))
    dealt = kept.join(shards, "lang").select("lang", "shards", "term", F.xxhash64("term").alias("hash"))
    dealt = dealt.withColumn("shard", F.pmod("hash", "shards"))
    # Dealt anew, or the join by language would leave each to one task.
    index = cut(dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInPandas(_pack, INDEX))
    size = index.agg(F.sum(F.length("text") + F.length("starts") + 2 * F.col("terms"))).first()[0] or 0
    passes = math.ceil(size / bytes_per_pass) or 1
    lot = F.pmod(F.xxhash64("lang", "shard"), F.lit(passes))
    counts = None
    for number in range(passes):
        found = _recount(rows, index.where(lot == number), slots_held)
        counts = found if counts is None else counts.unionByName(found)

    groups = rows.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left"
    )
    listed = F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    sizes = index.groupBy("lang").agg(F.sum("terms").alias("kept"))
    langs = cut(groups.groupBy("lang").agg(listed.alias("groups")).join(sizes, "lang", "left"))

    whole = index.drop("levels", "shards").join(
        langs.select("lang", "kept", F.col("groups.source").alias("sources"), F.col("groups.total").alias("totals")), "lang"
    )
    compared = counts.groupBy("lang", "shard").cogroup(whole.groupBy("lang", "shard")).applyInPandas(
        _compare(top), f"lang string, {COMPARED}"
    )
    compared = cut(compared)
    source = langs.select("lang", F.explode("groups.source").alias("source"), F.col("groups.source").alias("others"))
    nothing = source.select("lang", "source", F.lit("pair").alias("part"), F.explode("others").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = compared.where("part = 'pair'").unionByName(nothing.where("item <> source")).groupBy(
        "lang", "source", "part", "item"
    ).agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of the corpus, how far it lies from every other source
    of its language, and the terms that set it apart."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))

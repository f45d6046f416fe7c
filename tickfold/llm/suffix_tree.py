"""Score texts with a probabilistic suffix tree."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import SPACED, words
from tickfold.session import cut

DEPTH = 3  # short contexts: what the text before a word ends with, up to 3 bytes
STEPS = 4096  # short contexts' log10 probabilities are passed on in such parts
BLOCKS = "block long, shard int, docs binary, held_out binary, sizes binary, tokens binary, words binary, pairs binary, tails binary, counts binary, spread binary, marks binary, seen binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _packed(numbers: np.ndarray, kind: type) -> bytes:
    """Compressed with all first bytes first, since the last ones vary least."""
    numbers = numbers.astype(kind)
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 6)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _tail(word: bytes) -> int:
    """The last bytes of the text up to a word, the last one lowest."""
    return int.from_bytes((b" " + word)[-DEPTH:], "big")


def _blocks(documents: DataFrame, shards: int, texts_per_block: int) -> DataFrame:
    """Texts as numbers of (word, context) pairs, a block at a time.

    For each block one row (shard -1) with its documents and tokens, and for
    each shard a row with the block's own list of words, their short contexts
    (``tails``) and how often its training documents have them. Each of these
    pairs is spread over the words that end so, told apart by 16 more bits
    (``marks``) and with counts of their own (``seen``). The end of a text is
    the empty word.
    """

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = itertools.chain.from_iterable(part.itertuples(index=False, name=None) for part in parts)
        for number in itertools.count():
            numbers: defaultdict = defaultdict(itertools.count().__next__)
            ids, held_out, tokens = [], [], []
            for doc, text, held in itertools.islice(rows, texts_per_block):
                own = words(text, SPACED)
                own.append(b"")
                tokens.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
                ids.append(doc)
                held_out.append(bool(held))
            if not ids:
                return
            sizes = np.array([len(t) for t in tokens])
            known, tokens = list(numbers), np.concatenate(tokens)
            # Words are numbered anew, shard by shard, as the replies will be.
            digest = np.fromiter(map(zlib.crc32, known), np.int64, len(known))
            shard = digest % shards
            # Sorted words take much less room.
            order = np.array(sorted(range(len(known)), key=known.__getitem__))
            order = order[np.argsort(shard[order], kind="stable")]
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            before = (np.fromiter(map(_tail, known), np.int64, len(known)) << 16 | digest >> 16)[tokens]
            before = np.concatenate([[0], before[:-1]])
            before[np.cumsum(sizes) - sizes] = 0
            whole, which = np.unique(place[tokens] << 8 * DEPTH + 16 | before, return_inverse=True)
            seen = np.bincount(which, np.repeat(~np.array(held_out), sizes), len(whole))
            start = np.flatnonzero(np.diff(whole >> 16, prepend=-1))
            pairs, spread, counts = whole[start] >> 16, np.diff(start, append=len(whole)), np.add.reduceat(seen, start)
            start = np.append(start, len(whole))
            key = (TaskContext.get().partitionId() << 32) + number
            out = [(key, -1, np.array(ids, np.int64).tobytes(), np.array(held_out).tobytes(), sizes.tobytes(), _packed(which, np.uint32), *[None] * 7)]
            first = np.searchsorted(pairs >> 8 * DEPTH, np.arange(len(known) + 1))
            bounds = np.flatnonzero(np.diff(shard[order], prepend=-1, append=shards))
            for low, high in itertools.pairwise(bounds):
                own = slice(first[low], first[high])
                parts = slice(start[own.start], start[own.stop])
                out.append((
                    key, int(shard[order[low]]), None, None, None, None, zlib.compress(b"\n".join(known[i] for i in order[low:high]), 6),
                    _packed(np.diff(first[low : high + 1]), np.uint32), _packed(pairs[own] & (1 << 8 * DEPTH) - 1, np.uint32), _packed(counts[own], np.uint32),
                    _packed(spread[own], np.uint32), _packed(whole[parts] & 65535, np.uint16), _packed(seen[parts], np.uint32),
                ))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in BLOCKS.split(", ")])

    return documents.mapInPandas(pack, BLOCKS)


class _Shard:
    """All pairs of one shard's words, from all blocks."""

    def __init__(self, part: pd.DataFrame):
        numbers: defaultdict = defaultdict(itertools.count().__next__)
        word = []
        for own, pairs in zip(part["words"], part["pairs"]):
            own = zlib.decompress(own).split(b"\n")
            word.append(np.repeat(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)), _unpacked(pairs, np.uint32)))
        self.sizes = [len(w) for w in word]
        self.word = np.concatenate(word)
        self.tail = np.concatenate([_unpacked(t, np.uint32) for t in part["tails"]]).astype(np.int64)
        self.counts = np.concatenate([_unpacked(c, np.uint32) for c in part["counts"]]).astype(float)
        self.total = np.bincount(self.word, self.counts)

    def after_words(self, part: pd.DataFrame) -> list[np.ndarray]:
        """For each block, how often each word comes after each whole word."""
        spread = [_unpacked(s, np.uint32) for s in part["spread"]]
        pair = np.repeat(self.word << 8 * DEPTH | self.tail, np.concatenate(spread)) << 16
        _, which = np.unique(pair | np.concatenate([_unpacked(m, np.uint16) for m in part["marks"]]), return_inverse=True)
        seen = np.bincount(which, np.concatenate([_unpacked(s, np.uint32) for s in part["seen"]]))[which]
        return np.split(seen, np.cumsum([s.sum() for s in spread])[:-1])

    def level(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For contexts of ``length`` bytes: the context of each different
        pair, its count, the number of each given pair, and the words."""
        context = self.tail & (1 << 8 * length) - 1
        unique, which = np.unique(self.word << 8 * DEPTH | context, return_inverse=True)
        return unique & (1 << 8 * DEPTH) - 1, np.bincount(which, self.counts), which, unique >> 8 * DEPTH


class SuffixTree:
    """Contexts with the number of tokens and of different words after them."""

    def __init__(self, n_tokens: int, n_words: int, contexts: pd.DataFrame):
        self.n_tokens, self.n_words = n_tokens, n_words
        self.levels = []
        for length in range(1, DEPTH + 1):
            own = contexts[contexts["length"] == length].sort_values("context")
            self.levels.append(tuple(own[c].to_numpy() for c in ("context", "n", "kinds")))

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.1) / (self.n_tokens + 0.1 * (self.n_words + 1))

    def probabilities(self, shard: _Shard) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length of context, the probability of every pair's word
        after the longest context kept up to it, and what this length adds to
        its logarithm for a token that is not counted itself."""
        p = self.base(shard.total)[shard.word]
        for length, (contexts, n, kinds) in enumerate(self.levels, 1):
            tail = shard.tail & (1 << 8 * length) - 1
            at = np.minimum(np.searchsorted(contexts, tail), max(len(contexts) - 1, 0))
            kept = contexts[at] == tail if len(contexts) else np.zeros(len(tail), bool)
            _, count, which, _ = shard.level(length)
            shorter, p = p, p.copy()
            at = at[kept]
            seen, rest = count[which][kept], kinds[at] * shorter[kept]
            p[kept] = (seen + rest) / (n[at] + kinds[at])
            without = shorter.copy()
            without[kept] = (np.maximum(seen - 1, 0) + rest) / np.maximum(n[at] - 1 + kinds[at], 1)
            yield p, np.log(without / shorter)


def _learn(lists: DataFrame, divergence: float) -> SuffixTree:
    """A context stays if what follows it diverges from what follows the next
    shorter one: if it saves more than ``divergence`` nats a token, each token
    being predicted from the others."""

    def count(part: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(part)
        found = [pd.DataFrame({"length": [0], "context": [0], "n": [shard.total.sum()], "kinds": [(shard.total > 0).sum()]})]
        for length in range(1, DEPTH + 1):
            context, n, _, _ = shard.level(length)
            own = pd.DataFrame({"length": length, "context": context, "n": n, "kinds": n > 0})[n > 0]
            found.append(own.groupby(["length", "context"], as_index=False).sum())
        return pd.concat(found)

    sums = "length int, context long, n double, kinds long"
    total = lists.groupBy("shard").applyInPandas(count, sums).groupBy("length", "context").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).toPandas()
    root = total[total["length"] == 0]
    size = int(root["n"].sum()), int(root["kinds"].sum())
    full = lists.sparkSession.sparkContext.broadcast(SuffixTree(*size, total))

    def diverge(part: pd.DataFrame) -> pd.DataFrame:
        shard, found = _Shard(part), []
        for length, (_, gain) in enumerate(full.value.probabilities(shard), 1):
            own = pd.DataFrame({"length": length, "context": shard.tail & (1 << 8 * length) - 1, "gain": shard.counts * gain})
            found.append(own.groupby(["length", "context"], as_index=False).sum())
        return pd.concat(found)

    gains = lists.groupBy("shard").applyInPandas(diverge, "length int, context long, gain double").groupBy("length", "context").agg(F.sum("gain").alias("gain")).toPandas()
    both = total.merge(gains, on=["length", "context"])
    return SuffixTree(*size, both[both["gain"] > divergence * both["n"]])


def score_texts(
    documents: DataFrame, held_out: Column, divergence: float = 0.01, word_weight: float = 1000.0,
    texts_per_block: int = 6000, texts_per_shard: int = 5000,
) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id``, ``text``; others are
    ignored): ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.

    Tokens are the words between white space, A-Z lower-cased, and one end
    for each text. The base is a unigram model over the tokens of documents
    that are not ``held_out``. The score is that of a suffix tree learnt from
    the same documents: each token is predicted from the whole word before it,
    smoothed as if ``word_weight`` more tokens had followed that word as the
    longest ending of up to three bytes that the tree holds predicts. Each
    ending is smoothed with the next shorter one, down to the unigrams.

    A null or empty text has its end only. Repeated rows are learnt and
    scored repeatedly. With no training text both scores are 0.

    Counts cover the whole corpus and stay distributed: blocks of texts send
    their lists of words to shards and get counts and scores back in the same
    order. Words, not contexts, choose the shard, so a frequent context is
    spread over all of them. Only the tree's endings are broadcast, of which
    text has some ten thousand at any size; what follows whole words grows with
    the corpus and stays in the shards. Rows without a ``doc_id`` are left out.
    """
    documents = documents.where("doc_id is not null")
    shards = math.ceil(documents.count() / texts_per_shard) or 1
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    packed = cut(_blocks(source, shards, texts_per_block))
    lists = packed.where("shard >= 0").drop("docs", "held_out", "sizes", "tokens")
    tree = _learn(lists.select("shard", "words", "pairs", "tails", "counts"), divergence)
    shared = documents.sparkSession.sparkContext.broadcast(tree)

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(part)
        for p, _ in shared.value.probabilities(shard):
            pass
        ends = np.cumsum(shard.sizes)[:-1]
        counts, scores = np.split(shard.total[shard.word], ends), np.split(np.log10(p), ends)
        return pd.DataFrame({
            "block": part["block"], "shard": part["shard"],
            "counts": [_packed(c, np.uint32) for c in counts], "scores": [_packed(np.rint(-STEPS * s), np.uint16) for s in scores],
            "spread": part["spread"], "seen": [_packed(s, np.uint32) for s in shard.after_words(part)],
        })

    def finish(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        replies, block = replies.sort_values("shard"), block.iloc[0]
        count, scores, spread, seen = (
            np.concatenate([_unpacked(r, kind) for r in replies[name]])
            for name, kind in (("counts", np.uint32), ("scores", np.uint16), ("spread", np.uint32), ("seen", np.uint32))
        )
        tokens, size = _unpacked(block["tokens"], np.uint32), np.frombuffer(block["sizes"], np.int64)
        first = np.cumsum(size) - size
        seen, tokens = seen[tokens], np.repeat(np.arange(len(count)), spread)[tokens]
        # What follows a word is as frequent as the word.
        before = np.concatenate([[0], count[tokens][:-1]]).astype(float)
        before[first] = 0
        short = 10.0 ** (scores / -STEPS)
        score = np.log10((np.minimum(seen, before) + word_weight * short[tokens]) / (before + word_weight))
        return pd.DataFrame({
            "doc_id": np.frombuffer(block["docs"], np.int64), "held_out": np.frombuffer(block["held_out"], bool), "n_tokens": size,
            "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), first),
            "base_score": np.add.reduceat(np.log10(shared.value.base(count))[tokens], first), "score": np.add.reduceat(score, first),
        })

    replies = lists.groupBy("shard").applyInPandas(answer, "block long, shard int, counts binary, scores binary, spread binary, seen binary")
    texts = packed.where("shard = -1").select("block", "docs", "held_out", "sizes", "tokens")
    scored = texts.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(finish, SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, learnt from nine tenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)

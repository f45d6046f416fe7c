"""Tell the language of a text by character language models."""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\U0010fffe", "\U0010ffff"
DISCOUNT = 0.75
ALPHABET = 1000  # characters that an unseen one shares its probability with
STEP = np.uint64(0x9E3779B97F4A7C15)

RESULT = "lang_pred string, score double, cross_entropy double, accepted boolean"


def character_grams(words: list[str], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For all characters of the words (each between a start and an end sign):
    their place in the word, and hashes of the 1 to ``order`` characters that
    end there."""
    text = "".join(f"{START}{w}{END}" for w in words).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(text, np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
    spread = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(29)
    grams = [spread]
    for _ in range(order - 1):
        longer = spread.copy()
        longer[1:] += grams[-1][:-1] * STEP
        grams.append(longer)
    return place, grams


POOLED_TEXTS = 20  # how many texts of its own weigh as much as those of all languages


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney model of one language. For each order, sorted
    hashes of the seen n-grams with their full probability, and sorted hashes
    of the contexts with the weight they leave to the next lower order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return table[0][at] == keys, table[1][at]

    def log_probabilities(self, place: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
        """Natural log of each character's probability; 0 for start signs."""
        p = np.full(len(place), 1.0 / ALPHABET)
        for m, keys in enumerate(grams):
            fits = np.flatnonzero(place >= max(m, 1))
            lower = p[fits]
            if m:
                seen, weight = self._look_up(self.contexts[m], grams[m - 1][fits - 1])
                lower = np.where(seen, weight * lower, lower)
            else:
                lower = lower * self.contexts[0][1][0]
            seen, full = self._look_up(self.grams[m], keys[fits])
            p[fits] = np.where(seen, full, lower)
        return np.where(place > 0, np.log(p), 0.0)

    @classmethod
    def fit(cls, counts: Counter, order: int) -> CharacterModel:
        words = list(counts)
        weight = np.array([counts[w] for w in words], float)
        place, grams = character_grams(words, order)
        weight = np.repeat(weight, [len(w) + 2 for w in words])
        model = cls([], [])
        p = np.full(len(place), 1.0 / ALPHABET)
        for m in range(order):
            fits = np.flatnonzero(place >= max(m, 1))
            keys, first, which = np.unique(grams[m][fits], return_index=True, return_inverse=True)
            # Lower orders count the different characters before an n-gram,
            # not its occurrences; the highest order and n-grams at the start
            # of a word, which nothing precedes, count occurrences.
            count = np.bincount(which, np.where((m == order - 1) | (place[fits] == m), weight[fits], 0.0))
            if m < order - 1:
                wider = fits[place[fits] > m]
                _, one = np.unique(grams[m + 1][wider], return_index=True)
                np.add.at(count, np.searchsorted(keys, grams[m][wider[one]]), 1.0)
            context = grams[m - 1][fits[first] - 1] if m else np.zeros(len(keys), np.uint64)
            contexts, of = np.unique(context, return_inverse=True)
            total = np.bincount(of, count)
            left = np.bincount(of, np.minimum(count, DISCOUNT)) / total
            full = np.maximum(count - DISCOUNT, 0) / total[of] + left[of] * p[fits[first]]
            p[fits] = full[which]
            model.grams.append((keys, full))
            model.contexts.append((contexts, left))
        return model


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray  # highest cross-entropy that is accepted, for endless texts
    spreads: np.ndarray  # what a text of one character may exceed it by
    order: int

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (rows) in each language."""
        place, grams = character_grams(words, self.order)
        starts = np.flatnonzero(place == 0)
        return np.stack([np.add.reduceat(m.log_probabilities(place, grams), starts) for m in self.models], axis=1)


class _WordMemo(dict):
    """Numbers for words; scores of new words are worked out in one go."""

    def __init__(self, models: LanguageModels):
        self.models, self.new = models, []
        self.scores = np.zeros((0, len(models.languages)))

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def of(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        numbers = [np.fromiter(map(self.__getitem__, t), np.int64, len(t)) for t in texts]
        if self.new:
            self.scores = np.concatenate([self.scores, self.models.word_scores(self.new)])
            self.new = []
        for n in numbers:
            yield self.scores[n].sum(axis=0)


def letter_words(text: str | None) -> list[str]:
    return [w for w in LETTERS.findall((text or "").lower()) if w[0].isalpha() or any(map(str.isalpha, w))]


def _spread(text: Column, chars: int, pieces: int = 20) -> Column:
    """The whole text, or ``pieces`` of it in even distances with about
    ``chars`` characters in all, without the words cut at their ends."""
    size = chars // pieces
    piece = lambda i: F.substring(text, (F.floor(i * (F.length(text) - size) / (pieces - 1)) + 1).cast("int"), F.lit(size))
    whole_words = lambda i: F.regexp_replace(piece(i), r"^\S*\s|\s\S*$", "")
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), whole_words), " "))


def train(labelled: DataFrame, texts_per_language: int = 2000, chars_per_text: int = 20_000, order: int = 5) -> LanguageModels:
    """Learn from ``labelled`` (``text``, ``lang``); rows with a null are left
    out.

    The models are fitted on a bounded sample: of each language, about
    ``texts_per_language`` different texts, chosen by their hash, and of each
    of those at most ``chars_per_text`` characters from all over it. One text in five only calibrates
    the rejection: a text is rejected if its cross-entropy is at least twice
    what these texts have and well above their highest, with more room for
    shorter texts. The fewer of them a language has, the more its limit leans
    on those of all languages together.

    Each language is fitted in a task of its own; only finished models reach
    the driver. Without a labelled text that has a letter no language is learnt.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    share = F.least(F.lit(1.0), texts_per_language / F.approx_count_distinct("hash"))
    cuts = rows.groupBy("lang").agg(((share * 2 - 1) * 2.0**63).alias("cut"))  # hashes are spread evenly
    chosen = (
        rows.join(F.broadcast(cuts), "lang").where("hash <= cut").dropDuplicates(["lang", "hash"])
        .select("lang", "hash", _spread(F.col("text"), chars_per_text).alias("text"))
    )

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        """One language's model, and of the texts that calibrate it the sizes,
        cross-entropies and how far these are from their middle."""
        lang, counts, held = texts["lang"].iloc[0], Counter(), []
        for text, hash_ in zip(texts["text"], texts["hash"]):
            words = letter_words(text)
            if hash_ % 5:
                counts.update(words)
            elif words:
                held.append(words)
        if not counts:
            return pd.DataFrame([[lang, None, None]], columns=["lang", "model", "calibration"])
        model, calibration = CharacterModel.fit(counts, order), np.zeros((3, 0))
        if held:
            sizes = np.array([sum(map(len, t)) + len(t) for t in held], float)
            memo = _WordMemo(LanguageModels([lang], [model], np.zeros(1), np.zeros(1), order))
            entropy = -np.array([s[0] for s in memo.of(held)]) / sizes
            calibration = np.stack([sizes, entropy, entropy - np.median(entropy)])
        return pd.DataFrame([[lang, pickle.dumps(model), calibration.tobytes()]], columns=["lang", "model", "calibration"])

    learnt = chosen.groupBy("lang").applyInPandas(fit, "lang string, model binary, calibration binary")
    parts = sorted(learnt.where("model is not null").collect(), key=lambda r: r["lang"])
    fitted = [pickle.loads(r["model"]) for r in parts]
    calibration = [np.frombuffer(r["calibration"]).reshape(3, -1) for r in parts]
    # Without any text to calibrate by, a text must do clearly better than an even guess.
    models = LanguageModels([r["lang"] for r in parts], fitted, np.full(len(parts), 0.75 * np.log(ALPHABET)), np.zeros(len(parts)), order)
    pooled = np.concatenate([np.zeros((3, 0)), *calibration], axis=1)
    for i, own in enumerate(calibration):
        if pooled.shape[1]:
            weight = own.shape[1] / (own.shape[1] + POOLED_TEXTS)
            limits = np.array([_limit(*texts) if texts.shape[1] else (0.0, 0.0) for texts in (own, pooled)])
            models.limits[i], models.spreads[i] = weight * limits[0] + (1 - weight) * limits[1]
    return models


def _limit(sizes: np.ndarray, entropy: np.ndarray, off: np.ndarray) -> tuple[float, float]:
    """Highest accepted cross-entropy of an endless text, and how much a text
    of one character may exceed it."""
    middle = np.median(entropy)
    highest = middle + max(1.5 * off[sizes >= np.median(sizes)].max(), middle)
    return highest, 1.5 * np.max(np.abs(off) * np.sqrt(sizes))


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` (``text``, any other columns) with a column ``language``:
    ``lang_pred``, the language in which the whole text has the lowest
    cross-entropy per character (ties: the first by name); ``score``, its
    probability among the learnt languages; ``cross_entropy``; and
    ``accepted``, false where the text looks like none of them.

    A null text or one without a letter is ``und`` with score 0 and is not
    accepted. If no language was learnt, the others are ``und`` with score 0
    too, but accepted, since nothing speaks against them. A column named ``language`` is replaced.

    The models are a few MB for each language whatever the corpus, since
    their sample is bounded, and are broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        memo = _WordMemo(models)
        for part in parts:
            out = []
            for at in range(0, len(part), 200):
                if len(memo) > 500_000:
                    memo = _WordMemo(models)
                texts = [letter_words(t) for t in part.iloc[at : at + 200]]
                totals = memo.of(texts) if models.languages else texts
                for text, total in zip(texts, totals):
                    if not text or not models.languages:
                        out.append(("und", 0.0, None, bool(text)))
                        continue
                    size = sum(map(len, text)) + len(text)
                    best = int(np.argmax(total))
                    entropy = -total[best] / size
                    limit = models.limits[best] + models.spreads[best] / np.sqrt(size)
                    score = 1.0 / np.exp(np.maximum(total - total[best], -700)).sum()
                    out.append((models.languages[best], score, entropy, bool(entropy <= limit)))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "cross_entropy", "accepted"])

    judge.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return documents.withColumn("language", F.pandas_udf(judge, RESULT)("text"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    models = train(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score",
        "language.cross_entropy", "language.accepted",
    )

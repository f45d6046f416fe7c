"""License notices in texts, with or without misspellings."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickfold.llm.words import ALPHANUMERIC, words

# Phrases that name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further names, and opening sentences of licenses that do not name themselves.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general": "gpl",
}

FOUND = (
    "n_words long, notices array<struct<label: string, notice: string, first_word: long, last_word: long, "
    "edits: int, text: string>>"
)
FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([
        ("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("edits", pa.int32()), ("text", pa.string()),
    ]))),
])


class NoticeSearch:
    """Finds notices with at most one edit per ``chars_per_edit`` characters.

    A notice that may have k edits is split into k + 1 pieces. Edits can't spoil
    them all, so one piece stands unchanged in every place worth a look. One
    pass over the text finds all pieces of all notices; only around them is the
    text compared letter by letter.
    """

    def __init__(self, notices: dict[str, str], chars_per_edit: int):
        self.notices, self.edits, self.patterns = list(notices.items()), [], []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            edits = len(notice) // chars_per_edit
            cuts = [len(notice) * n // (edits + 1) for n in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[start:end], []).append((number, start))
            self.edits.append(edits)
            self.patterns.append(regex.compile(f"(?e)(?<= )(?:{regex.escape(notice)}){{e<={edits}}}(?= )"))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        if seeds:
            self.seeds.make_automaton()

    def places(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``start, end, notice number, edits`` of each notice in words parted
        and enclosed by single spaces. Every place without edits counts; those
        with edits do not overlap one of the same notice."""
        starts: dict[int, list[int]] = {}
        for end, (size, uses) in self.seeds.iter(text) if self.notices else ():
            for number, offset in uses:
                starts.setdefault(number, []).append(end + 1 - size - offset)
        for number, found in starts.items():
            notice, edits = self.notices[number][0], self.edits[number]
            found = sorted(set(found))
            exact = [at for at in found if at > 0 and text.startswith(f" {notice} ", at - 1)]
            yield from ((at, at + len(notice), number, 0) for at in exact)
            if edits:
                for low, high in self._around(found, exact, len(notice), edits):
                    for match in self.patterns[number].finditer(text, max(0, low), min(len(text), high)):
                        yield match.start(), match.end(), number, sum(match.fuzzy_counts)

    @staticmethod
    def _around(found: list[int], exact: list[int], size: int, edits: int) -> Iterator[tuple[int, int]]:
        """Where a notice with edits may lie: near the places that its pieces
        point to, but not within one that needs no edit."""
        taken, low, high = iter([*exact, None]), None, None
        following = next(taken)
        for at in [*found, None]:
            if low is not None and (at is None or at - edits > high):
                while following is not None and following < high:
                    if low < following:
                        yield low, following
                    low, following = max(low, following + size), next(taken)
                if low < high:
                    yield low, high
                low = None
            if at is not None:
                low = at - edits - 1 if low is None else low
                high = at + size + 2 * edits + 1

    def describe(self, text: str | None) -> dict:
        """The number of words and all notices of a text, in order."""
        found = words(text, ALPHANUMERIC)
        joined = f" {b' '.join(found).decode('utf-8', 'surrogatepass')} "
        notices, word, counted = [], 0, 1
        for start, end, number, edits in sorted(self.places(joined)):
            word += joined.count(" ", counted, start)
            counted = start
            notice, label = self.notices[number]
            match = joined[start:end]
            notices.append({
                "label": label, "notice": notice, "first_word": word, "last_word": word + match.count(" "),
                "edits": edits, "text": match,
            })
        return {"n_words": len(found), "notices": notices}


def license_notices(text: Column | str, notices: dict[str, str] = NOTICES, chars_per_edit: int = 12) -> Column:
    """``n_words`` and ``notices`` of each text: their ``label``, the ``notice``
    as listed, ``first_word`` and ``last_word`` (from 0), the ``edits`` between
    the two and the ``text`` found.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z
    lower-cased; what stands between them is ignored. Listed notices must be
    written so. Names shorter than ``chars_per_edit`` allow no edit. A null or
    empty text has no words and no notices; each row is looked at by itself.
    """
    ready: list[NoticeSearch] = []  # built once by each Python worker

    @arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(NoticeSearch(notices, chars_per_edit))
        return pa.array([ready[0].describe(text.as_py()) for text in texts], FOUND_TYPE)

    return find(text)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: where it names one of four licenses by their
    usual phrases, and the labels of all license notices that it holds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", license_notices("text").alias("found"))
    named = F.filter("found.notices", lambda n: (n["edits"] == 0) & n["notice"].isin(list(PHRASES)))
    places = found.select("doc_id", "found", named.alias("named"))

    def labels(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{notices}.label"))), ",")

    likeness = F.transform("found.notices", lambda n: 1 - n["edits"] / F.length(n["notice"]))
    return places.select(
        "doc_id", "found.n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        labels("named").alias("base_labels"), labels("found.notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )

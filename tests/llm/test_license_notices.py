import random
import re

import pytest
from pyspark.sql import functions as F

from tickfold.llm.license_notices import NOTICES, PHRASES, NoticeSearch, license_notices, license_scan


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_places(text):
    """Every place of every phrase, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted(
        (at, phrase) for phrase in PHRASES for at in range(len(words))
        if words[at : at + phrase.count(" ") + 1] == phrase.split()
    )


def test_every_plain_phrase_is_found():
    rng = random.Random(1)
    parts = [*" ".join(PHRASES).split(), "É", "cc", "by", "licens", "x2"]
    search = NoticeSearch(NOTICES, 12)
    for _ in range(400):
        text = "".join(rng.choice(parts).title() + rng.choice([" ", "-", ".\n", " (", "_"]) for _ in range(60))
        found = search.describe(text)
        exact = sorted((n["first_word"], n["notice"]) for n in found["notices"] if n["edits"] == 0 and n["notice"] in PHRASES)
        assert (found["n_words"], exact) == plain_places(text)


def test_misspelt_notices_are_found_within_their_edits():
    rng = random.Random(2)
    search = NoticeSearch(NOTICES, 12)
    for notice, label in NOTICES.items():
        for _ in range(40):
            letters = list(notice)
            for _ in range(rng.randint(0, len(notice) // 12)):
                at = rng.choice([i for i, c in enumerate(letters) if c != " "])
                letters[at] = rng.choice(["", "q", letters[at] + "q"])
            changed = "".join(letters)
            if changed.split() != changed.split(" ") or edit_distance(changed, notice) > len(notice) // 12:
                continue
            found = search.describe(f"some words {changed} and more")["notices"]
            mine = [n for n in found if n["notice"] == notice]
            assert mine and mine[0]["label"] == label, changed
            assert all(edit_distance(n["text"], n["notice"]) <= n["edits"] <= len(n["notice"]) // 12 for n in found)


def test_spans_of_a_long_text():
    text = "word " * 50_000 + "GNU Genral Public-License; " + "Apache License " * 3000 + "apache licence"
    found = NoticeSearch(NOTICES, 12).describe(text)["notices"]
    assert [found[0][k] for k in ("label", "first_word", "last_word", "edits", "text")] == ["gpl", 50_000, 50_003, 1, "gnu genral public license"]
    assert [n["first_word"] for n in found[1:]] == [50_004 + 2 * i for i in range(3001)]
    assert found[-1]["edits"] == 1 and found[-2]["edits"] == 0


@pytest.mark.parametrize("near", ["emit license", "the license", "general public", "apache helicopters", "cc bye"])
def test_other_words_are_left_alone(near):
    assert NoticeSearch(NOTICES, 12).describe(f"see {near} here")["notices"] == []


def test_scan_of_a_table(spark, scratch):
    rows = [
        (1, "MIT License. CC BY-NC, mit license"), (2, None), (3, ""), (4, "under the Apche License"), (5, "--- \n"), (5, "cc by"), (None, "cc by")
    ]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, found string").write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in license_scan(spark, scratch).collect()]
    none = (0, 0, None, None, "", "", 0.0)
    assert sorted(got, key=str) == sorted([
        (1, 7, 3, 0, 5, "cc-by,mit", "cc-by,mit", 1.0), (2, *none), (3, *none), (5, *none),
        (4, 4, 0, None, None, "", "apache", pytest.approx(1 - 1 / 14)),
        (5, 2, 1, 0, 0, "cc-by", "cc-by", 1.0), (None, 2, 1, 0, 0, "cc-by", "cc-by", 1.0),
    ], key=str)
    table = spark.createDataFrame([("free of cost",)], "text string")
    own = table.select(license_notices("text", {"free of charge": "free"}, 2).alias("found")).select(F.inline("found.notices"))
    assert [(r.label, r.text) for r in own.collect()] == [("free", "free of cost")]
    assert table.limit(0).select(license_notices("text")).count() == 0

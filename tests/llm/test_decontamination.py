import random
import re

import pytest

from tickfold.llm.decontamination import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    own = split(text)
    hit, found = set(), set()
    for item, passage in items:
        passage = split(passage)
        size = min(window, len(passage))
        spans = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in spans:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(str(x) for x in found - {None})


@pytest.mark.parametrize("words_per_pass", [1_000_000, 40])
def test_matches_brute_force(spark, words_per_pass):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "É", "Straße", "a1", "x", "rare%d" % rng.randint(0, 20)])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(15)] + [(3, "again the same id"), (90, None), (91, "?!"), (None, "no id here")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(120)]
    docs += [(i + 500, text(5) + (p or "") + text(5)) for i, p in items if i is not None]
    docs += [(900, None), (901, ""), (902, "the " * 50_000), (903, "so, no id here."), (903, "so, no id here.")]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), 4, words_per_pass,
    )
    got = sorted((r["doc_id"], r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) for r in found.collect())
    assert got == sorted((i, *expected(t, items, 4)) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", 5)], "doc_id long, text string, found int")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    clean = find_benchmark_passages(docs, items.limit(0)).collect()
    assert [(r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) for r in clean] == [(2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickfold.llm import source_divergence as sd


def expected(rows, top):
    """The definition, group by group in plain Python."""
    rows = [[x or "" for x in row] for row in rows]
    held, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        held[lang].update(set(terms))
        used[lang, source].update(terms)
        used[lang, None].update(terms)
    out = []
    for lang, source in used:
        if source is None:
            continue
        kept = [term for term, n in held[lang].items() if n >= 3]

        def shares(other):
            counts = used[lang, other]
            total = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in kept}

        own, common = shares(source), shares(None)
        pairs = []
        for name, other in used:
            if name == lang and other not in (None, source):
                theirs = shares(other)
                pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other.encode()))
        terms = [(-((own[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if used[lang, source][t] and own[t] > common[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    terms = [*"abcdefghij", "É", "ß", "中文", "don", "ÀB", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12))]
    rows = []
    for _ in range(260):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", "É", None])
        start = rng.randint(0, 100)
        text = "".join(rng.choice(terms[start : start + 60]) + rng.choice([" ", "7", "\n", "'", "_", "\x00"]) for _ in range(rng.randint(0, 60)))
        rows.append((lang, source, text.title() if rng.random() < 0.3 else text))
    rows += [("en", "s4", None), ("en", "s5", "12 34"), ("xx", "s1", "once only"), ("xx", "s2", "twice"), ("yy", "s1", "alone")]
    return rows + [("en", "s2", "a long text " * 40_000)] + rows[:5]


@pytest.mark.parametrize("sizes", [{}, {"top": 7, "terms_per_shard": 30, "bytes_per_pass": 1500, "slots_held": 50}])
def test_matches_the_definition(spark, sizes):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, shard int").repartition(3)
    got = sorted(tuple(r) for r in sd.source_divergence(table, **sizes).collect())
    assert got == expected(rows, sizes.get("top", 200))


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_terms_with_equal_hashes_keep_their_own_slots():
    import pandas as pd

    table = pd.DataFrame({"lang": "en", "shards": 1, "shard": 0, "term": [b"one", b"two", b"three"], "hash": [5, 5, 9]})
    row = sd._pack(table).iloc[0]
    shard = sd.Shard(row[4], np.frombuffer(row[5], np.int64), row[6])
    found = shard.slots([b"one", b"two", b"three", b"four"], np.array([5, 5, 9, 5], np.uint64))
    assert sorted(found[:3]) == [0, 1, 2] and found[3] == -1


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 1, 10**14, 3 * 10**14])
    total = int(counts.sum()) + 4
    assert sd._share(counts, total).tolist() == [1 + 10**9 * (int(n) + 1) // total for n in counts]

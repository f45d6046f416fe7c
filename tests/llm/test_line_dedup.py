import random
from collections import defaultdict

import numpy as np

from tickfold.llm import perfect_hash
from tickfold.llm.line_dedup import drop_shared_lines

SPACE = " \t\n\x0b\f\r"


def ascii_lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def expected(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = ascii_lower(line.strip(SPACE))
            if len(key) >= 10:
                holders[key].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(holders.get(ascii_lower(x.strip(SPACE)), {i})) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    slots = perfect_hash.slots(perfect_hash.build(keys), keys)
    assert sorted(slots) == list(range(5000))
    assert perfect_hash.build(keys[:0]) == []
    assert list(perfect_hash.slots([], keys[:2])) == [-1, -1]


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = ["Shared line number %d" % i for i in range(30)] + ["short", "", "  ", "É" * 10, "é" * 10, "ten chars!"]
    rows = [
        (i, "\n".join(rng.choice([" %s\t", "%s"]) % rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randint(0, 12))))
        for i in range(200)
    ]
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "an own line\r\nanother own line " * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for per_task in (1_000_000, 50):
        got = drop_shared_lines(docs, documents_per_shard=60, lines_per_task=per_task).collect()
        assert sorted(tuple(r) for r in got) == expected(rows)


def test_odd_rows(spark):
    line = "a line that is shared"
    docs = spark.createDataFrame(
        [(1, line, "a", 0), (1, line, "b", 0), (None, line, "c", 0), (2, line + "\nrest", None, None)],
        "doc_id long, text string, lost string, n_lines int",
    )
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "lost", "n_lines", "n_dropped"]
    assert sorted(got.collect(), key=str) == sorted(
        [(1, line, "a", 1, 0), (1, line, "b", 1, 0), (None, line, "c", 1, 0), (2, "rest", None, 2, 1)], key=str
    )
    assert drop_shared_lines(docs.limit(0)).count() == 0

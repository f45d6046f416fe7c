import random

import pytest
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components, with_group_total
from tickfold.llm.near_duplicates import near_duplicates, prefix_length


def sets(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, threshold=0.8):
    own = {i: sets(t) for i, t in rows}
    links = {i: {j for j in own if j != i and own[i] and len(own[i] & own[j]) >= threshold * len(own[i] | own[j])} for i in own}
    out = []
    for i in own:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((i, min(seen), len(links[i])))
    return sorted(out)


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    rows = chain + [(5, 5), (3, 9), (9, 3), (9, 11)] + [(200, 200 + i) for i in range(1, 50)]
    rng.shuffle(rows)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {9: 3, 11: 3} | {200 + i: 200 for i in range(1, 50)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_totals_of_groups_in_parts(spark):
    rows = [(1, i % 40) for i in range(200)] + [(2, 7), (None, 3)]
    got = with_group_total(spark.createDataFrame(rows, "a long, b long"), "a", "b", F.count, F.sum, 9).collect()
    assert sorted((r.a, r.b, r.total) for r in got) == sorted((a, b, 200 if a == 1 else 1) for a, b in rows if a)


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(0.8, 16, 8, 0.999) == 4
    assert prefix_length(0.95, 16, 8, 0.999) == 8
    assert prefix_length(0.1, 2, 8, 0.999) == 1


@pytest.mark.parametrize("block, held", [(256, 5000), (7, 3)])
def test_matches_brute_force(spark, monkeypatch, block, held):
    monkeypatch.setattr("tickfold.llm.near_duplicates.HELD_TEXTS", held)
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randint(0, 400)
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), rng.choice([" ", ", ", "\n"]).join(copy)))
    rows += [(1000, None), (1001, ""), (1002, "?!"), (1003, "too short"), (1004, "Too SHORT."), (1005, "same word " * 20_000)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=block)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "one text", "x"), (1, "one text", "y"), (None, "one text", None), (2, "one text", "z")], "doc_id long, text string, content string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 1, 1), (2, 1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near, other = text.replace("w59", "x"), "quite another text of six words"
    rows = [(1, text)] * 5 + [(2, near)] * 3 + [(3, near), (3, other), (3, near), (4, other), (5, "?!"), (5, "?!")]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    with_near = {1: (1, 2), 2: (1, 2), 3: (1, 2), 4: (4, 0), 5: (5, 0)}
    with_other = {1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (3, 1), 5: (5, 0)}
    assert got in (with_near, with_other)

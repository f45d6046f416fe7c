import random

import pytest

from tickfold.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>"


def expected(rows, anchors):
    def ranked(found):
        return sorted(found, key=lambda pair: (-pair[1], pair[0]))

    out = []
    for anchor, label, vector in anchors:
        scores = [(i, other, sum(a * b for a, b in zip(vector, v))) for i, other, v in rows if i != anchor]
        for positive, near in ranked([(i, s) for i, other, s in scores if other == label])[:5]:
            hard = [(i, s) for i, other, s in scores if other != label and 50 * near <= 100 * s <= 95 * near]
            out += [(anchor, positive, rank, i, near, s) for rank, (i, s) in enumerate(ranked(hard)[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"vectors_per_block": 60, "anchors_per_block": 7, "centres": 3, "sample": 50}])
def test_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    middles = [[rng.randint(-90, 90) for _ in range(7)] for _ in range(5)]
    rows = [(i, rng.randint(0, 3), [c + rng.randint(-40, 40) for c in rng.choice(middles)]) for i in range(300)]
    # many equal vectors, zeros, a label of its own, a short and an empty vector, huge numbers
    rows += [(1000 + i, i % 3, middles[0]) for i in range(90)] + [(2000, 1, [0] * 7), (2001, 99, middles[1])]
    rows += [(2002, 2, [50, 50]), (2003, 0, []), (2004, 1, [10**7] * 7), (2005, 0, [9 * 10**6] * 7)]
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] > 2000]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA), **sizes)
    want = expected(rows, anchors)
    assert len(want) > 300 and sorted(tuple(r) for r in got.collect()) == want


def test_odd_tables(spark):
    rows = [(1, 0, [10]), (2, 0, [10]), (3, 1, [9]), (3, 1, [9]), (3, 2, [8]), (4, 1, None), (5, None, [9]), (None, 1, [9]), (6, 1, [5]), (7, 1, [4])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", window string")
    got = hard_negatives(table, table.where("vec_id in (1, 2, 4, 5) or vec_id is null"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2, 1, 3, 100, 90), (1, 2, 2, 6, 100, 50), (2, 1, 1, 3, 100, 90), (2, 1, 2, 6, 100, 50)
    ]
    assert hard_negatives(table.limit(0), table).count() == 0 and hard_negatives(table, table.limit(0)).count() == 0

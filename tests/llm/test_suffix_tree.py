import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tickfold.llm.suffix_tree import score_texts


def corpus():
    """Texts in two made-up languages; a word's ending tells the language."""
    rng = random.Random(3)
    syllables = ["ka", "to", "ri", "mu", "se", "én"], ["pf", "sch", "un", "gel", "och"]
    word = lambda own: "".join(rng.choices(own, k=rng.randint(1, 3)))
    rows = []
    for i in range(600):
        own = syllables[rng.random() < 0.3]
        rows.append((i, " ".join(word(own) for _ in range(rng.randint(1, 60))), i % 10 == 0))
    return rows + [(1000, None, False), (1001, "", True), (1002, " \n\t ", False), (1003, "Ka KA  ka\x0bto", True), (1004, "x" * 50_000 + " y", True), (1004, "y", False)]


def test_base_matches_brute_force_and_tree_beats_it(spark):
    rows = corpus()
    fold = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    tokens = [(i, [*[w for w in fold(t).translate(dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")).split(" ") if w], ""], h) for i, t, h in rows]
    counts = Counter(w for _, own, held in tokens for w in own if not held)
    total, kinds = sum(counts.values()), len(counts)
    base = lambda own: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(5)
    got = sorted(score_texts(docs, F.col("held"), texts_per_block=50, texts_per_shard=100).collect(), key=lambda r: (r["doc_id"], r["n_tokens"], r["held_out"]))
    for row, (i, own, held) in zip(got, sorted(tokens, key=lambda x: (x[0], len(x[1]), x[2])), strict=True):
        assert (row["doc_id"], row["held_out"], row["n_tokens"], row["train_tokens"]) == (i, held, len(own), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        assert math.isclose(row["base_score"], base(own), rel_tol=1e-9)
        assert row["score"] < 0
    held = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_empty_and_untrained(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = score_texts(docs, F.lit(True)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and row["score"] == row["base_score"] == 0
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_words_are_predicted_from_the_whole_word_before(spark):
    rows = corpus()
    after = Counter()
    for _, text, held in rows:
        own = (text or "").lower().split() + [""]
        after.update(zip(own, own[1:]) if not held else ())
    follows = Counter()
    for (one, _), n in after.items():
        follows[one] += n
    share = lambda one, other: math.log10(after[one, other] / follows[one])
    pairs = [p for p in sorted(after) if p[1] and after[p[0], ""] and after[p[1], ""]][:300]
    asked = [(10_000 + 2 * i + j, text, True) for i, (a, b) in enumerate(pairs) for j, text in enumerate((f"{a} {b}", a))]
    docs = spark.createDataFrame(rows + asked + [(None, "left out", False)], "doc_id long, text string, held boolean").repartition(4)
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("held"), word_weight=1e-9, texts_per_block=70, texts_per_shard=90).collect()}
    assert None not in got and len(pairs) > 50
    for i, (a, b) in enumerate(pairs):
        # The first word has no word before it and costs the same in both texts.
        assert math.isclose(got[10_000 + 2 * i] - got[10_001 + 2 * i], share(a, b) + share(b, "") - share(a, ""), abs_tol=1e-6)

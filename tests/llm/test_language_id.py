import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfold.llm.language_id import ALPHABET, END, CharacterModel, character_grams, identify, train

# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "en", "er", "ung"], "cc": ["ção", "lh", "os", "ri"]}


def text(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    rows = [(text(lang, rng.randint(1, 60), rng), lang) for lang in SYLLABLES for _ in range(200)]
    return train(spark.createDataFrame(rows + [(None, "aa"), ("kato", None), ("123", "dd")], "text string, lang string"))


def test_probabilities_sum_to_one():
    model = CharacterModel.fit(Counter({"abba": 3, "ab": 2, "b": 1}), 3)
    for before in ("", "a", "ab", "bb", "x"):
        total = 0.0
        for last, characters in (("a", 1), ("b", 1), (END, 1), ("?", ALPHABET - 3)):  # all unseen ones are alike
            place, grams = character_grams([before + last], 3)
            total += characters * np.exp(model.log_probabilities(place, grams)[1 + len(before)])
        assert np.isclose(total, 1.0)


def test_held_out_accuracy(spark, models):
    rng = random.Random(2)
    rows = [(lang, text(lang, rng.randint(3, 80), rng)) for lang in SYLLABLES for _ in range(100)]
    got = identify(spark.createDataFrame(rows, "truth string, text string"), models)
    right, kept = got.select(F.avg((F.col("truth") == F.col("language.lang_pred")).cast("int")), F.avg(F.col("language.accepted").cast("int"))).first()
    assert right >= 0.99 and kept == 1.0


def test_odd_texts(spark, models):
    rows = [(1, None), (2, ""), (3, "12 ?! ²"), (4, "zqxw jjvk wwqz " * 30), (5, "kato rimu " * 50_000), (5, "KATO")]
    docs = spark.createDataFrame(rows, "language int, text string")
    got = [(r["language"]["lang_pred"], r["language"]["accepted"]) for r in identify(docs, models).collect()]
    assert got[:3] == [("und", False)] * 3
    assert not got[3][1] and got[4:] == [("aa", True)] * 2
    assert all(0 <= r["language"]["score"] <= 1 for r in identify(docs, models).collect())
    assert identify(docs.limit(0), models).count() == 0


@pytest.mark.parametrize("others", [200, 0])
def test_a_rare_label_does_not_accept_everything(spark, others):
    rng = random.Random(4)
    rows = [(text(lang, 40, rng), lang) for lang in ("aa", "bb") for _ in range(others)] + [(text("cc", 40, rng), "cc") for _ in range(3)]
    models = train(spark.createDataFrame(rows, "text string, lang string"))
    unlabelled = " ".join("".join(rng.choices("абвгдежзиклмн", k=5)) for _ in range(60))  # made up, in a script of no label
    docs = spark.createDataFrame([(1, unlabelled), (2, text("cc", 40, rng))], "doc_id long, text string")
    assert [r["language"]["accepted"] for r in identify(docs, models).orderBy("doc_id").collect()] == [False, True]


def test_learns_from_whole_texts_and_despite_copies(spark):
    """Made-up texts: the letters of the second half occur nowhere else, and
    most rows are copies of one text."""
    rng = random.Random(6)
    late = lambda: " ".join("".join(rng.choices("абвг", k=4)) for _ in range(5000))
    rows = [(text("aa", 5000, rng) + " " + late(), "aa") for _ in range(20)] + [("kato rimu", "aa")] * 5000
    models = train(spark.createDataFrame(rows + [(text("bb", 50, rng), "bb") for _ in range(20)], "text string, lang string"), 100)
    (got,) = identify(spark.createDataFrame([(late(),)], "text string"), models).collect()
    assert got["language"]["lang_pred"] == "aa" and got["language"]["cross_entropy"] < 2


@pytest.mark.parametrize("labelled", [[], [("12 ?!", "aa"), (None, "aa"), ("kato", None)]])
def test_without_labelled_texts_nothing_is_rejected_but_texts_without_letters(spark, labelled):
    models = train(spark.createDataFrame(labelled, "text string, lang string"))
    docs = spark.createDataFrame([(1, "kato rimu"), (2, "12"), (3, None)], "doc_id long, text string")
    got = [tuple(r["language"]) for r in identify(docs, models).orderBy("doc_id").collect()]
    assert got == [("und", 0.0, None, True), ("und", 0.0, None, False), ("und", 0.0, None, False)]

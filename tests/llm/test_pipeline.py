import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, spark):
    """A made-up corpus with one document for each thing a stage removes."""
    rng = random.Random(1)
    text = lambda n, letters="etaoinshr": " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))
    benchmark = text(20)
    long = text(200)
    rows = [(i, text(80), "en", "s", 0) for i in range(120)]
    rows += [
        (200, "12 34", "en", "s", 0),
        (201, long, None, "s", 0), (202, long.replace(long.split()[50], "changed", 1), "en", None, 0),
        (203, text(60) + " " + benchmark + " " + text(60), "en", "s", 0),
        (204, text(50) + "\na line that two documents share", "en", "s", 0),
        (205, text(50) + "\nA line that two documents share ", "en", "s", None), (206, None, None, None, None),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_each_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, corpus).cache()
        assert left.columns == docs.columns
        gone.append({r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in left.select("doc_id").collect()})
        docs = left
    assert gone == [{200, 206}, set(), {202}, {203}]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert "\n" in texts[204] and "\n" not in texts[205]


def test_run(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert len(rows) == 123 and all(r["token_ids"] for r in rows)


def test_one_of_equal_texts_without_words_stays(spark):
    """Made-up copies: line dedup leaves all but the first of them empty."""
    text = "a line of some length\nand another one below it"
    rows = [(i, text, "en", "s", 0) for i in range(1, 30)] + [(40, "?!", "en", "s", 0), (41, "?!", None, None, None), (42, "...", "en", "s", 0), (43, None, "en", "s", 0), (44, "é", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = corpus_pipeline.drop_shared_lines(spark, docs, "")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 40, 42, 44]


def test_odd_tables(spark, tmp_path):
    """Made-up rows: no labels, null and repeated ids, a very long text, and
    columns named like those that the stages work with. Of the copies of 1 the
    first stays, without its lines."""
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n))
    twice, long = text(70), text(60_000)
    rows = [(1, twice), (1, twice), (2, twice), (None, text(50)), (None, text(50)), (3, long), (4, ""), (5, None), (6, text(40)), (6, text(40))]
    names = "n_lines", "n_dropped", "language", "found", "content", "cluster", "doc"
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(*r, None, None, None, *names) for r in rows], schema)
    spark.createDataFrame([(None, None), (7, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table, ids in ((docs, {None, 1, 2, 3, 6}), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path)).cache()
            assert table.columns == docs.columns
            assert all(tuple(r[n] for n in names) == names for r in table.collect())
        assert {r["doc_id"] for r in table.collect()} == ids
        encoded = corpus_pipeline.encode(spark, table, str(tmp_path))
        assert encoded.count() == table.count()

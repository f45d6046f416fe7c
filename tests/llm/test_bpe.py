import hashlib
import os
import random
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickfold.llm.bpe import Encoder, Vocabulary, _encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", " ", "a", "Hello  world's 12", "a<|endoftext|>b <|ENDOFTEXT|>", "<|startoftext|><|endoftext|>", "x\x1cy\x1f z",
    "İstanbul ΑΣ ß ſ", "é Ω  　\u0085q", "\U0001f642日本", "''''s'S't", "\x00​﷽",
    "a" * 1000, "ab" * 3000, "aab" * 999, "!" * 777, "1234" * 50, " ́x",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_same_ids_as_the_library(library):
    encoder = Encoder(open(PATH, encoding="utf-8").read())
    rng = random.Random(7)
    letters = ["etaoin", "abcdefghijklmnopqrstuvwxyz'", "aab ", "".join(c for c in map(chr, range(33, 0x2FFF)) if c.isprintable() and not unicodedata.combining(c)), "éèßÑn "]
    texts = ODD + ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_columns_round_trip(spark, library):
    vocabulary = Vocabulary(spark, PATH)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "ids int, text string")
    got = docs.withColumn("tokens", vocabulary.encode("text")).withColumn("back", vocabulary.decode("tokens"))
    got = got.withColumn("both", vocabulary.round_trip("text")).collect()
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), row["back"]
        assert tuple(row["both"]) == (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
        assert row["tokens"] == ids and row["back"] == library.decode(ids, skip_special_tokens=False)
    assert docs.limit(0).select(vocabulary.encode("text")).count() == 0


def test_known_words_are_bounded_by_size(monkeypatch):
    monkeypatch.setattr("tickfold.llm.bpe.MEMO_BYTES", 20_000)
    encoder = Encoder(open(PATH, encoding="utf-8").read())
    rng = random.Random(1)
    for _ in range(300):
        encoder.encode(" ".join("".join(rng.choices("abcdefg", k=9)) for _ in range(20)))
        assert len(encoder.memo) + len(encoder.pieces) < 150


def test_workers_keep_no_words_after_a_task(spark, library):
    vocabulary = Vocabulary(spark, PATH)
    shared = vocabulary.shared
    docs = spark.createDataFrame([(f"some words, word {i}",) for i in range(450)], "text string").coalesce(1)

    @F.arrow_udf("long")
    def held(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array([_encoder(shared.value).held] * len(part), pa.int64())

    for coded in (vocabulary.encode, vocabulary.round_trip):
        rows = docs.select("text", coded("text").alias("coded")).collect()
        sizes = [len(library.encode(r["text"], add_special_tokens=False).ids) for r in rows]
        assert [len(r["coded"]) if coded == vocabulary.encode else r["coded"]["n_tokens"] for r in rows] == sizes
        assert docs.select(held("text").alias("held")).distinct().collect() == [(0,)]

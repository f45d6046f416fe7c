"""Turn a raw corpus into token ids for language-model training.

Five stages, each a function of ``(spark, docs, folder)``: texts in no known
language go, lines that documents share stay in one of them, one document of
each group of near copies stays, documents that repeat benchmark items go,
and what is left is encoded. ``folder`` holds the other input tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm import bpe, decontamination, language_id, line_dedup, near_duplicates
from tickfold.session import work_path
from tickfold.sources import fs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or unlike every labelled language."""
    models = language_id.train(docs.select("text", "lang"))
    judged = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), models)
    return judged.where("language.accepted").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each shared line in one document only."""
    others = F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")])
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", others.alias("others")))
    kept = kept.select("doc_id", "text", "others.*").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies. Texts without
    words have nothing to compare; of those, equal ones are copies."""
    with_words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where("class_id <> doc_id")
    left = docs.where(with_words).join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.struct(docs.columns).alias("row")))
    wordless = docs.where(~with_words).groupBy(F.coalesce("text", F.lit("")).alias("key")).agg(first.alias("first"))
    return left.unionByName(wordless.select("first.row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where("found.n_hit = 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document that is left."""
    vocabulary = bpe.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", vocabulary.encode("text").alias("token_ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``. What each stage
    leaves is written to the shared work folder, so that a lost executor
    costs no more than part of the running stage. Once the last stage is
    written, the others' copies are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    for number in range(1, len(STAGES)):
        fs.delete_own(spark, f"{work}/{number}")
    return docs

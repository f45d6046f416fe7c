"""Allow or block URLs by host and path rules."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.line_dedup import LOWER, UPPER
from tickfold.session import work_path

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


@dataclass
class DigestArray:
    """Sorted 64-bit digests of the rules with the rules' full strings.

    The arrays lie in one file, which Spark copies to each executor once; its
    Python workers map it into memory and share it. So the list of rules may
    be far larger than a worker's own memory.
    """

    name: str
    size: int
    path_lengths: list[int]

    @classmethod
    def publish(cls, spark: SparkSession, rules: list[tuple[str, str, str]]) -> DigestArray:
        """Write the rules (verdict, host, path) to the shared work folder."""
        texts = {f"{host}\0{path}".encode(): verdict for verdict, host, path in rules}
        order = sorted((xxhash.xxh3_64_intdigest(t), t) for t in texts)
        spelt = [t + b"\0" + texts[t].encode() for _, t in order]
        ends = np.cumsum([0, *map(len, spelt)], dtype=np.uint64)
        content = np.array([d for d, _ in order], np.uint64).tobytes() + ends.tobytes() + b"".join(spelt)
        name = f"url-rules-{uuid.uuid4().hex}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_path(spark, name))
        stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        stream.write(bytearray(content))
        stream.close()
        spark.sparkContext.addFile(path.toString())
        return cls(name, len(order), sorted({len(p) for _, _, p in rules}, reverse=True))

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mapped = np.memmap(SparkFiles.get(self.name), np.uint8, "r")
        numbers = mapped[: 8 * (2 * self.size + 1)].view(np.uint64)
        return numbers[: self.size], numbers[self.size :].astype(np.int64), mapped[8 * (2 * self.size + 1) :]

    def candidates(self, host: str, path: str) -> list[bytes]:
        """What a fitting rule may look like, longest first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        found = {(h, path[:n]) for h in hosts for n in self.path_lengths if n <= len(path)}
        return [f"{h}\0{p}".encode() for h, p in sorted(found, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``pages`` (``url``, any other columns) with ``host``, ``path``,
    ``rule`` and ``verdict``, which replace columns of those names.

    A rule (verdict, host, path) fits its host and all subdomains where the
    URL's path starts with the rule's. The longest fitting rule decides (of
    equally long ones, that with the longer host); where none fits, ``rule``
    is null and the verdict is ``otherwise``. A null URL or one without
    ``://`` has an empty host and path, which no rule with a host fits.
    """
    array = DigestArray.publish(pages.sparkSession, rules)

    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        digests, ends, texts = array.open()
        for hosts, paths in parts:
            tried = [array.candidates(h, p) for h, p in zip(hosts, paths)]
            keys = [t for one in tried for t in one]
            wanted = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            at = np.searchsorted(digests, wanted)
            hit = np.flatnonzero(at < len(digests))
            hit = hit[digests[at[hit]] == wanted[hit]]
            of = np.repeat(np.arange(len(tried)), [len(one) for one in tried])
            found: dict[int, tuple[str, str]] = {}
            for i in hit:
                place = at[i]
                while place < len(digests) and digests[place] == wanted[i]:  # digests may collide
                    rule, _, verdict = texts[ends[place] : ends[place + 1]].tobytes().rpartition(b"\0")
                    if rule == keys[i]:
                        found.setdefault(int(of[i]), (rule.replace(b"\0", b"").decode(), verdict.decode()))
                    place += 1
            yield pd.DataFrame([found.get(i, (None, otherwise)) for i in range(len(tried))], columns=["rule", "verdict"])

    judge.__annotations__ = {"parts": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("judged", F.pandas_udf(judge, "rule string, verdict string")("host", "path"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*[F.col(f"page.`{c}`") for c in own], "host", "path", "judged.rule", "judged.verdict")


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What the crawl rules say of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")

"""Seeded, partitioning-independent randomness.

``F.rand`` depends on how rows are split into partitions, so draws here use a
60-bit hash of the seed, a purpose tag and the row's key: the same seed and
data give the same draws under any partitioning or row order. The hash is
the first 15 hex digits of the MD5 of ``seed|tag|key...`` (keys as text, dates
as ``yyyy-MM-dd``), which any SQL engine with ``md5`` can recompute, so every
draw can be checked outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seed_column(seed: int | Column) -> Column:
    """A seed given as a number, or a column holding one seed per row."""
    return seed.cast("long").cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))


def seeded_hash(seed: int | Column, tag: str, *keys: Column) -> Column:
    """Non-negative 60-bit hash of (seed, tag, keys); ``seed`` may be a column."""
    text = F.concat_ws("|", seed_column(seed), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def uniform_index(seed: int | Column, tag: str, n: Column, *keys: Column) -> Column:
    """A uniform integer in ``[0, n)`` for each row."""
    return F.pmod(seeded_hash(seed, tag, *keys), n)


def sql_seeded_hash(seed: int | str, tag: str, *keys: str) -> str:
    """The same hash as ``seeded_hash`` in SQL (DuckDB dialect); ``seed`` is a
    number or an SQL expression of a seed column."""
    seed_text = f"'{int(seed)}'" if isinstance(seed, int) else f"CAST(CAST({seed} AS BIGINT) AS VARCHAR)"
    parts = ", ".join([seed_text, f"'{tag}'", *[f"CAST({k} AS VARCHAR)" for k in keys]])
    return f"CAST('0x' || substr(md5(concat_ws('|', {parts})), 1, 15) AS BIGINT)"

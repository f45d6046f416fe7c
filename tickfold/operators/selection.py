"""Row selections on the clean price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.dates import as_date


def prices_in_range(prices: DataFrame, start, end) -> DataFrame:
    """Clean prices with ``start <= trade_date <= end`` (empty when reversed)."""
    s, e = as_date(start), as_date(end)
    return prices.where(F.col("trade_date").between(F.lit(s), F.lit(e)))


def prices_for_symbols(spark: SparkSession, prices: DataFrame, symbols: list[str]) -> DataFrame:
    """Price history of the listed symbols, compared exactly as stored.

    The list is a parameter held in the plan as an ``IN`` set; repeats in it
    do not repeat rows.
    """
    wanted = sorted({s for s in symbols if s is not None})
    if not wanted:
        return prices.where(F.lit(False))
    return prices.where(F.col("symbol").isin(wanted))


def restrict_to_pool(prices: DataFrame, pool: DataFrame) -> DataFrame:
    """Price history of the symbols drawn into a pool.

    A semi join: a symbol drawn several times keeps one copy of its rows.
    """
    return prices.join(pool.select("symbol"), "symbol", "left_semi")


def symbol_universe(prices: DataFrame) -> DataFrame:
    return prices.select("symbol").distinct()


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Each symbol's first and last date and its number of clean rows."""
    return prices.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )


def lookup_scalar(
    df: DataFrame, dim: DataFrame, key: str, value: str, order: str, default: float = 0.0
) -> DataFrame:
    """Attach ``dim``'s ``value`` for each row's ``key``.

    When a key repeats in ``dim`` the row with the smallest ``order`` wins;
    a key missing from ``dim`` gets ``default`` (0). ``dim`` is reduced to
    one row per key first, so the join never multiplies rows.
    """
    first = dim.groupBy(key).agg(F.min_by(value, order).alias(value))
    return df.join(first, key, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def lookup_array(df: DataFrame, dim: DataFrame, key: str, value: str, order: str, names: list[str]) -> DataFrame:
    """Attach ``dim``'s array ``value`` for each row's ``key``, unpacked by
    position into the columns ``names``. First match by ``order`` wins; a
    missing key, or a position past the array's end, gives null."""
    first = dim.groupBy(key).agg(F.min_by(value, order).alias("_vec"))
    joined = df.join(first, key, "left")
    return joined.select(*df.columns, *[F.get("_vec", i).alias(n) for i, n in enumerate(names)])


def watch_list_profile(names: DataFrame, profile: DataFrame) -> DataFrame:
    """``symbol``, ``risk`` and the four percentiles of every distinct name.

    A name without a profile has risk 0 and null percentiles. Null names are
    left out; names compare exactly.
    """
    levels = ["p25", "p50", "p75", "p95"]
    known = profile.select("symbol", "risk", F.array(*levels).alias("levels"))
    wanted = names.where("symbol is not null").select("symbol").distinct()
    found = lookup_scalar(wanted, known, "symbol", "risk", "risk")
    return lookup_array(found, known, "symbol", "levels", "risk", levels)

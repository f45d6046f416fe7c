"""Per-symbol statistics of the clean closes.

All statistics of one symbol come from one ``groupBy("symbol")`` so the
price table is shuffled once. Exact quantiles use Spark's discrete
percentile, the value at 1-based rank ``ceil(p * n)``: always one of the
symbol's own closes, never an interpolation. Its buffer holds a count per
distinct close and merges partial buffers, so memory grows with the
distinct closes of a symbol, not with its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The percentile levels the profile reports, and their column names.
QUANTILE_LEVELS = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95}


def exact_quantile(level: float, col: str = "close") -> Column:
    return F.expr(f"percentile_disc({float(level)!r}) WITHIN GROUP (ORDER BY {col})")


def quantile_columns(levels: dict[str, float] = QUANTILE_LEVELS) -> list[Column]:
    return [exact_quantile(p).alias(name) for name, p in levels.items()]


def avg_close(prices: DataFrame) -> DataFrame:
    return prices.groupBy("symbol").agg(F.avg("close").alias("avg_close"))


def max_close(prices: DataFrame) -> DataFrame:
    return prices.groupBy("symbol").agg(F.max("close").alias("max_close"))


def close_quantiles(prices: DataFrame, levels: dict[str, float] = QUANTILE_LEVELS) -> DataFrame:
    return prices.groupBy("symbol").agg(*quantile_columns(levels))


def close_statistics(prices: DataFrame, *more: Column) -> DataFrame:
    """Row count, mean, maximum and the four exact percentiles per symbol, and
    any further aggregates, in one pass."""
    return prices.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("close").alias("avg_close"),
        F.max("close").alias("max_close"),
        *quantile_columns(),
        *more,
    )


def point_in_time_profile(prices: DataFrame, cutoff) -> DataFrame:
    """Statistics from rows strictly before ``cutoff`` only (no look-ahead)."""
    from tickfold.functions.dates import as_date

    return close_statistics(prices.where(F.col("trade_date") < F.lit(as_date(cutoff))))


def approx_close_quantiles(
    prices: DataFrame,
    levels: tuple[float, ...] = (0.25, 0.50, 0.75, 0.95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Approximate per-symbol percentiles with bounded memory.

    Uses Spark's Greenwald-Khanna sketch: each answer is a close whose rank
    is within ``rank_error * n`` of ``ceil(level * n)``. Merging partial
    sketches from many partitions adds to the sketch's own error, so the
    sketch is built four times finer than the promised error; its memory is
    still a few hundred entries per symbol, whatever the history length. A
    zero error falls back to the exact discrete percentile.
    """
    levels = tuple(float(x) for x in levels)
    if rank_error <= 0:
        vals = F.array(*[exact_quantile(p) for p in levels])
    else:
        accuracy = max(1, int(math.ceil(4.0 / rank_error)))
        vals = F.percentile_approx("close", list(levels), accuracy)
    lv = F.array(*[F.lit(p) for p in levels])
    return (
        prices.groupBy("symbol")
        .agg(vals.alias("vals"))
        .select("symbol", F.explode(F.arrays_zip(lv.alias("level"), F.col("vals").alias("value"))).alias("z"))
        .select("symbol", F.col("z.level").alias("level"), F.col("z.value").alias("value"))
    )


def approx_universe_size(valid_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per exchange and month (HyperLogLog++)."""
    return valid_lines.groupBy(
        "exchange", F.trunc("trade_date", "month").alias("month")
    ).agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))

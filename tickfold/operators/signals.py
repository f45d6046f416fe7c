"""Quotes enriched with profiles, and the percentile sell signal."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType

from tickfold.operators import calendar, stats

ENRICHED_COLUMNS = [
    "symbol", "trade_date", "close", "avg_close", "max_close", "p25", "p50", "p75", "p95", "risk",
]


def enrich_quotes(quotes: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach each symbol's profile to its quotes (one profile row per symbol)."""
    return quotes.join(profile, "symbol").select(*ENRICHED_COLUMNS)


def sell_signal(quotes: DataFrame, threshold: str = "p75") -> DataFrame:
    """``sell`` is true when close is strictly above the threshold column."""
    return quotes.withColumn("sell", F.col("close") > F.col(threshold))


def sell_signal_days(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Quotes with their symbol's whole-history p75 and the sell flag."""
    p75 = prices.groupBy("symbol").agg(stats.exact_quantile(0.75).alias("p75"))
    return sell_signal(quotes.select("symbol", "trade_date", "close").join(p75, "symbol")).select(
        "symbol", "trade_date", "close", "p75", "sell"
    )


def signal_breadth(signals: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and day: symbols quoted and symbols above their p75."""
    return (
        signals.join(exchanges, "symbol", "left")
        .groupBy("exchange", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("quoted"),
            F.count_if(F.col("sell")).alias("above_p75"),
        )
    )


_EXPANDING_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", DoubleType()),
        StructField("p75_before", DoubleType()),
    ]
)


def expanding_p75_signal(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Sell signal without look-ahead, on every trading-day quote.

    ``p75_before`` is the close at rank ``ceil(0.75 * m)`` among the m
    earlier closes of the symbol (any weekday). The running order statistic
    is sequential within a symbol, so each symbol's clean history - at most
    one row per date - is processed as one Arrow batch; symbols run in
    parallel.
    """

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        """Walk one symbol's history in date order keeping a sorted list of the
        closes seen so far; the p75 of earlier closes is the element at rank
        ceil(3m/4). O(n log n) per symbol."""
        pdf = pdf.sort_values("trade_date", kind="mergesort")
        seen: list[float] = []
        out = []
        for c in pdf["close"].to_numpy():
            m = len(seen)
            out.append(seen[(3 * m + 3) // 4 - 1] if m else None)
            bisect.insort(seen, c)
        res = pdf[["symbol", "trade_date", "close"]].copy()
        res["p75_before"] = pd.array(out, dtype="Float64")
        return res

    walked = prices.select("symbol", "trade_date", "close").groupBy("symbol").applyInPandas(walk, _EXPANDING_SCHEMA)
    return calendar.trading_quotes(walked, holidays).select(
        "symbol",
        "trade_date",
        "close",
        "p75_before",
        (F.col("p75_before").isNotNull() & (F.col("close") > F.col("p75_before"))).alias("sell"),
    )

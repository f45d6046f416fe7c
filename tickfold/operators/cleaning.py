"""From delivered price lines to the clean price table.

A line is valid when it has a timestamp and a symbol and a finite close above
zero. For each (symbol, trade_date) the valid line received last wins, ties
going to the greater close. The winner is found with one grouped ``max`` over
a ``(received_at, close)`` struct, which Spark aggregates partially on the map
side, so exact repeats, hot symbols and hot exchanges never gather their raw
lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["symbol", "trade_date"]

# Quarantine reasons, in the order the checks are applied.
REJECT_REASONS = ["null_timestamp", "null_symbol", "null_close", "nan_close", "nonpositive_close"]


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def project_prices(
    raw: DataFrame, date_col: str = "timestamp", symbol_col: str = "symbol", close_col: str = "close"
) -> DataFrame:
    """Typed ``trade_date, symbol, close`` from any table that has a date or
    timestamp, a symbol and a close column under the given names; other
    columns are ignored. Text that does not convert becomes null."""
    return raw.select(
        F.to_date(F.col(date_col).try_cast("timestamp_ntz")).alias("trade_date"),
        F.col(symbol_col).cast("string").alias("symbol"),
        F.col(close_col).try_cast("double").alias("close"),
    )


def reject_reason(lines: DataFrame) -> Column:
    """The first failing check of a line, or null when it is valid."""
    close = lines["close"]
    return (
        F.when(lines["timestamp"].isNull(), F.lit("null_timestamp"))
        .when(lines["symbol"].isNull(), F.lit("null_symbol"))
        .when(close.isNull(), F.lit("null_close"))
        .when(~_finite(close), F.lit("nan_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
    )


def is_valid(lines: DataFrame) -> Column:
    close = lines["close"]
    return (
        lines["timestamp"].isNotNull()
        & lines["symbol"].isNotNull()
        & close.isNotNull()
        & _finite(close)
        & (close > 0)
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their ``trade_date`` (the calendar date of the stamp)."""
    return lines.where(is_valid(lines)).withColumn(
        "trade_date", F.to_date(F.col("timestamp"))
    )


def latest_close(valid: DataFrame) -> DataFrame:
    """One row per key: the close of the latest line, ties to the greater close.

    Input needs ``symbol, trade_date, close, received_at``; output keeps all
    four so that the result can itself be merged again later.
    """
    win = F.max(F.struct("received_at", "close")).alias("w")
    return valid.groupBy(*KEY).agg(win).select(
        *KEY, F.col("w.close").alias("close"), F.col("w.received_at").alias("received_at")
    )


def clean_prices_stored(lines: DataFrame) -> DataFrame:
    """Clean table with the winning arrival time, as it is stored."""
    return latest_close(valid_lines(lines).select(*KEY, "close", "received_at"))


def clean_prices(lines: DataFrame) -> DataFrame:
    """The clean price table ``(symbol, trade_date, close)``."""
    return clean_prices_stored(lines).select(*KEY, "close")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line, unchanged, with the reason it was rejected."""
    reason = reject_reason(lines)
    return lines.select(
        "timestamp", "symbol", "close", "exchange", "received_at", "source_file",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert revision lines into a stored clean table.

    ``stored`` has ``symbol, trade_date, close, received_at``; ``updates`` are
    raw lines. The rule is the same as the load, so merging is idempotent,
    order-free and equal to loading both inputs together.
    """
    fresh = valid_lines(updates).select(*KEY, "close", "received_at")
    return latest_close(stored.select(*KEY, "close", "received_at").unionByName(fresh))


def prices_as_of(lines: DataFrame, as_of) -> DataFrame:
    """The clean table as known at ``as_of``: only lines received by then count."""
    known = lines.where(F.col("received_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return clean_prices(known)


def conflicting_versions(lines: DataFrame) -> DataFrame:
    """Symbol-days delivered with two or more distinct valid closes."""
    valid = valid_lines(lines)
    return (
        valid.groupBy(*KEY)
        .agg(
            F.count_distinct("close").alias("versions"),
            F.min(F.struct("received_at", "close")).alias("first"),
            F.max(F.struct("received_at", "close")).alias("final"),
        )
        .where(F.col("versions") >= 2)
        .select(
            *KEY,
            "versions",
            F.col("first.close").alias("first_close"),
            F.col("final.close").alias("final_close"),
        )
    )


def suspect_prices(prices: DataFrame, f: float = 10.0) -> DataFrame:
    """Clean prices more than ``f`` times off both neighbouring ones, in the
    same direction: wrong units, mostly. The neighbours are the symbol's nearest
    earlier and later prices, so a lasting change of level such as a split is
    not listed, nor is a first or last price."""
    if not f > 1:
        raise ValueError("f must be above 1")
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    close, before, after = F.col("close"), F.col("previous_close"), F.col("next_close")
    above = (close > before * f) & (close > after * f)
    below = (close < before / f) & (close < after / f)
    return prices.select(
        "symbol", "trade_date", "close",
        F.lag("close").over(by_date).alias("previous_close"),
        F.lead("close").over(by_date).alias("next_close"),
    ).where(above | below)


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Delivery lateness per exchange and month of the price date."""
    dated = lines.where(F.col("timestamp").isNotNull()).select(
        "exchange",
        F.trunc(F.to_date("timestamp"), "month").alias("month"),
        F.datediff(F.to_date("received_at"), F.to_date("timestamp")).alias("lag_days"),
    )
    return (
        dated.groupBy("exchange", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag_days") > 1).alias("late_lines"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def symbol_exchange(lines: DataFrame) -> DataFrame:
    """Each symbol's listing exchange: its most frequent non-null exchange
    among valid lines (ties to the smallest code); null when it has none."""
    counted = (
        valid_lines(lines)
        .groupBy("symbol", "exchange")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(
        F.when(F.col("exchange").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("exchange")))
    )
    return counted.groupBy("symbol").agg(best.alias("b")).select(
        "symbol", F.col("b.exchange").alias("exchange")
    )


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when any key occurs twice. Runs one aggregation job."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate key {dict((k, dup[0][k]) for k in keys)}")

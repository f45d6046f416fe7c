"""Reports on finished backtests: value that cannot be sold any more, and what
revised prices change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stale_value_by_day(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """How much of each day's value is carried at old closes.

    ``holdings`` (``trade_date, symbol, close, shares``) are those of one
    portfolio; ``quotes`` (``symbol, trade_date``) are the clean prices on
    trading days, also those after the backtest. ``unquoted_value`` is held in
    symbols without a quote that day, ``gone_value`` in those without one on
    any later day either. ``oldest_days`` is the age of the oldest quote.

    Holdings and quotes are put in one date order per symbol, so no holding is
    joined to the symbol's whole history.
    """
    keys = ["symbol", "trade_date"]
    both = holdings.select(*keys, (F.col("shares") * F.col("close")).alias("value")).join(
        quotes.select(*keys, F.col("trade_date").alias("quoted")), keys, "full"
    )
    symbol = Window.partitionBy("symbol")
    latest = F.max("quoted").over(symbol.orderBy("trade_date"))
    held = both.select("trade_date", "value", latest.alias("latest"), F.max("quoted").over(symbol).alias("last")).where("value is not null")
    day, value = F.col("trade_date"), F.col("value")
    return held.groupBy("trade_date").agg(
        F.sum("value").alias("value"),
        F.sum(F.when(F.col("latest") < day, value).otherwise(0.0)).alias("unquoted_value"),
        F.sum(F.when(F.col("last") < day, value).otherwise(0.0)).alias("gone_value"),
        F.max(F.datediff(day, F.col("latest"))).alias("oldest_days"),
    )


def revision_effect(reported: DataFrame, revised: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Two value curves (``trade_date, value``) of one backtest side by side:
    ``reported`` on the prices ``before`` a revision, ``revised`` on those
    ``after`` it, with the number of quotes that changed or were added."""
    keys = ["symbol", "trade_date"]
    old = before.select(*keys, F.col("close").alias("old"))
    changed = after.join(old, keys, "left").where("old is null or old != close")
    changed = changed.groupBy("trade_date").agg(F.count("*").alias("changed_quotes"))
    curves = reported.select("trade_date", F.col("value").alias("reported_value")).join(
        revised.select("trade_date", F.col("value").alias("revised_value")), "trade_date", "full"
    )
    return curves.join(changed, "trade_date", "left").select(
        "trade_date", "reported_value", "revised_value", F.coalesce("changed_quotes", F.lit(0)).alias("changed_quotes")
    )

"""Prices adjusted for splits and dividends.

A split or a dividend lowers the quoted close without a loss to the holder.
Adjusted closes scale the earlier prices down to the latest level, so loss
scores, percentiles and the sell rule see only real changes of value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import spread


def adjust_prices(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Every clean price with its ``factor`` and ``adjusted_close``.

    A price's factor is the product over the symbol's actions with a later
    ``ex_date``: ``1 / ratio`` for a split, ``1 - amount / prior close`` for a
    dividend, the prior close being the last one before ``ex_date``. Rows that
    repeat an ``action_id`` are one action. An action has no effect when its
    figures are missing or impossible (a ratio that is not a finite number
    above 0, an amount not between 0 and the prior close) or when the symbol
    has no price on one side of ``ex_date``.

    Prices and actions are put in one date order per symbol, so neither is
    joined to the other by a range; a symbol has one price per date. All that a
    row needs comes from that one order, latest first, so a task sorts once.
    """
    once = actions.where("symbol is not null and ex_date is not null").dropDuplicates(["action_id"])
    ratio, amount, prior = F.col("ratio"), F.col("amount"), F.col("prior")
    events = prices.select("symbol", "trade_date", "close").unionByName(
        once.select(
            "symbol", F.col("ex_date").alias("trade_date"),
            F.when((F.col("kind") == "split") & (ratio > 0) & (ratio < float("inf")), 1 / ratio).alias("split"),
            F.when((F.col("kind") == "dividend") & (amount > 0), amount).alias("dividend"),
        ),
        allowMissingColumns=True,
    ).withColumn("priced", F.col("close").isNotNull())
    # An action comes before the prices of its own date.
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"), F.desc("priced"))
    after = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dividend = F.when(F.col("dividend") < prior, 1 - F.col("dividend") / prior)
    effect = F.when(~F.col("priced") & prior.isNotNull() & (F.col("later_prices") > 0), F.coalesce("split", dividend))
    return (
        spread(events, "symbol").withColumn("prior", F.expr("lead(close) ignore nulls").over(latest_first))
        .withColumn("later_prices", F.count("close").over(after))
        .withColumn("factor", F.product(F.coalesce(effect, F.lit(1.0))).over(after))
        .where("priced")
        .select("symbol", "trade_date", "close", "factor", (F.col("close") * F.col("factor")).alias("adjusted_close"))
    )


def adjusted_closes(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """The clean price table with adjusted closes in place of the quoted ones,
    for profiles and backtests."""
    return adjust_prices(prices, actions).select("symbol", "trade_date", F.col("adjusted_close").alias("close"))

"""Daily returns of symbols and of the market, and how they move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_returns(adjusted: DataFrame) -> DataFrame:
    """``symbol, trade_date, change``: each adjusted close over the symbol's
    nearest earlier one, less 1, however old that is. A first price has none."""
    before = F.lag("adjusted_close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    changes = adjusted.select("symbol", "trade_date", (F.col("adjusted_close") / before - 1).alias("change"))
    return changes.where(F.col("change").isNotNull())


def market_returns(returns: DataFrame) -> DataFrame:
    """The market's return of each day: the plain mean over all symbols, with
    the number of ``symbols`` behind it."""
    return returns.groupBy("trade_date").agg(F.avg("change").alias("market"), F.count("*").alias("symbols"))


def market_risk(returns: DataFrame, market: DataFrame) -> DataFrame:
    """Volatility, beta and correlation of each symbol with two returns or more.

    Only the days on which the symbol has a return count, for the market's
    variance too. Beta is null where the market did not move on those days,
    correlation also where the symbol did not. The market has one row per
    date, so the join needs no shuffle of the returns.
    """
    joint, moves = F.covar_samp("change", "market"), F.var_samp("market")
    found = returns.join(market.select("trade_date", "market"), "trade_date").groupBy("symbol").agg(
        F.count("*").alias("returns"), F.stddev_samp("change").alias("volatility"), joint.alias("joint"), moves.alias("moves")
    )
    both = F.col("volatility") * F.sqrt("moves")
    return found.where("returns > 1").select(
        "symbol", "returns", "volatility",
        F.when(F.col("moves") > 0, F.col("joint") / F.col("moves")).alias("beta"),
        F.when(both > 0, F.col("joint") / both).alias("correlation"),
    )

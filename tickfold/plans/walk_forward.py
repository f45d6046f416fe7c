"""Out-of-sample backtest: each month trades on what was known before it.

The plain backtest takes each symbol's 75th percentile and risk from its whole
history, days after the trade included. Here both come from the prices dated
before the month, so the value curve shows what the policy would have earned,
beside that of keeping the first purchase.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import calendar, risk
from tickfold.plans import backtest
from tickfold.session import cut


def monthly_profiles(prices: DataFrame, start, end) -> DataFrame:
    """``symbol, month, p75, avg_loss, risk`` for each month of the range, from
    prices before the month's first day; no row for a symbol without any.

    The loss compares all those prices with the latest of them, and risk is
    normalised over all symbols of the month. One task walks a symbol's
    history, at most one row per date, once for all months.
    """
    start, end = calendar.check_range(start, end)
    months = np.arange(np.datetime64(start, "M"), np.datetime64(end, "M") + 1).astype("datetime64[D]")

    def profile(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("trade_date")
        closes = history["close"].to_numpy()
        known = np.searchsorted(history["trade_date"].to_numpy().astype("datetime64[D]"), months)
        rows = []
        for month, n in zip(months.tolist(), known.tolist()):
            if n:
                rank = (3 * n + 3) // 4 - 1  # the close at rank ceil(0.75 n)
                seen = closes[:n]
                rows.append((month, np.partition(seen, rank)[rank], seen.mean() - seen[-1]))
        found = pd.DataFrame(rows, columns=["month", "p75", "avg_loss"])
        found.insert(0, "symbol", history["symbol"].iloc[0])
        return found

    earlier = prices.where(F.col("trade_date") < F.lit(months[-1].item())).select("symbol", "trade_date", "close")
    profiles = earlier.groupBy("symbol").applyInPandas(
        profile, "symbol string, month date, p75 double, avg_loss double"
    )
    return risk.normalize_losses(cut(profiles), ["month"])


def walk_forward_backtest(
    spark: SparkSession, prices: DataFrame, holidays: DataFrame, start, end, fund: float = 1000.0
) -> DataFrame:
    """``trade_date, value, hold_value`` per trading day from the first one on
    which a symbol with a profile is quoted.

    A symbol without earlier prices cannot be bought that month. Start after
    end and a range without a trading day raise ``ValueError`` before any price
    is read.
    """
    backtest.range_calendar(spark, holidays, start, end)
    quotes = calendar.trading_day_quotes(prices, holidays, start, end)
    known = quotes.withColumn("month", F.trunc("trade_date", "month").cast("date")).join(
        monthly_profiles(prices, start, end), ["symbol", "month"]
    )
    enriched = known.select("symbol", "trade_date", "close", "p75", "risk")
    replayed = backtest.single_portfolio(spark, enriched, holidays, start, end, fund)
    return replayed.against_holding().select("trade_date", "value", "hold_value")

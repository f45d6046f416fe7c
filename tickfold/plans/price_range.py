"""Where will a close probably lie some days ahead? Simulated price paths."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RANGE = "symbol string, last_close double, returns long, mean_log double, p05 double, p50 double, p95 double"


def forecast_price_range(adjusted: DataFrame, days: int = 21, paths: int = 1000, seed: int = 42) -> DataFrame:
    """The 5th, 50th and 95th percentile of each symbol's close ``days`` prices
    ahead, over ``paths`` paths made of its own past returns.

    ``adjusted`` holds ``symbol, trade_date, adjusted_close``; unadjusted closes
    would make every split a possible fall. Each path draws ``days`` past log
    returns with replacement. ``mean_log`` is the mean log return of the paths.
    A symbol with fewer than two prices has no row.

    A symbol's draws depend on the seed and its name only, so they are the
    same under any partitioning and in a repeated task. A task holds one
    symbol's history, at most one row per date, and ``paths * days`` draws.
    """
    if days < 1 or paths < 1:
        raise ValueError("days and paths must be at least 1")

    def simulate(history: pd.DataFrame) -> pd.DataFrame:
        closes = history.sort_values("trade_date")["adjusted_close"].to_numpy()
        symbol, returns = history["symbol"].iloc[0], np.diff(np.log(closes))
        rows = []
        if len(returns):
            key = hashlib.sha256(f"{seed}|{symbol}".encode()).digest()
            draws = np.random.default_rng(int.from_bytes(key)).integers(0, len(returns), (paths, days))
            change = np.sort(returns[draws].sum(axis=1))
            ends = [closes[-1] * np.exp(change[-(-level * paths // 100) - 1]) for level in (5, 50, 95)]
            rows = [(symbol, closes[-1], len(returns), change.mean(), *ends)]
        return pd.DataFrame(rows, columns=["symbol", "last_close", "returns", "mean_log", "p05", "p50", "p95"])

    return adjusted.select("symbol", "trade_date", "adjusted_close").groupBy("symbol").applyInPandas(simulate, RANGE)

"""What will a portfolio probably be worth some days ahead?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import cut

PARTS = 64  # groups of symbols that are simulated together
ENDS = "day_ahead int, part int, worth double, ends array<double>"
RANGE = "day_ahead int, value_now double, p05 double, p50 double, p95 double, loss_chance double"


def forecast_portfolio_value(
    holdings: DataFrame, adjusted: DataFrame, days: int = 21, paths: int = 1000, seed: int = 42
) -> DataFrame:
    """Percentiles of the portfolio's value on each of the next ``days``
    trading days, and the share of ``paths`` on which it lies below today's.

    ``holdings`` (``symbol, shares, close``) are the positions of one day;
    ``adjusted`` (``symbol, trade_date, adjusted_close``) is the history up to
    it. A path draws past dates with replacement, and each date moves all
    positions by their own log returns of that date, so symbols that fall
    together do so here. A position without a return on a date takes the mean
    of the others. If no position has any return, the value stays.

    Draws depend on the seed and the dates only, and sums run in a fixed
    order, so a repeated task or other partitioning gives the same rows. The
    driver sees one mean per date; a task holds one part of the symbols.
    """
    if days < 1 or paths < 1:
        raise ValueError("days and paths must be at least 1")
    held = holdings.select("symbol", (F.col("shares") * F.col("close")).alias("value"))
    before = F.lag("adjusted_close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = cut(
        adjusted.join(held, "symbol", "left_semi")
        .select("symbol", F.unix_date("trade_date").alias("day"), F.log(F.col("adjusted_close") / before).alias("change"))
        .where("change is not null")
    )
    # Decimal sums do not depend on the order of the rows.
    mean = F.sum(F.col("change").cast("decimal(28,15)")).cast("double") / F.count("*")
    market = returns.groupBy("day").agg(mean.alias("mean")).orderBy("day").toPandas()
    dates, means = market["day"].to_numpy(), market["mean"].to_numpy(float)
    if not len(dates):
        means = np.zeros(1)

    def simulate(part: pd.DataFrame) -> pd.DataFrame:
        draws = np.random.default_rng(seed).integers(0, len(means), (days, paths))
        worth, ends = 0.0, np.zeros((days, paths))
        for _, own in part.groupby("symbol", sort=True):
            changes, known = means.copy(), own.dropna(subset="day")
            changes[np.searchsorted(dates, known["day"])] = known["change"]
            value = own["value"].iloc[0]
            worth += value
            ends += value * np.exp(changes[draws].cumsum(axis=0))
        return pd.DataFrame({"day_ahead": range(1, days + 1), "part": part["part"].iloc[0], "worth": worth, "ends": list(ends)})

    def summarise(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        now, ends = sum(parts["worth"]), np.sort(sum(parts["ends"]))
        levels = [ends[-(-level * paths // 100) - 1] for level in (5, 50, 95)]
        row = (parts["day_ahead"].iloc[0], now, *levels, (ends < now).mean())
        return pd.DataFrame([row], columns=[c.split()[0] for c in RANGE.split(", ")])

    part = F.pmod(F.xxhash64("symbol"), F.lit(PARTS)).cast("int")
    ends = held.join(returns, "symbol", "left").withColumn("part", part).groupBy("part").applyInPandas(simulate, ENDS)
    return ends.groupBy("day_ahead").applyInPandas(summarise, RANGE)

"""Named queries on per-symbol statistics, risk and the sell signal."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.catalog import common as c
from tickfold.operators import adjustments, calendar, cleaning, returns, risk, selection, signals, stats
from tickfold.session import cut, work_path

CLEAN = c.CLEAN_PRICES_SQL
HOLIDAY_SET = "(SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)"

AVG_CLOSE_SQL = f"SELECT symbol, avg(close) AS avg_close FROM ({CLEAN}) GROUP BY symbol"


def avg_close(spark: SparkSession, folder: str) -> DataFrame:
    return stats.avg_close(c.clean(spark, folder))


MAX_CLOSE_SQL = f"SELECT symbol, max(close) AS max_close FROM ({CLEAN}) GROUP BY symbol"


def max_close(spark: SparkSession, folder: str) -> DataFrame:
    return stats.max_close(c.clean(spark, folder))


QUANTILES_SQL = f"""
SELECT symbol, quantile_disc(close, 0.25) AS p25, quantile_disc(close, 0.50) AS p50,
       quantile_disc(close, 0.75) AS p75, quantile_disc(close, 0.95) AS p95
FROM ({CLEAN}) GROUP BY symbol
"""


def close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.close_quantiles(c.clean(spark, folder))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based percentiles at levels 0.25/0.5/0.75/0.95, 1% rank error."""
    return stats.approx_close_quantiles(c.clean(spark, folder))


POINT_IN_TIME_SQL = f"""
SELECT symbol, count(*) AS days, avg(close) AS avg_close, max(close) AS max_close,
       quantile_disc(close, 0.25) AS p25, quantile_disc(close, 0.50) AS p50,
       quantile_disc(close, 0.75) AS p75, quantile_disc(close, 0.95) AS p95
FROM ({CLEAN}) WHERE trade_date < {c.sql_date(c.CUTOFF)} GROUP BY symbol
"""


def point_in_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile from prices before the default cutoff only."""
    out = stats.point_in_time_profile(c.clean(spark, folder), c.CUTOFF)
    return out


EXPANDING_P75_SQL = f"""
WITH p AS ({CLEAN}),
e AS (
  SELECT a.symbol, a.trade_date, a.close,
         (SELECT quantile_disc(b.close, 0.75) FROM p b
          WHERE b.symbol = a.symbol AND b.trade_date < a.trade_date) AS p75_before
  FROM p a
  WHERE isodow(a.trade_date) < 6 AND a.trade_date NOT IN {HOLIDAY_SET})
SELECT symbol, trade_date, close, p75_before,
       coalesce(p75_before IS NOT NULL AND close > p75_before, false) AS sell
FROM e
"""


def expanding_p75_signal(spark: SparkSession, folder: str) -> DataFrame:
    return signals.expanding_p75_signal(c.clean(spark, folder), c.holidays(spark, folder))


AVERAGE_LOSS_SQL = f"""
WITH p AS ({CLEAN}),
a AS (SELECT symbol, arg_max(trade_date, trade_date) AS d0, arg_max(close, trade_date) AS c0
      FROM p GROUP BY symbol)
SELECT p.symbol,
       avg(CASE WHEN p.trade_date < a.d0 THEN p.close - a.c0 ELSE a.c0 - p.close END) AS avg_loss
FROM p JOIN a USING (symbol) GROUP BY p.symbol
"""


def average_loss(spark: SparkSession, folder: str) -> DataFrame:
    """All clean rows as observations against each symbol's latest row."""
    return risk.full_history_losses(c.clean(spark, folder))


NORMALIZED_LOSSES_SQL = f"""
WITH l AS ({AVERAGE_LOSS_SQL}), m AS (SELECT min(avg_loss) AS m FROM l)
SELECT symbol, avg_loss,
       CASE WHEN m > 0 THEN avg_loss ELSE avg_loss + abs(m) + 1 END AS risk
FROM l, m
"""


def normalize_losses(spark: SparkSession, folder: str) -> DataFrame:
    out = risk.normalize_losses(average_loss(spark, folder))
    return out.select("symbol", "avg_loss", "risk")


_PROFILE_RAW_SQL = f"""
WITH p AS ({CLEAN}),
l AS ({AVERAGE_LOSS_SQL}),
m AS (SELECT min(avg_loss) AS m FROM l),
s AS (SELECT symbol, avg(close) AS avg_close, max(close) AS max_close,
             quantile_disc(close, 0.25) AS p25, quantile_disc(close, 0.50) AS p50,
             quantile_disc(close, 0.75) AS p75, quantile_disc(close, 0.95) AS p95
      FROM p GROUP BY symbol)
SELECT s.symbol, s.avg_close, s.max_close, s.p25, s.p50, s.p75, s.p95, l.avg_loss,
       CASE WHEN m > 0 THEN l.avg_loss ELSE l.avg_loss + abs(m) + 1 END AS risk
FROM s JOIN l USING (symbol), m
"""

FULL_PROFILE_SQL = f"""
SELECT symbol, avg_close, max_close, p25, p50, p75, p95,
       avg_loss, risk
FROM ({_PROFILE_RAW_SQL})
"""


def full_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    return risk.full_history_profile(c.clean(spark, folder))


def enriched(spark: SparkSession, folder: str, start=c.START, end=c.END) -> DataFrame:
    return enriched_prices(c.clean(spark, folder), c.holidays(spark, folder), start, end)


def enriched_prices(prices: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Trading-day quotes of the range with each symbol's whole-history profile."""
    quotes = calendar.trading_day_quotes(prices, holidays, start, end)
    return signals.enrich_quotes(quotes, risk.full_history_profile(prices))


ENRICHED_RAW_SQL = f"""
SELECT q.symbol, q.trade_date, q.close, f.avg_close, f.max_close, f.p25, f.p50, f.p75, f.p95, f.risk
FROM ({CLEAN}) q JOIN ({_PROFILE_RAW_SQL}) f USING (symbol)
WHERE q.trade_date BETWEEN {c.sql_date(c.START)} AND {c.sql_date(c.END)}
  AND isodow(q.trade_date) < 6 AND q.trade_date NOT IN {HOLIDAY_SET}
"""

ENRICH_QUOTES_SQL = f"""
SELECT symbol, trade_date, close, avg_close, max_close, p25, p50, p75, p95,
       risk
FROM ({ENRICHED_RAW_SQL})
"""


def enrich_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder)


SELL_SIGNAL_DAYS_SQL = f"""
SELECT q.symbol, q.trade_date, q.close, s.p75, q.close > s.p75 AS sell
FROM ({CLEAN}) q JOIN (SELECT symbol, quantile_disc(close, 0.75) AS p75 FROM ({CLEAN}) GROUP BY symbol) s
  USING (symbol)
WHERE q.trade_date BETWEEN {c.sql_date(c.START)} AND {c.sql_date(c.END)}
  AND isodow(q.trade_date) < 6 AND q.trade_date NOT IN {HOLIDAY_SET}
"""


def sell_signal_days(spark: SparkSession, folder: str) -> DataFrame:
    prices = c.clean(spark, folder)
    quotes = calendar.trading_day_quotes(prices, c.holidays(spark, folder), c.START, c.END)
    return signals.sell_signal_days(quotes, prices)


SYMBOL_EXCHANGE_SQL = """
SELECT symbol, arg_min(exchange, (-n, exchange)) FILTER (WHERE exchange IS NOT NULL) AS exchange
FROM (SELECT symbol, exchange, count(*) AS n FROM price_bars
      WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
        AND isfinite(close) AND close > 0
      GROUP BY symbol, exchange)
GROUP BY symbol
"""

SIGNAL_BREADTH_SQL = f"""
WITH p AS ({CLEAN}),
s AS (SELECT symbol, quantile_disc(close, 0.75) AS p75 FROM p GROUP BY symbol),
x AS ({SYMBOL_EXCHANGE_SQL})
SELECT x.exchange, p.trade_date, count(*) AS quoted, count(*) FILTER (WHERE p.close > s.p75) AS above_p75
FROM p JOIN s USING (symbol) LEFT JOIN x USING (symbol)
WHERE isodow(p.trade_date) < 6 AND p.trade_date NOT IN {HOLIDAY_SET}
GROUP BY x.exchange, p.trade_date
"""


def signal_breadth_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    bars = c.price_bars(spark, folder)
    prices = cleaning.clean_prices(bars)
    quotes = calendar.trading_quotes(prices, c.holidays(spark, folder))
    sig = signals.sell_signal_days(quotes, prices)
    return signals.signal_breadth(sig, cleaning.symbol_exchange(bars)).select(
        "exchange", "trade_date", "quoted", "above_p75"
    )


LOSS_WEIGHTS_SQL = f"""
WITH q AS ({ENRICHED_RAW_SQL}),
t AS (SELECT trade_date, sum(risk) AS L, count(*) AS n FROM q GROUP BY trade_date)
SELECT symbol, trade_date, risk,
       CASE WHEN n = 1 THEN 1.0 ELSE (L - risk) / ((n - 1) * L) END AS weight
FROM q JOIN t USING (trade_date)
"""


def loss_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Risk weights of each trading day's cross-section in the default range."""
    w = risk.loss_weights(enriched(spark, folder), ["trade_date"])
    return w.select("symbol", "trade_date", "risk", "weight")


def watch_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The risk and percentiles of every name that was ever delivered, also
    of those without a valid price, and of a name that no exchange lists."""
    names = c.price_bars(spark, folder).select("symbol").where("symbol is not null")
    unknown = spark.createDataFrame([("NOT LISTED",), ("NOT LISTED",)], "symbol string")
    return selection.watch_list_profile(names.unionByName(unknown), risk.full_history_profile(c.clean(spark, folder)))


def reliable_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted closes on trading days, without those far off both neighbours."""
    prices = c.clean(spark, folder)
    adjusted = adjustments.adjust_prices(prices, c.corporate_actions(spark, folder))
    suspect = cleaning.suspect_prices(prices).select("symbol", "trade_date")
    return calendar.trading_quotes(adjusted, c.holidays(spark, folder)).join(suspect, ["symbol", "trade_date"], "left_anti")


def symbol_market_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility of every symbol and how closely it follows the market, whose
    daily returns are stored as a table of their own."""
    changes = cut(returns.daily_returns(reliable_adjusted_prices(spark, folder)))
    table = work_path(spark, "market_risk", uuid.uuid4().hex, "market_returns")
    returns.market_returns(changes).write.parquet(table)
    return returns.market_risk(changes, spark.read.parquet(table))

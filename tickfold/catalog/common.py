"""Shared table loading and default parameters of the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators import cleaning
from tickfold.sources import tables

# Default parameters of the named queries.
START = dt.date(2022, 1, 1)          # backtest range, inclusive
END = dt.date(2022, 12, 31)
FUND = 1000.0                        # starting fund
POOL_SIZE = 50                       # pool draws
RUNS = 10                            # independent runs
SAMPLE_SIZE = 9                      # rows per loss estimate
SEED = 42
ON_MISSING = "carry"
CUTOFF = dt.date(2022, 1, 1)         # point-in-time profile cutoff
AS_OF = dt.datetime(2027, 1, 5)      # moment for the as-of rebuild
REBALANCE_DAY = dt.date(2022, 6, 15) # day shown by the one-day trading step
EXTEND_END1 = dt.date(2022, 6, 30)   # stored backtest end before extension
EXTEND_MID = dt.date(2022, 9, 30)    # end of the first extension step
FORECAST_CUTOFF = dt.date(2024, 1, 1)  # forecast: fit before, predict from
ABSENT_SYMBOL = "NOT-LISTED"         # a watch-list name no ticker can have


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_price_bars(spark, tables.table_path(folder, "price_bars"))


def price_updates(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_price_updates(spark, tables.table_path(folder, "price_updates"))


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_market_holidays(spark, tables.table_path(folder, "market_holidays"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_backtest_requests(spark, tables.table_path(folder, "backtest_requests"))


def corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_corporate_actions(spark, tables.table_path(folder, "corporate_actions"))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean price table of ``price_bars``."""
    return cleaning.clean_prices(price_bars(spark, folder))


def sql_date(d) -> str:
    return f"DATE '{d.isoformat()}'"


def clean_prices_sql(source: str = "price_bars", where: str = "TRUE") -> str:
    """The clean price table in SQL: valid lines, latest arrival, ties to
    the greater close."""
    return f"""
SELECT symbol, trade_date, close FROM (
  SELECT symbol, CAST("timestamp" AS DATE) AS trade_date, close,
         row_number() OVER (PARTITION BY symbol, CAST("timestamp" AS DATE)
                            ORDER BY received_at DESC, close DESC) AS rn
  FROM {source}
  WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
    AND isfinite(close) AND close > 0 AND ({where})
) WHERE rn = 1
"""


CLEAN_PRICES_SQL = clean_prices_sql()


# Trading days between two dates in SQL.
def trading_days_sql(start, end) -> str:
    return f"""
SELECT CAST(d AS DATE) AS trade_date
FROM range(CAST({sql_date(start)} AS TIMESTAMP), CAST({sql_date(end)} AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) < 6
  AND CAST(d AS DATE) NOT IN (SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)
"""

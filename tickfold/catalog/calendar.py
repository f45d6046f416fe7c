"""Named queries on the trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.catalog import common as c
from tickfold.operators import calendar

CLEAN = c.CLEAN_PRICES_SQL
HOLIDAY_SET = "(SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)"

DAY_FLAGS_SQL = f"""
SELECT DISTINCT trade_date, isodow(trade_date) >= 6 AS is_weekend,
       trade_date IN {HOLIDAY_SET} AS is_holiday
FROM ({CLEAN})
"""


def day_flags(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.day_flags(c.clean(spark, folder), c.holidays(spark, folder))


TRADING_CALENDAR_SQL = c.trading_days_sql(c.START, c.END)


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days of the default range."""
    return calendar.trading_calendar(spark, c.holidays(spark, folder), c.START, c.END)


TRADING_DAY_QUOTES_SQL = f"""
SELECT * FROM ({CLEAN})
WHERE trade_date BETWEEN {c.sql_date(c.START)} AND {c.sql_date(c.END)}
  AND isodow(trade_date) < 6 AND trade_date NOT IN {HOLIDAY_SET}
"""


def trading_day_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.trading_day_quotes(c.clean(spark, folder), c.holidays(spark, folder), c.START, c.END)


OFF_CALENDAR_SQL = f"""
SELECT symbol, trade_date, close,
       CASE WHEN isodow(trade_date) >= 6 THEN 'weekend' ELSE 'holiday' END AS why
FROM ({CLEAN})
WHERE isodow(trade_date) >= 6 OR trade_date IN {HOLIDAY_SET}
"""


def off_calendar_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.off_calendar_quotes(c.clean(spark, folder), c.holidays(spark, folder))


CALENDAR_GAPS_SQL = f"""
WITH p AS ({CLEAN}),
span AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM p GROUP BY symbol),
grid AS (
  SELECT symbol, CAST(d AS DATE) AS trade_date
  FROM span, range(CAST(f AS TIMESTAMP) + INTERVAL 1 DAY, CAST(l AS TIMESTAMP), INTERVAL 1 DAY) t(d))
SELECT g.symbol, g.trade_date FROM grid g
WHERE isodow(g.trade_date) < 6 AND g.trade_date NOT IN {HOLIDAY_SET}
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.symbol = g.symbol AND p.trade_date = g.trade_date)
"""


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.calendar_gaps(c.clean(spark, folder), c.holidays(spark, folder))


CROSS_SECTION_SQL = f"""
SELECT trade_date, count(DISTINCT symbol) AS symbols FROM ({CLEAN})
WHERE isodow(trade_date) < 6 AND trade_date NOT IN {HOLIDAY_SET}
GROUP BY trade_date
"""


def daily_cross_section_size(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.daily_cross_section_size(c.clean(spark, folder), c.holidays(spark, folder))

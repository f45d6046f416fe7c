"""Trading calendar: weekends, market holidays and the days that trade.

The holiday list is a calendar (a few dates a year) and does not grow with
the price data; joins against it are planned by Spark from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.dates import as_date, is_weekend


# The built-in market holiday list used when no holiday table is given:
# 2017-11-23 to 2019-09-02, as dates in order.
DEFAULT_HOLIDAYS = [
    "2017-11-23", "2017-12-25",
    "2018-01-01", "2018-01-15", "2018-02-19", "2018-03-30", "2018-05-28",
    "2018-07-04", "2018-09-03", "2018-11-22", "2018-12-05", "2018-12-25",
    "2019-01-01", "2019-01-21", "2019-02-18", "2019-04-19", "2019-05-27",
    "2019-07-04", "2019-09-02",
]


def default_holidays(spark: SparkSession) -> DataFrame:
    """The built-in holiday list as a ``holiday, name`` table."""
    return spark.createDataFrame(
        [(as_date(d), None) for d in DEFAULT_HOLIDAYS], "holiday date, name string"
    )


def flag_holidays(df: DataFrame, holidays: DataFrame, col: str = "trade_date") -> DataFrame:
    """Add ``is_weekend`` and ``is_holiday`` for the date column ``col``;
    neither is ever null, and repeated holiday rows count once."""
    hol = holiday_dates(holidays).select(F.col("holiday").alias(col), F.lit(True).alias("_h"))
    return df.join(hol, col, "left").select(
        *df.columns,
        is_weekend(F.col(col)).alias("is_weekend"),
        F.coalesce(F.col("_h"), F.lit(False)).alias("is_holiday"),
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates; names and repeated rows do not matter."""
    return holidays.where(F.col("holiday").isNotNull()).select("holiday").distinct()


def is_trading_day(holidays: DataFrame, df: DataFrame, col: str = "trade_date") -> DataFrame:
    """Keep the rows of ``df`` whose ``col`` is a weekday and not a holiday."""
    hol = holiday_dates(holidays).withColumnRenamed("holiday", col)
    return df.where(~is_weekend(F.col(col))).join(hol, col, "left_anti").select(*df.columns)


def day_flags(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each distinct priced date with its weekend and holiday flags."""
    return flag_holidays(prices.select("trade_date").distinct(), holidays)


def check_range(start, end) -> tuple:
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def trading_calendar(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    """Every weekday of the inclusive range that is not a holiday.

    The range is generated with ``sequence`` over whole dates, so long ranges
    and daylight-saving changes need no special care. ``start`` after ``end``
    raises ``ValueError``.
    """
    s, e = check_range(start, end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e))).alias("trade_date")
    )
    return is_trading_day(holidays, days)


def trading_day_quotes(prices: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Clean prices on trading days of the inclusive range."""
    s, e = as_date(start), as_date(end)
    ranged = prices.where(F.col("trade_date").between(F.lit(s), F.lit(e)))
    return is_trading_day(holidays, ranged)


def trading_quotes(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean prices on trading days, all dates."""
    return is_trading_day(holidays, prices)


def off_calendar_quotes(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean prices dated on a weekend or a holiday, with the reason."""
    hol = holiday_dates(holidays).select(F.col("holiday").alias("trade_date"), F.lit(True).alias("h"))
    weekend = is_weekend(F.col("trade_date"))
    return (
        prices.join(hol, "trade_date", "left")
        .where(weekend | F.col("h").isNotNull())
        .select(
            "symbol", "trade_date", "close",
            F.when(weekend, F.lit("weekend")).otherwise(F.lit("holiday")).alias("why"),
        )
    )


def calendar_gaps(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trading days strictly inside a symbol's history without a clean price.

    Only the runs of missing dates between consecutive prices are expanded,
    so the work grows with the gaps, not with symbols times calendar days.
    A symbol's clean history has at most one row per date, which bounds each
    window partition by the length of the calendar.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("symbol").orderBy("trade_date")
    nxt = prices.select(
        "symbol", "trade_date", F.lead("trade_date").over(w).alias("next_date")
    ).where(F.datediff(F.col("next_date"), F.col("trade_date")) > 1)
    missing = nxt.select(
        "symbol",
        F.explode(
            F.sequence(F.date_add("trade_date", 1), F.date_sub("next_date", 1))
        ).alias("trade_date"),
    )
    return is_trading_day(holidays, missing)


def daily_cross_section_size(prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Number of symbols quoted on each trading day with a quote. The clean
    table has one row per symbol and date, so a plain (partially
    aggregated) count is the distinct count."""
    return trading_quotes(prices, holidays).groupBy("trade_date").agg(F.count(F.lit(1)).alias("symbols"))

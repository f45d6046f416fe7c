"""Named queries on loading, revising and auditing price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.catalog import common as c
from tickfold.operators import adjustments, cleaning, selection, stats, symbols
from tickfold.sources import store, tables

CLEAN_PRICES_SQL = c.CLEAN_PRICES_SQL


QUARANTINE_SQL = """
SELECT "timestamp", symbol, close, exchange, received_at, source_file,
  CASE WHEN "timestamp" IS NULL THEN 'null_timestamp'
       WHEN symbol IS NULL THEN 'null_symbol'
       WHEN close IS NULL THEN 'null_close'
       WHEN NOT isfinite(close) THEN 'nan_close'
       WHEN close <= 0 THEN 'nonpositive_close' END AS reason
FROM price_bars
WHERE "timestamp" IS NULL OR symbol IS NULL OR close IS NULL OR NOT isfinite(close) OR close <= 0
"""


ALL_LINES = "(SELECT * FROM price_bars UNION ALL SELECT * FROM price_updates)"

MERGED_PRICES_SQL = c.clean_prices_sql(ALL_LINES)


PRICES_AS_OF_SQL = c.clean_prices_sql(
    ALL_LINES, f"received_at <= TIMESTAMP '{c.AS_OF.isoformat(sep=' ')}'"
)


def clean_prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table as known at the default moment ``AS_OF``."""
    lines = c.price_bars(spark, folder).unionByName(c.price_updates(spark, folder))
    return cleaning.prices_as_of(lines, c.AS_OF)


CONFLICTING_VERSIONS_SQL = """
WITH v AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS trade_date, close, received_at FROM price_bars
  WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
    AND isfinite(close) AND close > 0)
SELECT symbol, trade_date, count(DISTINCT close) AS versions,
       arg_min(close, (received_at, close)) AS first_close,
       arg_max(close, (received_at, close)) AS final_close
FROM v GROUP BY symbol, trade_date HAVING count(DISTINCT close) >= 2
"""


def conflicting_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.conflicting_versions(c.price_bars(spark, folder))


LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT exchange, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
         date_diff('day', CAST("timestamp" AS DATE), CAST(received_at AS DATE)) AS lag_days
  FROM price_bars WHERE "timestamp" IS NOT NULL)
SELECT exchange, month, count(*) AS lines, count(*) FILTER (WHERE lag_days > 1) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 1) / count(*) AS late_share
FROM d GROUP BY exchange, month
"""


def late_price_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out = cleaning.late_arrivals(c.price_bars(spark, folder))
    return out


SYMBOL_COVERAGE_SQL = f"""
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days
FROM ({CLEAN_PRICES_SQL}) GROUP BY symbol
"""


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return selection.symbol_coverage(c.clean(spark, folder))


def suspect_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Closes ten times off both neighbouring days."""
    return cleaning.suspect_prices(c.clean(spark, folder))


def adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The clean prices with closes adjusted for splits and dividends."""
    return adjustments.adjust_prices(c.clean(spark, folder), c.corporate_actions(spark, folder))


SYMBOL_UNIVERSE_SQL = f"SELECT DISTINCT symbol FROM ({CLEAN_PRICES_SQL})"


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    return selection.symbol_universe(c.clean(spark, folder))


PRICES_IN_RANGE_SQL = f"""
SELECT * FROM ({CLEAN_PRICES_SQL})
WHERE trade_date BETWEEN {c.sql_date(c.START)} AND {c.sql_date(c.END)}
"""


def prices_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return selection.prices_in_range(c.clean(spark, folder), c.START, c.END)


def approx_universe_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct symbols per exchange and month of valid lines."""
    valid = cleaning.valid_lines(c.price_bars(spark, folder))
    return stats.approx_universe_size(valid)


# Jobs that write: the load, the quarantine, the merge and the stream.
# Each call works in a fresh folder under the session's shared work folder.


def _job_folder(spark: SparkSession, name: str) -> str:
    import uuid

    from tickfold.session import work_path

    return work_path(spark, name, uuid.uuid4().hex)


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``price_bars`` into a stored clean table (invalid lines to the
    quarantine, one row per key checked before publishing) and read it back."""
    work = _job_folder(spark, "load_prices")
    store.load_lines(spark, c.price_bars(spark, folder), f"{work}/clean_prices", f"{work}/quarantine", "price_bars")
    return store.read_clean(spark, f"{work}/clean_prices")


def quarantine_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected lines of ``price_bars`` with their reasons and read them back."""
    work = _job_folder(spark, "quarantine_prices")
    store.write_quarantine(c.price_bars(spark, folder), f"{work}/quarantine", "price_bars")
    return store.read_quarantine(spark, f"{work}/quarantine", "price_bars").drop("batch")


def merge_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``price_bars``, then upsert the ``price_updates`` delivery in place."""
    work = _job_folder(spark, "merge_price_updates")
    table, quarantine = f"{work}/clean_prices", f"{work}/quarantine"
    store.load_lines(spark, c.price_bars(spark, folder), table, quarantine, "price_bars")
    store.load_lines(spark, c.price_updates(spark, folder), table, quarantine, "price_updates")
    return store.read_clean(spark, table)


STREAM_PRICE_INGEST_SQL = MERGED_PRICES_SQL


def stream_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``price_bars``, then ingest ``price_updates`` as a file stream
    until it is drained, and read the resulting clean table."""
    from tickfold.streaming import ingest

    work = _job_folder(spark, "stream_price_ingest")
    table, quarantine = f"{work}/clean_prices", f"{work}/quarantine"
    store.load_lines(spark, c.price_bars(spark, folder), table, quarantine, "price_bars")
    ingest.ingest_price_stream(
        spark, tables.table_path(folder, "price_updates"), table, quarantine, f"{work}/checkpoint"
    )
    return store.read_clean(spark, table)


STREAM_SELL_SIGNALS_SQL = f"""
WITH m AS ({MERGED_PRICES_SQL}),
u AS (SELECT DISTINCT symbol, CAST("timestamp" AS DATE) AS trade_date FROM price_updates
      WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
        AND isfinite(close) AND close > 0),
p AS (SELECT symbol, quantile_disc(close, 0.75) AS p75 FROM ({CLEAN_PRICES_SQL}) GROUP BY symbol)
SELECT m.symbol, m.trade_date, m.close, p.p75, coalesce(m.close > p.p75, false) AS sell
FROM m JOIN u USING (symbol, trade_date) LEFT JOIN p USING (symbol)
WHERE isodow(m.trade_date) < 6
  AND m.trade_date NOT IN (SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)
"""


def stream_sell_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Store each symbol's whole-history p75 of ``price_bars``, then stream
    ``price_updates`` and keep a signal per touched trading-day key."""
    from tickfold.streaming import ingest

    work = _job_folder(spark, "stream_sell_signals")
    table, quarantine = f"{work}/clean_prices", f"{work}/quarantine"
    bars = c.price_bars(spark, folder)
    store.load_lines(spark, bars, table, quarantine, "price_bars")
    stats.close_quantiles(store.read_clean(spark, table), {"p75": 0.75}).write.parquet(f"{work}/p75")
    ingest.stream_sell_signals(
        spark, tables.table_path(folder, "price_updates"), table, quarantine, f"{work}/signals",
        spark.read.parquet(f"{work}/p75"), c.holidays(spark, folder), f"{work}/checkpoint",
    )
    return ingest.read_signals(spark, f"{work}/signals")


# Unicode's white space characters, for engines whose patterns know ASCII only.
_SPACES = " || ".join(
    f"chr({n})" for n in (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)

REPAIRED_PRICES_SQL = f"""
SELECT proper AS symbol, trade_date, close, symbol <> proper AS repaired FROM (
  SELECT *, row_number() OVER (PARTITION BY proper, trade_date
                               ORDER BY received_at DESC, close DESC, symbol = proper DESC) AS rn
  FROM (SELECT symbol, CAST("timestamp" AS DATE) AS trade_date, close, received_at,
               translate(trim(symbol, {_SPACES}), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS proper
        FROM price_bars
        WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL AND isfinite(close) AND close > 0)
) WHERE rn = 1
"""


def repair_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The clean prices with mistyped symbols joined to the proper ones; the
    mistyped ones are stored as a list for the owners of the feeds."""
    lines = c.price_bars(spark, folder)
    symbols.mistyped_symbols(lines).write.parquet(f"{_job_folder(spark, 'repair_symbols')}/mistyped_symbols")
    return symbols.repaired_prices(lines)

"""Named queries on seeded draws: the pool, loss samples and baskets.

Draws come from the seeded hash of ``tickfold.functions.hashing``, so the
same seed picks the same rows on any cluster; the SQL beside each query
recomputes the hash and states exactly which rows are picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.catalog import common as c
from tickfold.catalog import stats as cst
from tickfold.functions.hashing import sql_seeded_hash as h
from tickfold.operators import calendar, risk, sampling, selection

CLEAN = c.CLEAN_PRICES_SQL

POOL_SQL = f"""
WITH u AS (SELECT DISTINCT symbol FROM ({CLEAN})),
i AS (SELECT symbol, row_number() OVER (ORDER BY {h(0, 'bucket', 'symbol')} % {sampling.INDEX_BUCKETS}, symbol) - 1
             AS idx FROM u),
n AS (SELECT count(*) AS n FROM u),
d AS (SELECT range + 1 AS draw FROM range({c.POOL_SIZE}))
SELECT d.draw, i.symbol FROM d CROSS JOIN n JOIN i ON i.idx = {h(c.SEED, 'pool', 'd.draw')} % n.n
"""


def pool(spark: SparkSession, prices: DataFrame) -> DataFrame:
    return sampling.sample_pool(spark, prices, c.POOL_SIZE, c.SEED)


def sample_pool(spark: SparkSession, folder: str) -> DataFrame:
    """The default pool: ``POOL_SIZE`` draws with replacement."""
    return pool(spark, c.clean(spark, folder))


def history_draws_sql(history: str, wanted: str, keys: str = "symbol", seed: int | str = c.SEED) -> str:
    """Loss samples drawn by position: ``draw_history`` in SQL. ``history`` has
    ``symbol, trade_date, close``, ``wanted`` has ``keys`` and the sample size
    ``k``. Floyd's algorithm picks the observations."""
    pick = f"{h(seed, 'obs', 'symbol', 'j')} % (j + 1)"
    return f"""
SELECT d.*, hist.trade_date, hist.close
FROM (SELECT {keys}, false AS anchor,
             unnest(list_reduce(range(n - least(k, n), n),
               lambda acc, j: CASE WHEN list_contains(acc, {pick}) THEN list_append(acc, j)
                                   ELSE list_append(acc, {pick}) END,
               []::BIGINT[])) AS pos
      FROM ({wanted}) JOIN (SELECT symbol, count(*) AS n FROM ({history}) GROUP BY symbol) USING (symbol)
      UNION ALL
      SELECT {keys}, true, {h(seed, 'anchor', 'symbol')} % n
      FROM ({wanted}) JOIN (SELECT symbol, count(*) AS n FROM ({history}) GROUP BY symbol) USING (symbol)) d
JOIN (SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS pos
      FROM ({history})) hist USING (symbol, pos)
"""


def sampled_loss_sql(draws: str, keys: str = "symbol") -> str:
    """Average loss of drawn observations against their anchor."""
    return f"""
SELECT {keys}, avg(CASE WHEN o.trade_date < a.d0 THEN o.close - a.c0 ELSE a.c0 - o.close END) AS avg_loss
FROM (SELECT {keys}, trade_date, close FROM ({draws}) WHERE NOT anchor) o
JOIN (SELECT {keys}, trade_date AS d0, close AS c0 FROM ({draws}) WHERE anchor) a USING ({keys})
GROUP BY {keys}
"""


def _draws_sql(where: str = "TRUE") -> str:
    """The default draws from clean prices passing ``where``."""
    prices = f"SELECT * FROM ({CLEAN}) WHERE {where}"
    return history_draws_sql(prices, f"SELECT DISTINCT symbol, {c.SAMPLE_SIZE} AS k FROM ({prices})")


SAMPLE_OBSERVATIONS_SQL = f"SELECT symbol, trade_date, close FROM ({_draws_sql()}) WHERE NOT anchor"


def sample_observations(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_observations(c.clean(spark, folder), c.SAMPLE_SIZE, c.SEED)


SAMPLE_ANCHOR_SQL = f"SELECT symbol, trade_date, close FROM ({_draws_sql()}) WHERE anchor"


def sample_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.sample_anchor(c.clean(spark, folder), c.SEED)


RESTRICT_TO_POOL_SQL = f"""
SELECT * FROM ({CLEAN}) WHERE symbol IN (SELECT symbol FROM ({POOL_SQL}))
"""


def restrict_to_pool(spark: SparkSession, folder: str) -> DataFrame:
    prices = c.clean(spark, folder)
    return selection.restrict_to_pool(prices, pool(spark, prices))


def prices_for_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """History of a watch list: the default pool's draws (repeats included)
    plus a name that is not in the data. The list has ``POOL_SIZE + 1``
    entries, a parameter-sized value, so it is held in the plan."""
    prices = c.clean(spark, folder)
    names = [r["symbol"] for r in pool(spark, prices).collect()] + [c.ABSENT_SYMBOL]
    return selection.prices_for_symbols(spark, prices, names)


PRICES_FOR_SYMBOLS_SQL = RESTRICT_TO_POOL_SQL


def sampled_profile_sql(where: str = "TRUE") -> str:
    """``symbol_profile`` in SQL over clean prices passing ``where``."""
    return f"""
WITH p AS (SELECT * FROM ({CLEAN}) WHERE {where}),
l AS ({sampled_loss_sql(_draws_sql(where))}),
m AS (SELECT min(avg_loss) AS m FROM l),
s AS (SELECT symbol, avg(close) AS avg_close, max(close) AS max_close,
             quantile_disc(close, 0.25) AS p25, quantile_disc(close, 0.50) AS p50,
             quantile_disc(close, 0.75) AS p75, quantile_disc(close, 0.95) AS p95
      FROM p GROUP BY symbol)
SELECT s.symbol, s.avg_close, s.max_close, s.p25, s.p50, s.p75, s.p95, l.avg_loss,
       CASE WHEN m > 0 THEN l.avg_loss ELSE l.avg_loss + abs(m) + 1 END AS risk
FROM s JOIN l USING (symbol), m
"""


SYMBOL_PROFILE_SQL = f"""
SELECT symbol, avg_close, max_close, p25, p50, p75, p95,
       avg_loss, risk
FROM ({sampled_profile_sql()})
"""


def symbol_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled profile of every symbol with the default sample size and seed."""
    out = risk.symbol_profile(c.clean(spark, folder), c.SAMPLE_SIZE, c.SEED)
    return out


def pool_quotes(spark: SparkSession, folder: str):
    """The default pool's whole history and its trading-day quotes in range."""
    prices = c.clean(spark, folder)
    pooled = selection.restrict_to_pool(prices, pool(spark, prices))
    quotes = calendar.trading_day_quotes(pooled, c.holidays(spark, folder), c.START, c.END)
    return pooled, quotes


def sample_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each default run's basket on each trading day of the default range."""
    _, quotes = pool_quotes(spark, folder)
    return sampling.sample_baskets(spark, quotes, c.RUNS, c.SEED)

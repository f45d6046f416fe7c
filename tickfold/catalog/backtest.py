"""Named queries on the portfolio replay.

The single-portfolio queries use a deterministic basket (every quoted symbol)
and the full-history profile, so their results are fixed by the tables; the
run queries draw pools and baskets from the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.scalars import literal_of

from tickfold.catalog import common as c
from tickfold.catalog import sampling as csa
from tickfold.catalog import stats as cst
from tickfold.catalog.prices import ALL_LINES, MERGED_PRICES_SQL
from tickfold.operators import adjustments, cleaning, risk, sampling, selection, calendar, symbols
from tickfold.plans import backtest, batch, jobs, portfolio_range, reports, walk_forward
from tickfold.session import cut

HOLIDAY_SET = cst.HOLIDAY_SET


def _single(spark: SparkSession, folder: str, start=c.START, end=c.END, on_missing=c.ON_MISSING):
    holidays = c.holidays(spark, folder)
    backtest.range_calendar(spark, holidays, start, end)
    enriched = cst.enriched(spark, folder, start, end)
    return backtest.single_portfolio(spark, enriched, holidays, start, end, c.FUND, on_missing)


_WEIGHTS_SQL = f"""
WITH q AS ({cst.ENRICHED_RAW_SQL}),
t AS (SELECT trade_date, sum(risk) AS L, count(*) AS n FROM q GROUP BY trade_date)
SELECT symbol, trade_date, close, p75, risk,
       CASE WHEN n = 1 THEN 1.0 ELSE (L - risk) / ((n - 1) * L) END AS weight
FROM q JOIN t USING (trade_date)
"""

INITIAL_ALLOCATION_SQL = f"""
WITH w AS ({_WEIGHTS_SQL})
SELECT trade_date, symbol, close, weight * {c.FUND} / close AS shares
FROM w WHERE trade_date = (SELECT min(trade_date) FROM w)
"""


def initial_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Day-one positions of the default backtest."""
    w = risk.loss_weights(cst.enriched(spark, folder), ["trade_date"])
    first = literal_of(w.select(F.min("trade_date")))
    return w.where(F.col("trade_date") == first).select(
        "trade_date", "symbol", "close", (F.col("weight") * F.lit(c.FUND) / F.col("close")).alias("shares")
    )


def replay_sql(select: str, on_missing: str = c.ON_MISSING, start=c.START, end=c.END) -> str:
    """The single-portfolio replay as a recursive query, one day per step.

    ``h(day_no, symbol, shares, close)`` holds every symbol's shares after
    trading (0 when not held) and its mark; ``g`` is the day grid of quotes,
    p75 and weights; ``days`` numbers the trading days. ``select`` reads them.
    """
    drop = "TRUE" if on_missing == "drop" else "FALSE"
    return f"""
WITH RECURSIVE
w AS (SELECT * FROM ({_WEIGHTS_SQL}) WHERE trade_date BETWEEN {c.sql_date(start)} AND {c.sql_date(end)}),
cal AS ({c.trading_days_sql(start, end)}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
         FROM cal WHERE trade_date >= (SELECT min(trade_date) FROM w)),
syms AS (SELECT DISTINCT symbol FROM w),
g AS (SELECT s.symbol, d.day_no, d.trade_date, w.close, w.p75, w.weight
      FROM syms s CROSS JOIN days d LEFT JOIN w ON w.symbol = s.symbol AND w.trade_date = d.trade_date),
h(day_no, symbol, shares, close) AS (
  SELECT day_no, symbol, coalesce(weight * {c.FUND} / close, 0.0), close FROM g WHERE day_no = 1
  UNION ALL
  SELECT g.day_no, g.symbol,
         CASE WHEN g.close > g.p75 THEN 0.0
              WHEN g.close IS NULL AND {drop} THEN 0.0
              ELSE h.shares END
         + coalesce(g.weight / g.close, 0.0)
           * sum(CASE WHEN g.close > g.p75 THEN h.shares * g.close ELSE 0.0 END) OVER (),
         CASE WHEN {drop} THEN g.close ELSE coalesce(g.close, h.close) END
  FROM h JOIN g ON g.symbol = h.symbol AND g.day_no = h.day_no + 1),
held AS (SELECT d.trade_date, g.symbol, g.day_no, g.close AS qclose, g.p75, g.weight,
                hp.shares AS prev_shares, hp.close AS prev_close
         FROM h hp JOIN g ON g.symbol = hp.symbol AND g.day_no = hp.day_no + 1
         JOIN days d ON d.day_no = g.day_no
         WHERE hp.shares > 0)
{select}
"""


_HOLDINGS_SELECT = "SELECT d.trade_date, h.symbol, h.close, h.shares FROM h JOIN days d USING (day_no) WHERE h.shares > 0"


BACKTEST_HOLDINGS_SQL = f"""
SELECT trade_date, symbol, close, shares FROM ({replay_sql(_HOLDINGS_SELECT)})
"""


def _folder(spark: SparkSession, name: str) -> str:
    import uuid

    from tickfold.session import work_path

    return work_path(spark, name, uuid.uuid4().hex)


def stored_single(spark: SparkSession, folder: str) -> str:
    """Replay the default single-portfolio backtest and store its holdings and
    valuations partitioned by trade date; returns the output folder. Start
    after end and a range without trading days are rejected before any
    price work."""
    work = _folder(spark, "backtest")
    jobs.write_backtest(work, _single(spark, folder).holdings())
    return work


def backtest_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily holdings of the default single-portfolio backtest, as stored."""
    stored = spark.read.schema(jobs.STORED_HOLDING).parquet(f"{stored_single(spark, folder)}/holdings")
    return stored.select("trade_date", "symbol", "close", "shares")


BACKTEST_VALUATIONS_SQL = f"""
SELECT trade_date, sum(shares * close) AS value FROM ({replay_sql(_HOLDINGS_SELECT)}) GROUP BY trade_date
"""

_DROP = "TRUE" if c.ON_MISSING == "drop" else "FALSE"

SELL_POSITIONS_SQL = replay_sql(f"""
SELECT trade_date, symbol,
       CASE WHEN {_DROP} THEN qclose ELSE coalesce(qclose, prev_close) END AS close,
       prev_shares AS shares, qclose IS NOT NULL AS quoted, coalesce(qclose > p75, false) AS sell
FROM held WHERE NOT {_DROP} OR qclose IS NOT NULL
""")

_PROCEEDS = "SELECT trade_date, sum(CASE WHEN qclose > p75 THEN prev_shares * qclose ELSE 0.0 END) AS cash FROM held GROUP BY trade_date"

SALE_PROCEEDS_SQL = replay_sql(f"SELECT trade_date, cash FROM ({_PROCEEDS})")

REINVEST_SQL = replay_sql(f"""
SELECT w.trade_date, w.symbol, w.close, w.weight * p.cash / w.close AS bought
FROM ({_PROCEEDS}) p JOIN w USING (trade_date) WHERE p.cash > 0
""")

REBALANCE_DAY_SQL = replay_sql(f"""
SELECT h.symbol, h.close, h.shares FROM h JOIN days d USING (day_no)
WHERE h.shares > 0 AND d.trade_date = {c.sql_date(c.REBALANCE_DAY)}
""")


def backtest_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value of the default single-portfolio backtest, as stored beside
    its holdings."""
    stored = spark.read.schema(jobs.STORED_VALUATION).parquet(f"{stored_single(spark, folder)}/valuations")
    return stored.select("trade_date", "value")


def _value_curve(spark: SparkSession, prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily value of the default backtest, profile included, on any prices."""
    backtest.range_calendar(spark, holidays, c.START, c.END)
    enriched = cst.enriched_prices(prices, holidays, c.START, c.END)
    replayed = backtest.single_portfolio(spark, enriched, holidays, c.START, c.END, c.FUND)
    return replayed.valuations().select("trade_date", "value")


def adjusted_backtest_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value of the same backtest on closes adjusted for splits and
    dividends, so that a split is neither a loss nor a reason to keep."""
    prices = adjustments.adjusted_closes(c.clean(spark, folder), c.corporate_actions(spark, folder))
    return _value_curve(spark, prices, c.holidays(spark, folder))


def repaired_backtest_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value of the same backtest with prices of mistyped symbols moved
    to the proper ones, so that no phantom symbol is bought."""
    return _value_curve(spark, symbols.repaired_prices(c.price_bars(spark, folder)), c.holidays(spark, folder))


REVISION_EFFECT_SQL = f"""
SELECT trade_date, b.value AS reported_value, a.value AS revised_value, coalesce(n, 0) AS changed_quotes
FROM ({BACKTEST_VALUATIONS_SQL}) b
FULL JOIN ({BACKTEST_VALUATIONS_SQL.replace("FROM price_bars", "FROM " + ALL_LINES)}) a USING (trade_date)
LEFT JOIN (SELECT trade_date, count(*) AS n
           FROM ({MERGED_PRICES_SQL}) m LEFT JOIN ({c.CLEAN_PRICES_SQL}) o USING (symbol, trade_date)
           WHERE m.close IS DISTINCT FROM o.close GROUP BY trade_date) USING (trade_date)
"""


def revision_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The default backtest before and after the price revisions, day by day."""
    holidays = c.holidays(spark, folder)
    stored = cut(cleaning.clean_prices_stored(c.price_bars(spark, folder)))
    revised = cut(cleaning.merge_updates(stored, c.price_updates(spark, folder)))
    curves = [_value_curve(spark, prices, holidays) for prices in (stored, revised)]
    return reports.revision_effect(*curves, stored, revised)


STALE_VALUE_SQL = replay_sql(f"""
, tq AS (SELECT symbol, trade_date FROM ({c.CLEAN_PRICES_SQL}) WHERE isodow(trade_date) < 6 AND trade_date NOT IN {HOLIDAY_SET}),
a AS (SELECT x.trade_date, x.shares * x.close AS value,
             (SELECT max(trade_date) FROM tq WHERE tq.symbol = x.symbol AND tq.trade_date <= x.trade_date) AS latest,
             (SELECT max(trade_date) FROM tq WHERE tq.symbol = x.symbol) AS last
      FROM ({_HOLDINGS_SELECT}) x)
SELECT trade_date, sum(value) AS value, sum(CASE WHEN latest < trade_date THEN value ELSE 0 END) AS unquoted_value,
       sum(CASE WHEN last < trade_date THEN value ELSE 0 END) AS gone_value,
       CAST(max(trade_date - latest) AS INTEGER) AS oldest_days
FROM a GROUP BY trade_date
""", on_missing="carry")


def stale_value_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Value of the default backtest that sits in symbols no longer quoted."""
    holdings = _single(spark, folder, on_missing="carry").holdings()
    return reports.stale_value_by_day(holdings, calendar.trading_quotes(c.clean(spark, folder), c.holidays(spark, folder)))


def forecast_portfolio_value(spark: SparkSession, folder: str) -> DataFrame:
    """The range in which the default backtest's last portfolio will probably
    be worth a month later."""
    holdings = cut(_single(spark, folder, on_missing="carry").holdings())
    last = literal_of(holdings.select(F.max("trade_date")))
    history = cst.reliable_adjusted_prices(spark, folder).where(F.col("trade_date") <= last)
    return portfolio_range.forecast_portfolio_value(holdings.where(F.col("trade_date") == last), history, seed=c.SEED)


def profit_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """What each symbol earned or lost in the default backtest."""
    replayed = _single(spark, folder, on_missing="carry")
    return replayed.profit_by_symbol().select("symbol", "days_held", "profit", "end_value")


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The default backtest with monthly profiles of earlier prices only,
    beside keeping the first purchase."""
    return walk_forward.walk_forward_backtest(
        spark, c.clean(spark, folder), c.holidays(spark, folder), c.START, c.END, c.FUND
    )


def sell_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).sell_positions().select(
        "trade_date", "symbol", "close", "shares", "quoted", "sell"
    )


def sale_proceeds(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).sale_proceeds().select("trade_date", "cash")


def reinvest(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).reinvestments().select(
        "trade_date", "symbol", "close", "bought"
    )


def rebalance_day(spark: SparkSession, folder: str) -> DataFrame:
    """One trading step on the default day: kept positions plus purchases."""
    rep = _single(spark, folder)
    day = F.lit(c.REBALANCE_DAY)
    kept = rep.sell_positions().where((F.col("trade_date") == day) & ~F.col("sell")).select(
        "symbol", "close", "shares"
    )
    bought = rep.reinvestments().where(F.col("trade_date") == day).select(
        "symbol", "close", F.col("bought").alias("shares")
    )
    merged = kept.unionByName(bought).groupBy("symbol").agg(
        F.max("close").alias("close"), F.sum("shares").alias("shares")
    )
    return merged.where(F.col("shares") > 0).select("symbol", "close", "shares")


HOLDING_EXPOSURE_SQL = replay_sql(f"""
SELECT hd.trade_date, x.exchange, sum(hd.shares * hd.close) AS value,
       sum(hd.shares * hd.close) / max(t.total) AS share
FROM ({_HOLDINGS_SELECT}) hd LEFT JOIN ({cst.SYMBOL_EXCHANGE_SQL}) x USING (symbol)
JOIN (SELECT trade_date, sum(shares * close) AS total FROM ({_HOLDINGS_SELECT}) GROUP BY trade_date) t
  USING (trade_date)
GROUP BY hd.trade_date, x.exchange
""")


def holding_exposure_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's portfolio value per listing exchange."""
    rep = _single(spark, folder)
    exch = cleaning.symbol_exchange(c.price_bars(spark, folder))
    h = rep.holdings().join(exch, "symbol", "left")
    per = h.groupBy("trade_date", "exchange").agg(F.sum(F.col("shares") * F.col("close")).alias("value"))
    total = rep.valuations().select("trade_date", F.col("value").alias("total"))
    return per.join(total, "trade_date").select(
        "trade_date", "exchange", "value",
        (F.col("value") / F.col("total")).alias("share"),
    )


EXTEND_BACKTEST_SQL = replay_sql(f"""
SELECT trade_date, symbol, close, shares FROM ({_HOLDINGS_SELECT})
WHERE trade_date > {c.sql_date(c.EXTEND_END1)}
""")


def extend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the default backtest up to ``EXTEND_END1``, extend it in two
    daily-production steps to ``EXTEND_MID`` and ``END``, and return the
    appended holdings (days after ``EXTEND_END1``)."""
    work = _folder(spark, "extend_backtest")
    holidays = c.holidays(spark, folder)
    jobs.write_backtest(work, _single(spark, folder, c.START, c.EXTEND_END1).holdings())
    enriched = cst.enriched(spark, folder, c.START, c.END)
    for step_end in (c.EXTEND_MID, c.END):
        jobs.extend_stored_backtest(spark, work, enriched, holidays, step_end, c.ON_MISSING)
    stored = spark.read.schema(jobs.STORED_HOLDING).parquet(f"{work}/holdings")
    return stored.where(F.col("trade_date") > F.lit(c.EXTEND_END1)).select(
        "trade_date", "symbol", "close", "shares"
    )


# Many-run queries: values depend on the seeded draws.


def _run_settings(spark: SparkSession, holidays: DataFrame, end=c.END) -> DataFrame:
    return batch.parameter_settings(
        spark, holidays, c.START, end, c.POOL_SIZE, c.RUNS, c.SAMPLE_SIZE, c.FUND, c.SEED, c.ON_MISSING
    )


def _runs(spark: SparkSession, folder: str, end=c.END) -> backtest.Replay:
    """The default runs, replayed by the batch plan as a batch of one."""
    prices, holidays = c.clean(spark, folder), c.holidays(spark, folder)
    return batch.run_requests(spark, prices, holidays, _run_settings(spark, holidays, end))


def extend_backtest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the default runs up to ``EXTEND_END1``, carry every run on in two
    steps to ``EXTEND_MID`` and ``END``, each buying its own random baskets,
    and return the appended holdings (days after ``EXTEND_END1``)."""
    work = _folder(spark, "extend_backtest_runs")
    holidays = c.holidays(spark, folder)
    jobs.write_backtest(work, _runs(spark, folder, c.EXTEND_END1).holdings())
    quotes = batch.request_quotes(spark, c.clean(spark, folder), holidays, _run_settings(spark, holidays))
    baskets = sampling.sample_baskets(spark, quotes, c.RUNS, c.SEED)
    for step_end in (c.EXTEND_MID, c.END):
        jobs.extend_stored_backtest(spark, work, quotes, holidays, step_end, c.ON_MISSING, baskets)
    stored = spark.read.schema(jobs.STORED_HOLDING).parquet(f"{work}/holdings")
    return stored.where(F.col("trade_date") > F.lit(c.EXTEND_END1)).select(
        "run_id", "trade_date", "symbol", "close", "shares"
    )


def _settings_runs_sql(select: str, levels, sizes) -> str:
    """Runs of the default backtest for every setting of a grid of sell
    levels and basket sizes, as one recursive query: the pool, its sampled
    profile, each run's seeded baskets (Floyd's algorithm over the day's
    numbered quotes), and the replay one day per step for all settings and
    runs at once. Setting ids number levels, then sizes, from 1. ``select``
    reads ``h(setting_id, run_id, day_no, symbol, shares, close)``, ``days``
    and ``st(setting_id, level_pos, level, min_size, max_size)``."""
    from tickfold.catalog import sampling as csa
    from tickfold.functions.hashing import sql_seeded_hash as hh
    from tickfold.operators.sampling import INDEX_BUCKETS

    drop = "TRUE" if c.ON_MISSING == "drop" else "FALSE"
    pick = f"{hh(c.SEED, 'basket', 'run_id', 'trade_date', 'j')} % (j + 1)"
    grid = ", ".join(
        f"({i * len(sizes) + k + 1}, {i + 1}, {float(level)!r}, {mn}, {mx})"
        for i, level in enumerate(levels)
        for k, (mn, mx) in enumerate(sizes)
    )
    level_list = ", ".join(repr(float(x)) for x in levels)
    return f"""
WITH RECURSIVE
st AS (SELECT setting_id, level_pos, CAST(level AS DOUBLE) AS level, min_size, max_size
       FROM (VALUES {grid}) t(setting_id, level_pos, level, min_size, max_size)),
pool AS ({csa.POOL_SQL}),
prof AS ({csa.sampled_profile_sql("symbol IN (SELECT symbol FROM pool)")}),
thr AS (SELECT symbol, quantile_disc(close, [{level_list}]) AS qs FROM ({c.CLEAN_PRICES_SQL})
        WHERE symbol IN (SELECT symbol FROM pool) GROUP BY symbol),
q0 AS (SELECT p.symbol, p.trade_date, p.close, prof.risk
       FROM ({c.CLEAN_PRICES_SQL}) p JOIN prof USING (symbol)
       WHERE p.trade_date BETWEEN {c.sql_date(c.START)} AND {c.sql_date(c.END)}
         AND isodow(p.trade_date) < 6 AND p.trade_date NOT IN {HOLIDAY_SET}),
q AS (SELECT st.setting_id, q0.symbol, q0.trade_date, q0.close, thr.qs[st.level_pos] AS p75
      FROM q0 JOIN thr USING (symbol) CROSS JOIN st),
cal AS ({c.trading_days_sql(c.START, c.END)}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
         FROM cal WHERE trade_date >= (SELECT min(trade_date) FROM q0)),
runs AS (SELECT st.setting_id, r.range + 1 AS run_id, st.min_size, st.max_size
         FROM st CROSS JOIN range({c.RUNS}) r),
nq AS (SELECT trade_date, symbol, risk,
              row_number() OVER (PARTITION BY trade_date
                                 ORDER BY {hh(0, 'bucket', 'symbol')} % {INDEX_BUCKETS}, symbol) - 1 AS idx
       FROM q0),
qd AS (SELECT trade_date, count(*) AS qn FROM q0 GROUP BY trade_date),
rd AS (SELECT r.setting_id, r.run_id, qd.trade_date, qd.qn,
              least(r.min_size + {hh(c.SEED, 'size', 'r.run_id', 'qd.trade_date')} % (r.max_size - r.min_size + 1),
                    qd.qn) AS m
       FROM runs r CROSS JOIN qd),
picks AS (SELECT setting_id, run_id, trade_date,
                 unnest(list_reduce(range(qn - m, qn),
                   lambda acc, j: CASE WHEN list_contains(acc, {pick}) THEN list_append(acc, j)
                                       ELSE list_append(acc, {pick}) END,
                   []::BIGINT[])) AS idx
          FROM rd),
basket AS (SELECT k.setting_id, k.run_id, k.trade_date, nq.symbol, nq.risk
           FROM picks k JOIN nq USING (trade_date, idx)),
bt AS (SELECT setting_id, run_id, trade_date, sum(risk) AS L, count(*) AS n
       FROM basket GROUP BY setting_id, run_id, trade_date),
d1 AS (SELECT trade_date, sum(risk) AS L, count(*) AS n FROM q0
       WHERE trade_date = (SELECT min(trade_date) FROM q0) GROUP BY trade_date),
wts AS (
  SELECT r.setting_id, r.run_id, q0.trade_date, q0.symbol,
         CASE WHEN d1.n = 1 THEN 1.0 ELSE (d1.L - q0.risk) / ((d1.n - 1) * d1.L) END AS weight
  FROM q0 JOIN d1 USING (trade_date) CROSS JOIN runs r
  UNION ALL
  SELECT b.setting_id, b.run_id, b.trade_date, b.symbol,
         CASE WHEN bt.n = 1 THEN 1.0 ELSE (bt.L - b.risk) / ((bt.n - 1) * bt.L) END
  FROM basket b JOIN bt USING (setting_id, run_id, trade_date)
  WHERE b.trade_date > (SELECT min(trade_date) FROM q0)),
syms AS (SELECT DISTINCT symbol FROM q0),
g AS (SELECT r.setting_id, r.run_id, s.symbol, d.day_no, d.trade_date, q.close, q.p75, w.weight
      FROM runs r CROSS JOIN syms s CROSS JOIN days d
      LEFT JOIN q ON q.setting_id = r.setting_id AND q.symbol = s.symbol AND q.trade_date = d.trade_date
      LEFT JOIN wts w ON w.setting_id = r.setting_id AND w.run_id = r.run_id AND w.symbol = s.symbol
                     AND w.trade_date = d.trade_date),
h(setting_id, run_id, day_no, symbol, shares, close) AS (
  SELECT setting_id, run_id, day_no, symbol, coalesce(weight * {c.FUND} / close, 0.0), close
  FROM g WHERE day_no = 1
  UNION ALL
  SELECT g.setting_id, g.run_id, g.day_no, g.symbol,
         CASE WHEN g.close > g.p75 THEN 0.0
              WHEN g.close IS NULL AND {drop} THEN 0.0
              ELSE h.shares END
         + coalesce(g.weight / g.close, 0.0)
           * sum(CASE WHEN g.close > g.p75 THEN h.shares * g.close ELSE 0.0 END)
             OVER (PARTITION BY g.setting_id, g.run_id),
         CASE WHEN {drop} THEN g.close ELSE coalesce(g.close, h.close) END
  FROM h JOIN g ON g.setting_id = h.setting_id AND g.run_id = h.run_id AND g.symbol = h.symbol
                AND g.day_no = h.day_no + 1)
{select}
"""


def _runs_sql(select: str) -> str:
    """The default runs: the one setting of level 0.75 and baskets of 3 to 6."""
    return _settings_runs_sql(select, (0.75,), ((3, 6),))


BACKTEST_RUNS_SQL = _runs_sql(
    "SELECT h.run_id, d.trade_date, sum(h.shares * h.close) AS value "
    "FROM h JOIN days d USING (day_no) WHERE h.shares > 0 GROUP BY h.run_id, d.trade_date"
)


_VALUES_SELECT = (
    "SELECT h.run_id, d.trade_date, sum(h.shares * h.close) AS value "
    "FROM h JOIN days d USING (day_no) WHERE h.shares > 0 GROUP BY h.run_id, d.trade_date"
)

EXTEND_BACKTEST_RUNS_SQL = _runs_sql(f"""
SELECT h.run_id, d.trade_date, h.symbol, h.close, h.shares
FROM h JOIN days d USING (day_no) WHERE h.shares > 0 AND d.trade_date > {c.sql_date(c.EXTEND_END1)}
""")

SAMPLE_BASKETS_SQL = _runs_sql("SELECT run_id, trade_date, symbol FROM basket")

RUN_SUMMARY_SQL = _runs_sql(f"""
, v AS ({_VALUES_SELECT}),
s AS (SELECT run_id, count(*) AS days, arg_min(value, trade_date) AS fv, arg_max(value, trade_date) AS lv,
             min(value) AS min_value, max(value) AS max_value FROM v GROUP BY run_id)
SELECT run_id, days, fv AS first_value, lv AS last_value, min_value, max_value,
       CAST(rank() OVER (ORDER BY lv DESC) AS INTEGER) AS rank
FROM s
""")

VALUE_BANDS_SQL = _runs_sql(f"""
, v AS ({_VALUES_SELECT})
SELECT trade_date, count(*) AS runs, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       quantile_disc(value, 0.5) AS p50_value
FROM v GROUP BY trade_date
""")

RUN_DRAWDOWNS_SQL = _runs_sql(f"""
, v AS ({_VALUES_SELECT}),
cv AS (SELECT run_id, trade_date, value,
              max(value) OVER w AS peak_value,
              arg_max(trade_date, (value, trade_date)) OVER w AS peak_date
       FROM v WINDOW w AS (PARTITION BY run_id ORDER BY trade_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT *, value / peak_value - 1.0 AS drawdown FROM cv)
SELECT run_id, min(drawdown) AS max_drawdown,
       arg_min(peak_date, (drawdown, trade_date)) AS peak_date,
       arg_min(trade_date, (drawdown, trade_date)) AS trough_date,
       arg_min(peak_value, (drawdown, trade_date)) AS peak_value,
       arg_min(value, (drawdown, trade_date)) AS trough_value
FROM dd GROUP BY run_id
""")


RUN_TURNOVER_SQL = _runs_sql(f"""
, sold AS (SELECT g.run_id, d.trade_date,
                  sum(CASE WHEN g.close > g.p75 THEN hp.shares * g.close ELSE 0.0 END) AS cash
           FROM h hp JOIN g ON g.run_id = hp.run_id AND g.symbol = hp.symbol AND g.day_no = hp.day_no + 1
           JOIN days d ON d.day_no = g.day_no
           WHERE hp.shares > 0 GROUP BY g.run_id, d.trade_date),
v AS ({_VALUES_SELECT})
SELECT run_id, trade_date, cash AS sold_value, cash / value AS turnover
FROM sold JOIN v USING (run_id, trade_date)
""")


def backtest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Value curves of the default runs. Holdings are written partitioned by
    run and date and valuations by run, into a new folder (an existing one
    is an error); the valuations are read back."""
    from tickfold import schemas
    from tickfold.sources import outputs

    work = _folder(spark, "backtest_runs")
    outputs.write_holdings(_runs(spark, folder).holdings().drop("request_id"), f"{work}/holdings")
    written = spark.read.schema(schemas.HOLDING).parquet(f"{work}/holdings")
    outputs.write_valuations(backtest.portfolio_value(written), f"{work}/valuations")
    return spark.read.schema(schemas.VALUATION).parquet(f"{work}/valuations").select("run_id", "trade_date", "value")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.run_summary(_runs(spark, folder).valuations())


def value_bands_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.value_bands(_runs(spark, folder).valuations())


def run_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fall from a running peak of each default run."""
    return backtest.run_drawdowns(_runs(spark, folder).valuations())


def run_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each default run the sell rule trades each day: the value
    sold (and reinvested in full), and that value as a share of the day's
    portfolio value."""
    rep = _runs(spark, folder)
    keys = ["request_id", "run_id", "trade_date"]
    sold = rep.sale_proceeds().select(*keys, F.col("cash").alias("sold_value"))
    value = rep.valuations().select(*keys, "value")
    return sold.join(value, keys).select(
        "run_id", "trade_date", "sold_value",
        (F.col("sold_value") / F.col("value")).alias("turnover"),
    )

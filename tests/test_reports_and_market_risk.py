"""Market risk, repaired symbols, reports on backtests and the portfolio
forecast, on small price tables made up for these tests."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import scale_dir
from tickfold.catalog import backtest as named
from tickfold.catalog import prices as named_prices
from tickfold.operators import returns, risk, symbols
from tickfold.plans import portfolio_range, reports

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(40)]
ADJUSTED = "symbol string, trade_date date, adjusted_close double"


def _history(seed=5):
    rng = random.Random(seed)
    rows = []
    for symbol, gaps in (("A", 0), ("B", 0.3), ("a ", 0.6)):
        close = 50.0
        for day in DAYS:
            close *= math.exp(rng.gauss(0, 0.02))
            if rng.random() >= gaps:
                rows.append((symbol, day, close))
    return rows


def test_market_risk_matches_plain_statistics(spark):
    rows = _history() + [("ONE", DAYS[3], 1.0), ("TWO", DAYS[0], 1.0), ("TWO", DAYS[1], 2.0)] + [("FLAT", d, 3.0) for d in DAYS[:9]]
    changes = {}
    for symbol in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == symbol)
        changes[symbol] = {day: close / before - 1 for (_, before), (day, close) in zip(own, own[1:])}
    market = {d: statistics.fmean(own[d] for own in changes.values() if d in own) for d in DAYS[1:]}
    found = returns.daily_returns(spark.createDataFrame(rows, ADJUSTED))
    got = {r["symbol"]: r for r in returns.market_risk(found, returns.market_returns(found)).collect()}
    assert set(got) == {"A", "B", "a ", "FLAT"}
    for symbol, row in got.items():
        own, other = list(changes[symbol].values()), [market[d] for d in changes[symbol]]
        joint = statistics.covariance(own, other)
        assert (row["returns"], row["volatility"]) == (len(own), pytest.approx(statistics.stdev(own)))
        assert row["beta"] == pytest.approx(joint / statistics.variance(other))
        if symbol == "FLAT":
            assert row["correlation"] is None and row["beta"] == 0
        else:
            assert row["correlation"] == pytest.approx(statistics.correlation(own, other))


def test_market_without_moves_has_no_beta(spark):
    found = returns.daily_returns(spark.createDataFrame([("FLAT", d, 3.0) for d in DAYS], ADJUSTED))
    (row,) = returns.market_risk(found, returns.market_returns(found)).collect()
    assert (row["volatility"], row["beta"], row["correlation"]) == (0, None, None)


def test_spellings_of_a_symbol_become_one(spark):
    at, late = dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 3, 9)
    rows = [
        ("IBM", at, 10.0, at), (" ibm\t", at, 11.0, late), ("ibm", at, 11.0, late),      # a later correction
        ("X y", at, 5.0, at), ("X Y", at, 5.0, at), ("x Y\u3000", at, 4.0, at),              # the same close, also proper
        (" \n", at, 1.0, at), ("é", at, 2.0, at), ("BAD", at, -1.0, at), (None, at, 1.0, at),
    ]
    lines = spark.createDataFrame(rows * 2, "symbol string, timestamp timestamp_ntz, close double, received_at timestamp_ntz")
    got = {r["symbol"]: (r["close"], r["repaired"]) for r in symbols.repaired_prices(lines).collect()}
    assert got == {"IBM": (11.0, True), "X Y": (5.0, False), "": (1.0, True), "é": (2.0, False)}
    listed = {r["symbol"]: (r["proper"], r["lines"]) for r in symbols.mistyped_symbols(lines).collect()}
    assert listed == {" ibm\t": ("IBM", 2), "ibm": ("IBM", 2), "X y": ("X Y", 2), "x Y\u3000": ("X Y", 2), " \n": ("", 2)}
    assert risk.full_history_profile(symbols.repaired_prices(lines)).count() == 4


def test_stale_value_tells_pauses_from_ends(spark):
    holdings = [(DAYS[d], s, 2.0, 3.0) for d in range(4) for s in ("STAYS", "PAUSES", "ENDS")]
    quotes = [("STAYS", d) for d in DAYS[:4]] + [("PAUSES", DAYS[0]), ("PAUSES", DAYS[9]), ("ENDS", DAYS[0]), ("ENDS", DAYS[1]), ("OTHER", DAYS[2])]
    got = reports.stale_value_by_day(
        spark.createDataFrame(holdings, "trade_date date, symbol string, close double, shares double"),
        spark.createDataFrame(quotes, "symbol string, trade_date date"),
    )
    assert [tuple(r)[1:] for r in got.orderBy("trade_date").collect()] == [(18, 0, 0, 0), (18, 6, 0, 1), (18, 12, 6, 2), (18, 12, 6, 3)]


def test_portfolio_forecast_is_near_the_true_range(spark):
    rows = _history()
    holdings = spark.createDataFrame([("A", 2.0, 10.0), ("B", 1.0, 30.0), ("NEW", 1.0, 5.0)], "symbol string, shares double, close double")
    adjusted = spark.createDataFrame(rows, ADJUSTED)
    got = portfolio_range.forecast_portfolio_value(holdings, adjusted, days=5, paths=1000).orderBy("day_ahead").collect()
    again = portfolio_range.forecast_portfolio_value(holdings.repartition(7), adjusted.repartition(5), days=5, paths=1000)
    assert got == again.orderBy("day_ahead").collect()
    # A plain simulation with many more paths stands in for the true distribution.
    moves = {}
    for symbol in ("A", "B"):
        own = sorted(r[1:] for r in rows if r[0] == symbol)
        for (_, before), (day, close) in zip(own, own[1:]):
            moves.setdefault(day, {})[symbol] = math.log(close / before)
    table = np.array([[m.get(s, statistics.fmean(m.values())) for s in ("A", "B", "NEW")] for m in moves.values()])
    sums = table[np.random.default_rng(1).integers(0, len(table), (200_000, 5))].cumsum(axis=1)
    for n, row in enumerate(got):
        true = np.exp(sums[:, n]) @ np.array([20.0, 30.0, 5.0])
        assert (row["day_ahead"], row["value_now"]) == (n + 1, 55)
        assert abs(row["loss_chance"] - (true < 55).mean()) < 3 / math.sqrt(1000)
        for level, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            error = 6 * math.sqrt(level * (1 - level) / 1000)
            low, high = np.quantile(true, [max(level - error, 0), min(level + error, 1)])
            assert low <= row[name] <= high


def test_portfolio_without_returns_keeps_its_value(spark):
    holdings = spark.createDataFrame([("NEW", 2.0, 5.0)], "symbol string, shares double, close double")
    got = portfolio_range.forecast_portfolio_value(holdings, spark.createDataFrame([("NEW", DAYS[0], 5.0)], ADJUSTED), days=2, paths=10)
    assert [tuple(r) for r in got.orderBy("day_ahead").collect()] == [(d, 10, 10, 10, 10, 0) for d in (1, 2)]


def test_revisions_that_repeat_prices_change_nothing(spark):
    curve = spark.createDataFrame([(DAYS[0], 1.0), (DAYS[1], 2.0)], "trade_date date, value double")
    prices = spark.createDataFrame([("A", DAYS[0], 1.0), ("B", DAYS[0], 1.0)], "symbol string, trade_date date, close double")
    got = reports.revision_effect(curve, curve, prices, prices).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0), (2, 2, 0)]
    revised = prices.withColumn("close", F.when(F.col("symbol") == "A", 3.0).otherwise(F.col("close"))).union(
        spark.createDataFrame([("C", DAYS[0], 1.0)], prices.schema)
    )
    got = reports.revision_effect(curve.limit(0), curve, prices, revised).orderBy("trade_date").collect()
    assert [tuple(r)[1:] for r in got] == [(None, 1, 2), (None, 2, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (named_prices.repair_symbols, named_prices.REPAIRED_PRICES_SQL),
    (named.stale_value_by_day, named.STALE_VALUE_SQL),
    (named.revision_effect, named.REVISION_EFFECT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_named_queries_match_sql(spark, query, sql, folder):
    assert_same(query(spark, scale_dir(folder)), scale_dir(folder), sql)

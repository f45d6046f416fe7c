"""The hand-worked four-day backtest: fund 3000, given risks and baskets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickfold.operators import risk
from tickfold.plans import backtest

D = [dt.date(2019, 10, 3), dt.date(2019, 10, 4), dt.date(2019, 10, 7), dt.date(2019, 10, 8)]
CLOSES = {
    "AAA": [10, 20, 12, 8],
    "BBB": [20, 20, 25, 40],
    "CCC": [50, 40, 40, 50],
    "DDD": [25, 20, None, 10],
}
RISK = {"AAA": 1.0, "BBB": 2.0, "CCC": 3.0, "DDD": 4.0}
P75 = {"AAA": 12.0, "BBB": 25.0, "CCC": 50.0, "DDD": 25.0}
BASKETS = {D[1]: ["AAA", "BBB", "CCC"], D[2]: ["AAA", "BBB", "CCC"], D[3]: ["AAA", "CCC", "DDD"]}

EXPECTED = {
    "drop": {
        D[0]: {"AAA": 90, "BBB": 40, "CCC": 14, "DDD": 24},
        D[1]: {"AAA": 37.5, "BBB": 70, "CCC": 25.25, "DDD": 24},
        D[2]: {"AAA": 37.5, "BBB": 70, "CCC": 25.25},
        D[3]: {"AAA": 190.625, "CCC": 42.75, "DDD": 70},
    },
    "carry": {
        D[0]: {"AAA": 90, "BBB": 40, "CCC": 14, "DDD": 24},
        D[1]: {"AAA": 37.5, "BBB": 70, "CCC": 25.25, "DDD": 24},
        D[2]: {"AAA": 37.5, "BBB": 70, "CCC": 25.25, "DDD": 24},
        D[3]: {"AAA": 190.625, "CCC": 42.75, "DDD": 94},
    },
}
VALUES = {
    "drop": [3000, 3640, 3210, 4362.5],
    "carry": [3000, 3640, 3690, 4602.5],
}


def _inputs(spark):
    rows = [
        (s, d, float(c), P75[s], RISK[s])
        for s, cl in CLOSES.items()
        for d, c in zip(D, cl)
        if c is not None
    ]
    quotes = spark.createDataFrame(rows, "symbol string, trade_date date, close double, p75 double, risk double")
    days = spark.createDataFrame([(d,) for d in D], "trade_date date")
    first = risk.loss_weights(quotes.where(F.col("trade_date") == D[0]), ["trade_date"])
    picked = spark.createDataFrame(
        [(1, d, s) for d, ss in BASKETS.items() for s in ss], "run_id long, trade_date date, symbol string"
    ).join(quotes.select("symbol", "trade_date", "risk"), ["symbol", "trade_date"])
    later = risk.loss_weights(picked, ["run_id", "trade_date"])
    buys = first.select(F.lit(1).cast("long").alias("run_id"), "trade_date", "symbol", "weight").unionByName(
        later.select("run_id", "trade_date", "symbol", "weight")
    )
    return quotes, days, buys


@pytest.mark.parametrize("mode", ["drop", "carry"])
def test_worked_example(spark, mode):
    quotes, days, buys = _inputs(spark)
    rep = backtest.replay(quotes, days, buys, fund=3000.0, on_missing=mode)
    got = {}
    for r in rep.holdings().collect():
        got.setdefault(r.trade_date, {})[r.symbol] = r.shares
    want = EXPECTED[mode]
    assert set(got) == set(want)
    for d in want:
        assert set(got[d]) == set(want[d]), (d, got[d])
        for s, v in want[d].items():
            assert got[d][s] == pytest.approx(v, rel=1e-12), (d, s)
    vals = {r.trade_date: r.value for r in rep.valuations().collect()}
    assert [vals[d] for d in D] == pytest.approx(VALUES[mode], rel=1e-12)


def test_proceeds_and_reinvest(spark):
    quotes, days, buys = _inputs(spark)
    rep = backtest.replay(quotes, days, buys, fund=3000.0, on_missing="carry")
    cash = {r.trade_date: r.cash for r in rep.sale_proceeds().collect()}
    assert cash == {D[1]: pytest.approx(1800.0), D[2]: 0.0, D[3]: pytest.approx(2800.0)}
    bought = rep.reinvestments().groupBy("trade_date").agg(F.sum(F.col("bought") * F.col("close")).alias("spent"))
    spent = {r.trade_date: r.spent for r in bought.collect()}
    assert spent == {D[1]: pytest.approx(1800.0), D[3]: pytest.approx(2800.0)}
    sells = {(r.trade_date, r.symbol): (r.sell, r.quoted) for r in rep.sell_positions().collect()}
    assert sells[(D[1], "AAA")] == (True, True)
    assert sells[(D[2], "AAA")] == (False, True)  # equal to p75 holds
    assert sells[(D[2], "DDD")] == (False, False)  # carried, cannot be sold


def test_extension_equals_full_replay(spark):
    quotes, days, buys = _inputs(spark)
    full = backtest.replay(quotes, days, buys, fund=3000.0, on_missing="carry")
    stored = full.holdings().where(F.col("trade_date") <= D[1])
    opening = stored.where(F.col("trade_date") == D[1]).select("run_id", "symbol", "shares", "close")
    later_days = days.where(F.col("trade_date") > D[1])
    ext = backtest.replay(
        quotes.where(F.col("trade_date") > D[1]), later_days,
        buys.where(F.col("trade_date") > D[1]), opening=opening, on_missing="carry",
    )
    a = {(r.trade_date, r.symbol): r.shares for r in ext.holdings().collect()}
    b = {(r.trade_date, r.symbol): r.shares for r in full.holdings().where(F.col("trade_date") > D[1]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12)


def test_doubling_the_fund_doubles_every_share(spark):
    quotes, days, buys = _inputs(spark)
    one = backtest.replay(quotes, days, buys, fund=3000.0, on_missing="drop").holdings().collect()
    two = backtest.replay(quotes, days, buys, fund=6000.0, on_missing="drop").holdings().collect()
    a = {(r.trade_date, r.symbol): r.shares for r in one}
    b = {(r.trade_date, r.symbol): r.shares for r in two}
    assert a.keys() == b.keys()
    assert all(b[k] == pytest.approx(2 * a[k], rel=1e-12) for k in a)


def test_replay_ignores_partitioning(spark):
    quotes, days, buys = _inputs(spark)
    base = backtest.replay(quotes, days, buys, fund=3000.0).holdings().collect()
    shuffled = backtest.replay(
        quotes.repartition(3, "symbol"), days.repartition(2), buys.repartition(4, "trade_date"), fund=3000.0
    ).holdings().collect()
    a = {(r.trade_date, r.symbol): r.shares for r in base}
    b = {(r.trade_date, r.symbol): r.shares for r in shuffled}
    assert a.keys() == b.keys()
    assert all(b[k] == pytest.approx(a[k], rel=1e-12) for k in a)


def test_carry_conserves_value_through_trading(spark):
    quotes, days, buys = _inputs(spark)
    rep = backtest.replay(quotes, days, buys, fund=3000.0, on_missing="carry")
    held = rep.holdings().collect()
    vals = {r.trade_date: r.value for r in rep.valuations().collect()}

    def mark(symbol, i):
        return [c for c in CLOSES[symbol][: i + 1] if c is not None][-1]

    for i in range(1, len(D)):
        before = sum(r.shares * mark(r.symbol, i) for r in held if r.trade_date == D[i - 1])
        assert vals[D[i]] == pytest.approx(before, rel=1e-12)


def test_profit_by_symbol(spark):
    quotes, days, buys = _inputs(spark)
    rep = backtest.replay(quotes, days, buys, fund=3000.0, on_missing="carry")
    rows = {r.symbol: r for r in rep.profit_by_symbol().collect()}
    assert {s: r.profit for s, r in rows.items()} == pytest.approx({"AAA": 450, "BBB": 1400, "CCC": 112.5, "DDD": -360})
    assert {s: r.end_value for s, r in rows.items()} == pytest.approx({"AAA": 1525, "BBB": 0, "CCC": 2137.5, "DDD": 940})
    assert {s: r.days_held for s, r in rows.items()} == {"AAA": 4, "BBB": 3, "CCC": 4, "DDD": 4}


def test_trade_day_with_given_baskets(spark):
    quotes, _, _ = _inputs(spark)
    day = quotes.where(F.col("trade_date") == D[3])
    held = {"AAA": (12.0, 37.5), "BBB": (25.0, 70.0), "CCC": (40.0, 25.25), "DDD": (20.0, 24.0), "EEE": (7.0, 1.0)}
    positions = spark.createDataFrame(
        [(run, s, c, n) for run in (1, 2, 3) for s, (c, n) in held.items()],
        "run_id long, symbol string, close double, shares double",
    )
    baskets = spark.createDataFrame(
        [(1, "AAA"), (1, "CCC"), (1, "DDD"), (1, "DDD"), (2, "EEE"), (2, None), (3, "BBB"), (None, "AAA")],
        "run_id long, symbol string",
    )
    got = {(r.run_id, r.symbol): (r.close, r.shares) for r in backtest.trade_day(positions, day, baskets).collect()}
    unsold = {"AAA": (8.0, 37.5), "BBB": (40.0, 70.0), "CCC": (50.0, 25.25), "DDD": (10.0, 24.0), "EEE": (7.0, 1.0)}
    bought = {"AAA": (8.0, 190.625), "CCC": (50.0, 42.75), "DDD": (10.0, 94.0), "EEE": (7.0, 1.0)}
    want = {(1, s): v for s, v in bought.items()} | {(run, s): v for run in (2, 3) for s, v in unsold.items()}
    assert got.keys() == want.keys()
    for key, pair in want.items():
        assert got[key] == pytest.approx(pair, rel=1e-12), key

"""Adjusted prices, suspect prices, price ranges and the out-of-sample
backtest, on small price tables made up for these tests."""

import datetime as dt
import math
import random

import pytest

from tickfold.operators import adjustments, cleaning
from tickfold.plans import price_range, walk_forward

D = dt.date
PRICES = "symbol string, trade_date date, close double"
ACTIONS = "action_id long, symbol string, ex_date date, kind string, ratio double, amount double"


def _factors(spark, prices, actions):
    rows = adjustments.adjust_prices(
        spark.createDataFrame(prices, PRICES), spark.createDataFrame(actions, ACTIONS)
    ).collect()
    assert all(r.adjusted_close == r.close * r.factor for r in rows)
    return {(r.symbol, r.trade_date.day): r.factor for r in rows}


def test_splits_and_dividends_scale_earlier_prices(spark):
    prices = [("S", D(2020, 1, d), 60.0) for d in (1, 2, 3, 6)] + [("T", D(2020, 1, d), 50.0) for d in (1, 6)]
    got = _factors(spark, prices, [
        (1, "S", D(2020, 1, 2), "split", 2.0, None),
        (1, "S", D(2020, 1, 2), "split", 2.0, None),
        (2, "S", D(2020, 1, 5), "split", 3.0, None),
        (3, "T", D(2020, 1, 6), "dividend", None, 5.0),
    ])
    assert got == pytest.approx({
        ("S", 1): 1 / 6, ("S", 2): 1 / 3, ("S", 3): 1 / 3, ("S", 6): 1.0, ("T", 1): 0.9, ("T", 6): 1.0
    })


@pytest.mark.parametrize("action", [
    ("S", D(2020, 1, 1), "split", 2.0, None),       # no price before it
    ("S", D(2020, 1, 9), "split", 2.0, None),       # none on or after it
    ("S", None, "split", 2.0, None),
    (None, D(2020, 1, 2), "split", 2.0, None),
    ("s", D(2020, 1, 2), "split", 2.0, None),       # another symbol
    ("S", D(2020, 1, 2), "split", 0.0, None),
    ("S", D(2020, 1, 2), "split", math.nan, None),
    ("S", D(2020, 1, 2), "split", math.inf, None),
    ("S", D(2020, 1, 2), "split", None, 1.0),
    ("S", D(2020, 1, 2), "dividend", 2.0, None),
    ("S", D(2020, 1, 2), "dividend", None, 10.0),   # all of the prior close
    ("S", D(2020, 1, 2), "merger", 2.0, 1.0),
    ("S", D(2020, 1, 2), None, 2.0, 1.0),
])
def test_impossible_actions_have_no_effect(spark, action):
    prices = [("S", D(2020, 1, 1), 10.0), ("S", D(2020, 1, 2), 9.0)]
    assert _factors(spark, prices, [(1, *action)]) == {("S", 1): 1.0, ("S", 2): 1.0}


def test_suspect_prices_stand_out_from_both_neighbours(spark):
    closes = {
        "HIGH": [10, 1001, 10], "LOW": [10, 0.9, 10], "SPLIT": [100, 9, 9], "EDGE": [10, 100, 10],
        "FIRST": [1000, 10, 10], "ONE": [5],
    }
    rows = [(s, D(2020, 1, 1 + i), float(c)) for s, cs in closes.items() for i, c in enumerate(cs)]
    prices = spark.createDataFrame(rows, PRICES)
    got = {(r.symbol, r.close, r.previous_close, r.next_close) for r in cleaning.suspect_prices(prices).collect()}
    assert got == {("HIGH", 1001.0, 10.0, 10.0), ("LOW", 0.9, 10.0, 10.0)}
    with pytest.raises(ValueError):
        cleaning.suspect_prices(prices, 1.0)


def test_price_ranges(spark):
    start = D(2020, 1, 1)
    draw = random.Random(5)
    close, noisy = 100.0, []
    for i in range(400):
        noisy.append(("NOISY", start + dt.timedelta(i), close))
        close *= math.exp(draw.gauss(0.001, 0.02))
    steady = [("STEADY", start + dt.timedelta(i), 2.0**i) for i in range(5)]
    prices = spark.createDataFrame(
        noisy + steady + [("NEW", start, 3.0)], "symbol string, trade_date date, adjusted_close double"
    )
    rows = {r.symbol: r for r in price_range.forecast_price_range(prices, 3, 1000, 1).collect()}
    again = price_range.forecast_price_range(prices.repartition(7), 3, 1000, 1).collect()
    assert set(rows) == {"NOISY", "STEADY"} and rows == {r.symbol: r for r in again}
    certain = rows["STEADY"]
    assert certain.returns == 4 and certain.mean_log == pytest.approx(3 * math.log(2))
    assert (certain.p05, certain.p50, certain.p95) == pytest.approx((128.0, 128.0, 128.0))

    logs = [math.log(b[2] / a[2]) for a, b in zip(noisy, noisy[1:])]
    mean = sum(logs) / len(logs)
    spread = math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs))
    r = rows["NOISY"]
    assert abs(r.mean_log - 3 * mean) < 6 * spread * math.sqrt(3 / 1000)
    # A sum of three returns is nearly normal: its 5th and 95th percentiles
    # lie 1.645 standard deviations off the mean.
    for end, z in ((r.p05, -1.645), (r.p50, 0.0), (r.p95, 1.645)):
        assert math.log(end / r.last_close) == pytest.approx(3 * mean + z * spread * math.sqrt(3), abs=0.3 * spread)


def _replay_by_hand(prices, holidays, start, end, fund):
    """The out-of-sample backtest as a plain loop over days."""
    closes = {}
    for symbol, date, close in prices:
        closes.setdefault(date, {})[symbol] = close
    shares, first, mark, out = {}, None, {}, []
    day = start
    while day <= end:
        if day.weekday() < 5 and day not in holidays:
            past = {}
            for symbol, date, close in sorted(prices, key=lambda p: p[1]):
                if date < day.replace(day=1):
                    past.setdefault(symbol, []).append(close)
            loss = {s: sum(c) / len(c) - c[-1] for s, c in past.items()}
            low = min(loss.values(), default=1)
            risk = {s: x + (0 if low > 0 else 1 - low) for s, x in loss.items()}
            p75 = {s: sorted(c)[math.ceil(0.75 * len(c)) - 1] for s, c in past.items()}
            today = closes.get(day, {})
            mark |= today
            basket = [s for s in today if s in risk]
            total = sum(risk[s] for s in basket)
            if first is None:
                cash = fund if basket else 0
            else:
                sold = [s for s in shares if s in today and today[s] > p75[s]]
                cash = sum(shares.pop(s) * today[s] for s in sold)
            for s in basket:
                weight = 1 if len(basket) == 1 else (total - risk[s]) / ((len(basket) - 1) * total)
                shares[s] = shares.get(s, 0) + weight * cash / today[s]
            if first is None and basket:
                first = dict(shares)
            if first is not None:
                out.append((day, sum(n * mark[s] for s, n in shares.items()), sum(n * mark[s] for s, n in first.items())))
        day += dt.timedelta(1)
    return out


def test_walk_forward_uses_earlier_months_only(spark):
    draw = random.Random(3)
    prices = []
    for number, symbol in enumerate("ABCDE"):
        # A and B are known before the range, the others come up within it.
        day, close = D(2020, 1, 20) + dt.timedelta(17 * number), 20.0 + number
        while day <= D(2020, 5, 31):
            if draw.random() < 0.8:
                prices.append((symbol, day, close))
            close *= math.exp(draw.gauss(0.0, 0.05))
            day += dt.timedelta(1)
    holiday, start, end = D(2020, 4, 10), D(2020, 1, 27), D(2020, 5, 15)
    holidays = spark.createDataFrame([(holiday, "closed")], "holiday date, name string")

    def run(rows):
        found = walk_forward.walk_forward_backtest(
            spark, spark.createDataFrame(rows, PRICES), holidays, start, end, 500.0
        )
        return sorted((r.trade_date, r.value, r.hold_value) for r in found.collect())

    got, want = run(prices), _replay_by_hand(prices, {holiday}, start, end, 500.0)
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert g[1:] == pytest.approx(w[1:], rel=1e-9)
    assert got[0][1:] == pytest.approx((500.0, 500.0))
    assert any(abs(value - hold) > 1 for _, value, hold in got)

    cut = D(2020, 4, 15)
    for g, w in zip(run([p for p in prices if p[1] <= cut]), got):
        if g[0] <= cut:
            assert g[0] == w[0] and g[1:] == pytest.approx(w[1:], rel=1e-9)


def test_walk_forward_rejects_ranges_without_trading_days(spark):
    prices = spark.createDataFrame([("A", D(2020, 1, 1), 1.0)], PRICES)
    holidays = spark.createDataFrame([], "holiday date, name string")
    for start, end in ((D(2020, 2, 1), D(2020, 1, 1)), (D(2020, 2, 1), D(2020, 2, 2))):
        with pytest.raises(ValueError):
            walk_forward.walk_forward_backtest(spark, prices, holidays, start, end)

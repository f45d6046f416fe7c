"""Seeded draws, exact percentiles and run summaries on small made-up tables."""

import datetime as dt
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tickfold.operators import risk, sampling, stats
from tickfold.plans import backtest

D = dt.date


def prices_frame(spark, n_symbols=6, n_days=40, seed=3):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        days = rnd.sample(range(n_days), rnd.randint(1, n_days))
        for d in days:
            rows.append((f"S{s}", D(2021, 1, 1) + dt.timedelta(days=d), float(rnd.randint(1, 30))))
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double"), rows


def test_observation_and_anchor_laws(spark):
    prices, rows = prices_frame(spark)
    counts = {}
    for s, _, _ in rows:
        counts[s] = counts.get(s, 0) + 1
    obs = sampling.sample_observations(prices, 5, seed=11).collect()
    per = {}
    for r in obs:
        per[r.symbol] = per.get(r.symbol, 0) + 1
    assert per == {s: min(5, n) for s, n in counts.items()}
    clean = {(s, d): c for s, d, c in rows}
    assert all(clean[(r.symbol, r.trade_date)] == r.close for r in obs)
    anchors = sampling.sample_anchor(prices, seed=11).collect()
    assert sorted(r.symbol for r in anchors) == sorted(counts)
    assert all(clean[(r.symbol, r.trade_date)] == r.close for r in anchors)


def test_draws_do_not_depend_on_partitioning(spark):
    prices, _ = prices_frame(spark)
    a = sorted(sampling.sample_observations(prices, 4, seed=5).collect())
    b = sorted(sampling.sample_observations(prices.repartition(7, "trade_date"), 4, seed=5).collect())
    assert a == b
    p1 = sorted(sampling.sample_pool(spark, prices, 12, seed=5).collect())
    p2 = sorted(sampling.sample_pool(spark, prices.repartition(5).orderBy(F.rand(1)), 12, seed=5).collect())
    assert p1 == p2
    q1 = sorted(sampling.sample_baskets(spark, prices, 3, seed=5).collect())
    q2 = sorted(sampling.sample_baskets(spark, prices.repartition(3, "symbol"), 3, seed=5).collect())
    assert q1 == q2


def test_basket_laws(spark):
    prices, rows = prices_frame(spark)
    quoted = {}
    for s, d, _ in rows:
        quoted.setdefault(d, set()).add(s)
    baskets = sampling.sample_baskets(spark, prices, 4, seed=9).collect()
    got = {}
    for r in baskets:
        got.setdefault((r.run_id, r.trade_date), []).append(r.symbol)
    assert {k[0] for k in got} == {1, 2, 3, 4}
    for (run, day), syms in got.items():
        q = len(quoted[day])
        assert len(syms) == len(set(syms))
        assert set(syms) <= quoted[day]
        assert min(3, q) <= len(syms) <= min(6, q)
    assert len({k[1] for k in got}) == len(quoted)


def test_exact_quantiles_match_rank_rule(spark):
    rnd = random.Random(1)
    rows = []
    for n in range(1, 61):
        for _ in range(n):
            rows.append((f"N{n}", float(rnd.randint(1, 9))))
    df = spark.createDataFrame(rows, "symbol string, close double")
    got = {r.symbol: r for r in stats.close_quantiles(df).collect()}
    for n in range(1, 61):
        closes = sorted(c for s, c in rows if s == f"N{n}")
        for name, num, den in [("p25", 1, 4), ("p50", 1, 2), ("p75", 3, 4), ("p95", 19, 20)]:
            rank = -(-n * num // den)
            assert getattr(got[f"N{n}"], name) == closes[rank - 1], (n, name)


def test_quantile_example(spark):
    df = spark.createDataFrame([("A", c) for c in [8.0, 10.0, 12.0, 20.0]] + [("B", 5.0)], "symbol string, close double")
    got = {r.symbol: (r.p25, r.p50, r.p75, r.p95) for r in stats.close_quantiles(df).collect()}
    assert got == {"A": (8.0, 10.0, 12.0, 20.0), "B": (5.0, 5.0, 5.0, 5.0)}


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(4)
    rows = [("A", float(rnd.randint(1, 10_000))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "symbol string, close double")
    closes = sorted(c for _, c in rows)
    n = len(closes)
    for r in stats.approx_close_quantiles(df, rank_error=0.01).collect():
        target = math.ceil(r.level * n)
        ranks = [i + 1 for i, c in enumerate(closes) if c == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_loss_weights_sum_to_one_and_favor_low_risk(spark):
    q = spark.createDataFrame(
        [("A", 1, 1.0), ("B", 1, 2.0), ("C", 1, 3.0), ("D", 1, 4.0), ("E", 2, 5.0)],
        "symbol string, day int, risk double",
    )
    w = {r.symbol: r.weight for r in risk.loss_weights(q, ["day"]).collect()}
    assert w["A"] == pytest.approx(9 / 30) and w["D"] == pytest.approx(6 / 30)
    assert sum(w[s] for s in "ABCD") == pytest.approx(1.0)
    assert w["E"] == 1.0


VALUES = [(1, D(2022, 1, 3), 1000.0), (1, D(2022, 1, 4), 1100.0), (2, D(2022, 1, 3), 1000.0),
          (2, D(2022, 1, 4), 1100.0), (3, D(2022, 1, 3), 1000.0), (3, D(2022, 1, 4), 900.0),
          (3, D(2022, 1, 5), 950.0)]


def test_run_summary_ranks_with_gaps(spark):
    v = spark.createDataFrame(VALUES, "run_id long, trade_date date, value double")
    got = {r.run_id: (r.days, r.first_value, r.last_value, r.min_value, r.max_value, r.rank)
           for r in backtest.run_summary(v).collect()}
    assert got == {1: (2, 1000.0, 1100.0, 1000.0, 1100.0, 1), 2: (2, 1000.0, 1100.0, 1000.0, 1100.0, 1),
                   3: (3, 1000.0, 950.0, 900.0, 1000.0, 3)}


def test_value_bands_match_sql(spark):
    v = spark.createDataFrame(VALUES, "run_id long, trade_date date, value double")
    got = sorted(tuple(r) for r in backtest.value_bands(v).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE v(run_id BIGINT, trade_date DATE, value DOUBLE)")
    con.executemany("INSERT INTO v VALUES (?, ?, ?)", VALUES)
    want = sorted(con.execute(
        "SELECT trade_date, count(*), avg(value), min(value), max(value), quantile_disc(value, 0.5) "
        "FROM v GROUP BY trade_date").fetchall())
    assert got == [tuple(r) for r in want]


def test_run_drawdowns_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for run in (1, 2, 3):
        for i in range(30):
            rows.append((run, D(2022, 1, 1) + dt.timedelta(days=i), float(rnd.randint(50, 150))))
    v = spark.createDataFrame(rows, "run_id long, trade_date date, value double")
    got = {r.run_id: r for r in backtest.run_drawdowns(v).collect()}
    for run in (1, 2, 3):
        curve = [(d, x) for r, d, x in rows if r == run]
        candidates = []
        for j, (dj, xj) in enumerate(curve):
            peak_d, peak_x = max(curve[: j + 1], key=lambda t: (t[1], t[0]))
            candidates.append((xj / peak_x - 1.0, dj, peak_d))
        best = min(candidates)
        assert got[run].max_drawdown == pytest.approx(best[0])
        assert got[run].trough_date == best[1] and got[run].peak_date == best[2]

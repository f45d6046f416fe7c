"""The replay's plan does not grow with days or runs, and row-at-a-time
Python never runs in it. Prices are made up for the test."""

import datetime as dt
import re

import pandas as pd
from pyspark.sql import functions as F

from tickfold.operators import adjustments, risk, sampling
from tickfold.plans import backtest


def replay_plan(spark, n_days, n_runs):
    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(n_days)]
    rows = [(s, d, 10.0 + (i * 7 + k) % 5, 12.0, 1.0 + k) for k, s in enumerate("ABCD") for i, d in enumerate(days)]
    quotes = spark.createDataFrame(rows, "symbol string, trade_date date, close double, p75 double, risk double")
    weights = risk.loss_weights(quotes, ["trade_date"])
    buys = weights.select(
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_runs).cast("long"))).alias("run_id"),
        "trade_date", "symbol", "weight",
    )
    cal = spark.createDataFrame([(d,) for d in days], "trade_date date")
    rep = backtest.replay(quotes, cal, buys, fund=1000.0)
    return rep.holdings()._jdf.queryExecution().executedPlan().toString()


def operators(plan: str) -> list[str]:
    return sorted(re.findall(r"^[\s:+\-*]*([A-Z][A-Za-z]+)", plan, flags=re.M))


def test_plan_size_does_not_depend_on_days_or_runs(spark):
    small = operators(replay_plan(spark, 5, 2))
    large = operators(replay_plan(spark, 40, 9))
    assert len(small) > 10 and small == large


def test_no_row_at_a_time_python(spark):
    plan = replay_plan(spark, 5, 2)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Many portfolios share one call of the only Python step.
    assert plan.count("FlatMapGroupsInPandas") == 0 and plan.count("MapInPandas") == 1


def test_cash_does_not_depend_on_how_portfolios_fall_into_batches():
    rows = pd.DataFrame(
        [(1, 1, -1, 100.0), (1, 3, 1, 0.5), (1, 4, 1, 0.2), (1, 4, 3, 2.0), (2, 1, -1, 7.0), (2, 4, 1, 1.0), (2, 4, 3, 9.0)],
        columns=["run_id", "e", "j", "k"],
    )
    for size in (1, 2, 3, 7):
        batches = (rows[at : at + size] for at in range(0, len(rows), size))
        found = pd.concat(backtest._cash_solver(["run_id"])(batches))
        assert found.values.tolist() == [[1, 1, 100], [1, 3, 50], [1, 4, 120], [2, 1, 7], [2, 4, 7]]


def test_draws_are_spread_over_tasks_however_small_their_rows(spark):
    days = [(dt.date(2021, 1, 1) + dt.timedelta(days=i), s) for i in range(60) for s in "ABCDEFGH"]
    quotes = spark.createDataFrame(days, "trade_date date, symbol string")
    baskets = sampling.sample_baskets(spark, quotes, 3, 1)
    assert baskets._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 1


def test_adjusting_prices_sorts_once_in_tasks_of_a_fixed_share(spark):
    prices = spark.createDataFrame([("A", dt.date(2021, 1, 4), 1.0)], "symbol string, trade_date date, close double")
    actions = spark.createDataFrame(
        [], "action_id long, symbol string, ex_date date, kind string, ratio double, amount double"
    )
    plan = adjustments.adjust_prices(prices, actions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert len(re.findall(r"Sort \[symbol", plan)) == 1

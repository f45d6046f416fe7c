"""Small cases for the loss, date, calendar, sampling and lookup helpers,
with their edge cases. The figures of the loss examples are the worked ones
that define the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickfold.functions.dates import strict_date
from tickfold.operators import calendar, risk, sampling, selection

D = dt.date


def test_normalize_losses_shifts_when_min_not_positive(spark):
    losses = spark.createDataFrame(
        [("fell", -3.0), ("lowest", -9.0), ("rose", 3.5), ("highest", 9.5)], "symbol string, avg_loss double"
    )
    got = {r.symbol: r.risk for r in risk.normalize_losses(losses).collect()}
    assert got == {"fell": 7.0, "lowest": 1.0, "rose": 13.5, "highest": 19.5}


@pytest.mark.parametrize("values,expected", [((0.5, 2.0), (0.5, 2.0)), ((0.0, 2.0), (1.0, 3.0))])
def test_normalize_losses_edges(spark, values, expected):
    losses = spark.createDataFrame([("A", values[0]), ("B", values[1])], "symbol string, avg_loss double")
    got = {r.symbol: r.risk for r in risk.normalize_losses(losses).collect()}
    assert got == {"A": expected[0], "B": expected[1]}


def test_normalize_losses_per_group(spark):
    losses = spark.createDataFrame(
        [(1, "A", -2.0), (1, "B", 1.0), (2, "A", 0.5), (2, "B", 2.0)], "g int, symbol string, avg_loss double"
    )
    got = {(r.g, r.symbol): r.risk for r in risk.normalize_losses(losses, ["g"]).collect()}
    assert got == {(1, "A"): 1.0, (1, "B"): 4.0, (2, "A"): 0.5, (2, "B"): 2.0}


def test_average_loss_counts_repeated_dates(spark):
    obs = spark.createDataFrame(
        [("S", D(2018, 10, 19), 9.0), ("S", D(2018, 10, 18), 7.0), ("S", D(2018, 10, 21), 6.0),
         ("S", D(2018, 10, 21), 5.0)],
        "symbol string, trade_date date, close double",
    )
    anchor = spark.createDataFrame([("S", D(2018, 10, 20), 3.5)], "symbol string, trade_date date, close double")
    assert risk.average_loss(obs, anchor).collect()[0].avg_loss == pytest.approx(1.25)


def test_average_loss_anchor_only_is_zero(spark):
    row = [("S", D(2019, 1, 2), 4.0)]
    df = spark.createDataFrame(row, "symbol string, trade_date date, close double")
    assert risk.average_loss(df, df).collect()[0].avg_loss == 0.0


def test_strict_dates(spark):
    texts = ["2024-02-29", "2023-02-29", " 2024-02-29", "02/29/2024", "", None, "2024-2-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_date(F.col("t")).alias("d")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None, None]


def test_sample_pool_draws_from_the_universe(spark):
    universe = spark.createDataFrame([(f"T{i}",) for i in range(7)], "symbol string")
    rows = sampling.sample_pool(spark, universe, 3, seed=7).orderBy("draw").collect()
    assert [r.draw for r in rows] == [1, 2, 3]
    assert {r.symbol for r in rows} <= {f"T{i}" for i in range(7)}


def test_sample_pool_more_draws_than_symbols(spark):
    two = spark.createDataFrame([("A",), ("B",)], "symbol string")
    rows = sampling.sample_pool(spark, two, 9, seed=1).collect()
    assert sorted(r.draw for r in rows) == list(range(1, 10))


@pytest.mark.parametrize(
    "start,end,days",
    [
        (D(2019, 10, 1), D(2019, 10, 31), 23),
        (D(2019, 10, 1), D(2019, 11, 1), 24),
        (D(2018, 11, 16), D(2019, 11, 15), 251),
        (D(2019, 10, 5), D(2019, 10, 6), 0),
    ],
)
def test_trading_calendar(spark, start, end, days):
    cal = calendar.trading_calendar(spark, calendar.default_holidays(spark), start, end)
    assert cal.count() == days


def test_trading_calendar_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        calendar.trading_calendar(spark, calendar.default_holidays(spark), D(2019, 10, 2), D(2019, 10, 1))


def test_holiday_flags(spark):
    """A day listed twice flags its dates once; a null day flags nothing."""
    closed = spark.createDataFrame([(D(2021, 5, 5), "x"), (D(2021, 5, 5), None), (None, "y")], "holiday date, name string")
    days = spark.createDataFrame([(D(2021, 5, 4),), (D(2021, 5, 5),), (D(2021, 5, 5),), (None,)], "trade_date date")
    got = [(r.trade_date, r.is_holiday) for r in calendar.flag_holidays(days, closed).collect()]
    assert sorted(got, key=str) == [(None, False), (D(2021, 5, 4), False), (D(2021, 5, 5), True), (D(2021, 5, 5), True)]


def test_lookup_scalar(spark):
    """The first match by order wins, for every row that asks, and a null or
    absent key gets the default."""
    table = spark.createDataFrame([("b", 2.0, 5), ("b", 8.0, 1), ("c", None, 1), (None, 4.0, 1)], "k string, v double, pos int")
    asked = spark.createDataFrame([("b",), ("b",), ("c",), ("B",), (None,)], "k string")
    got = selection.lookup_scalar(asked, table, "k", "v", "pos").collect()
    assert sorted((r.k or "", r.v) for r in got) == [("", 0.0), ("B", 0.0), ("b", 8.0), ("b", 8.0), ("c", 0.0)]


def test_lookup_array(spark):
    """Arrays may be shorter than the list of names; misses are null."""
    table = spark.createDataFrame([("x", [1.5], 2), ("y", [6.0, 7.0, 8.0], 2), ("y", [], 3)], "k string, v array<double>, pos int")
    asked = spark.createDataFrame([("x",), ("y",), ("z",)], "k string")
    got = selection.lookup_array(asked, table, "k", "v", "pos", ["first", "second"]).collect()
    assert sorted(tuple(r) for r in got) == [("x", 1.5, None), ("y", 6.0, 7.0), ("z", None, None)]


def test_watch_list_names_every_name_once(spark):
    profile = spark.createDataFrame([("A", 2.5, 1.0, 2.0, 3.0, 4.0)], "symbol string, risk double, p25 double, p50 double, p75 double, p95 double")
    names = spark.createDataFrame([("A",), ("A",), ("a",), ("gone",), (None,)], "symbol string")
    got = sorted(tuple(r) for r in selection.watch_list_profile(names, profile).collect())
    assert got == [("A", 2.5, 1.0, 2.0, 3.0, 4.0), ("a", 0.0, None, None, None, None), ("gone", 0.0, None, None, None, None)]


def test_full_history_loss_is_the_mean_less_the_last_close(spark):
    rows = [("S", D(2020, 1, 1), 10.0), ("S", D(2020, 1, 3), 4.0), ("S", D(2020, 1, 2), 7.0), ("T", D(2020, 1, 1), 5.0)]
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    got = {r.symbol: (r.avg_close, r.avg_loss, r.risk) for r in risk.full_history_profile(prices).collect()}
    assert got == {"S": (7.0, 3.0, 4.0), "T": (5.0, 0.0, 1.0)}

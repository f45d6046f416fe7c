"""Hand-worked cases of the signals and the gaps in price histories."""

import datetime as dt

from tickfold.operators import calendar, signals, stats

D = dt.date
PRICES = "symbol string, trade_date date, close double"


def _holidays(spark):
    return spark.createDataFrame([(D(2021, 3, 3), "closed"), (D(2021, 3, 3), None)], "holiday date, name string")


def test_expanding_signal_compares_with_earlier_closes_only(spark):
    """A Saturday's close counts for later days but gives no signal itself."""
    rows = [
        ("S", D(2021, 3, 4), 4.0), ("S", D(2021, 3, 5), 4.0), ("S", D(2021, 3, 6), 9.0),
        ("S", D(2021, 3, 8), 5.0), ("S", D(2021, 3, 9), 6.0), ("T", D(2021, 3, 9), 1.0),
    ]
    got = signals.expanding_p75_signal(spark.createDataFrame(rows, PRICES), _holidays(spark)).collect()
    assert sorted((r.symbol, r.trade_date.day, r.p75_before, r.sell) for r in got) == [
        ("S", 4, None, False),
        ("S", 5, 4.0, False),  # equal to it
        ("S", 8, 9.0, False),  # the third of 4, 4, 9
        ("S", 9, 5.0, True),   # the third of 4, 4, 5, 9
        ("T", 9, None, False),
    ]


def test_gaps_are_trading_days_within_the_history(spark):
    """2021-03-03 is a holiday, the 6th and 7th a weekend."""
    rows = [("S", D(2021, 3, 1), 1.0), ("S", D(2021, 3, 4), 1.0), ("S", D(2021, 3, 9), 1.0), ("T", D(2021, 3, 1), 1.0)]
    got = calendar.calendar_gaps(spark.createDataFrame(rows, PRICES), _holidays(spark)).collect()
    assert sorted((r.symbol, r.trade_date.day) for r in got) == [("S", 2), ("S", 5), ("S", 8)]


def test_point_in_time_profile_stops_before_the_cutoff(spark):
    rows = [("S", D(2021, 3, d), float(d)) for d in (1, 2, 3, 4)] + [("T", D(2021, 3, 3), 1.0)]
    got = stats.point_in_time_profile(spark.createDataFrame(rows, PRICES), D(2021, 3, 3)).collect()
    assert [(r.symbol, r.days, r.avg_close, r.max_close, r.p50, r.p75) for r in got] == [("S", 2, 1.5, 2.0, 1.0, 2.0)]

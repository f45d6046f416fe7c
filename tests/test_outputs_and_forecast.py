"""Sources and sinks by round trip, and the forecast on a made-up series."""

import datetime as dt
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tickfold import schemas
from tickfold.operators import cleaning
from tickfold.plans import forecast
from tickfold.sources import tables

D = dt.date


def test_price_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    with open(os.path.join(path, "prices.csv"), "w") as f:
        # made-up prices in the legacy column order, with an extra column
        f.write("timestamp,symbol,close,extra\n2019-10-01 00:00:00,ABC,12.5,x\n2019-10-02 00:00:00,ABC,oops,y\n")
    raw = tables.read_price_csv(spark, path)
    assert raw.schema == schemas.PRICE_LINE
    clean = cleaning.clean_prices(raw.withColumn("received_at", F.col("timestamp")))
    assert [tuple(r) for r in clean.collect()] == [("ABC", D(2019, 10, 1), 12.5)]


def test_price_csv_matches_columns_by_name(spark, scratch):
    # made-up files in different column orders, with text that needs quoting
    files = {
        "a.csv": 'timestamp,open,close,symbol,remarks\n2019-10-01 00:00:00,1,12.5," A,B","two\nlines, ""quoted"""\n',
        "b.csv": "close,symbol,timestamp,open\n7.25,C ,2019-10-02 16:00:00.000001,99\n8,\"\",2019-10-03 00:00:00,99\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = tables.read_price_csv(spark, scratch).select("symbol", "close", F.col("timestamp").cast("string")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("", 8.0, "2019-10-03 00:00:00"), (" A,B", 12.5, "2019-10-01 00:00:00"), ("C ", 7.25, "2019-10-02 16:00:00.000001")
    ]
    with open(os.path.join(scratch, "c.csv"), "w") as f:
        f.write("symbol,timestamp\nA,2019-10-01 00:00:00\n")
    with pytest.raises(PythonException, match="ValueError: no column close"):
        tables.read_price_csv(spark, scratch).collect()


def test_price_csv_is_read_once_in_any_batches(spark, scratch):
    # made-up files of many lines, one with its header only, one without a line
    for n in range(5):
        with open(os.path.join(scratch, f"{n}.csv"), "w") as f:
            names = ["timestamp", "symbol", "close", "volume"]
            names = names[n % 4:] + names[:n % 4]
            lines = [{"timestamp": "2019-10-01 00:00:00", "symbol": f"S{n}", "close": str(i + 1), "volume": ""} for i in range(25 * (n > 0))]
            f.write("".join(",".join(row[k] for k in names) + "\n" for row in [dict(zip(names, names)), *lines]))
    open(os.path.join(scratch, "empty.csv"), "w").close()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        read = tables.read_price_csv(spark, scratch)
        got = sorted((r.symbol, r.close, r.volume) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted((f"S{n}", float(i + 1), None) for n in range(1, 5) for i in range(25))
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1


def test_project_prices_by_name(spark):
    # made-up rows in another column naming, with text values
    raw = spark.createDataFrame(
        [("2019-10-01 00:00:00", "ABC", "12.5", "x"), ("bad", "ABC", "oops", "y")], "ts string, tick string, px string, z string"
    )
    out = [tuple(r) for r in cleaning.project_prices(raw, "ts", "tick", "px").collect()]
    assert out == [(D(2019, 10, 1), "ABC", 12.5), (None, "ABC", None)]


def holdings_frame(spark):
    return spark.createDataFrame(
        [(1, D(2019, 10, 3), "AAA", 10.0, 90.0), (1, D(2019, 10, 3), "BBB", 20.0, 0.5)], schemas.HOLDING
    )


def test_forecast_learns_a_mean_reverting_series(spark):
    # made-up closes: up one day, down the next, so the next move is predictable
    rows = []
    for s in range(4):
        price = 50.0 + s
        for i in range(300):
            price *= 1.02 if i % 2 == 0 else 1 / 1.02
            rows.append((f"Z{s}", D(2020, 1, 1) + dt.timedelta(days=i), price))
    quotes = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    pred = forecast.close_direction_forecast(quotes, D(2020, 8, 1))
    acc = forecast.forecast_accuracy(pred).collect()[0]
    assert acc.days > 100
    assert acc.accuracy > 0.95


def test_forecast_returns_days_without_look_back(spark):
    days = [(D(2020, 1, 1) + dt.timedelta(n), 10.0 + (n * 7 % 5)) for n in range(120)]
    rows = [("OLD", d, c) for d, c in days] + [("NEW", d, c) for d, c in days[-5:]]
    quotes = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    got = forecast.close_direction_forecast(quotes, days[100][0]).collect()
    assert len(got) == 25
    assert all((r.prob_up is None) == (r.symbol == "NEW") for r in got)

"""Stored clean table, quarantine and the streaming ingest.

All price lines here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from tickfold import schemas
from tickfold.operators import cleaning
from tickfold.sources import fs
from tickfold.streaming import ingest

T = dt.datetime
NAN = float("nan")


def line(sym, day, close, received, src="f"):
    ts = T(2020, 1, day) if day is not None else None
    return (ts, sym, close, None, None, None, 100, "MKT01", received, src, None)


BARS = [
    line("AAA", 6, 10.0, T(2020, 1, 6, 18)),
    line("AAA", 6, 10.0, T(2020, 1, 6, 18)),  # exact repeat
    line("AAA", 7, 11.0, T(2020, 1, 7, 18)),
    line("AAA", 7, 12.0, T(2020, 1, 9, 18)),  # later correction wins
    line("BBB", 6, 5.0, T(2020, 1, 6, 18)),
    line("BBB", 6, 6.0, T(2020, 1, 6, 18)),  # same arrival: greater close wins
    line("CCC", 6, NAN, T(2020, 1, 6, 18)),
    line("CCC", 7, -1.0, T(2020, 1, 7, 18)),
    line(None, 7, 3.0, T(2020, 1, 7, 18)),
    line("DDD", None, 3.0, T(2020, 1, 7, 18)),
    line("aaa ", 6, 7.0, T(2020, 1, 6, 18)),  # another symbol as stored
]

UPDATES = [
    [line("AAA", 6, 9.5, T(2020, 2, 1)), line("AAA", 7, 0.0, T(2020, 2, 1))],  # invalid update keeps old
    [line("EEE", 8, 4.0, T(2020, 2, 2)), line("EEE", 8, 4.0, T(2020, 2, 2))],
    [line("BBB", 6, 6.5, T(2020, 1, 1))],  # received earlier than the stored line: ignored
    [line("AAA", 2, 1.5, T(2020, 2, 3))],  # a late date, long before the others
]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_LINE)


def expected(spark, rows):
    return sorted(cleaning.clean_prices(frame(spark, rows)).collect())


def write_files(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start):
        frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def test_pure_merge_equals_loading_everything(spark):
    bars = frame(spark, BARS)
    stored = cleaning.clean_prices_stored(bars)
    merged = stored
    for batch in UPDATES:
        merged = cleaning.merge_updates(merged, frame(spark, batch))
    everything = BARS + [r for b in UPDATES for r in b]
    assert sorted(merged.select("symbol", "trade_date", "close").collect()) == expected(spark, everything)

"""Compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["price_bars", "price_updates", "market_holidays", "backtest_requests"]


def duck(folder: str, sql: str):
    """Run SQL over views named after the tables; return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, dt.datetime):
        return ("ts", x.replace(tzinfo=None).isoformat())
    if isinstance(x, dt.date):
        return ("d", x.isoformat())
    if isinstance(x, (list, tuple)):
        return tuple(_canon(v) for v in x)
    if hasattr(x, "as_integer_ratio") and not isinstance(x, (int, float)):
        return float(x)
    return x


def _key(r):
    return tuple(
        (x is None, "num" if isinstance(x, (int, float)) and not isinstance(x, bool) else type(x).__name__,
         x if x is not None else 0)
        for x in r
    )


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9):
    """Same columns and the same multiset of rows (doubles within ``rel``)."""
    got_cols = spark_df.columns
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    want_cols, want = duck(folder, sql)
    want = [tuple(_canon(v) for v in r) for r in want]
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    float(x), float(y), rel_tol=rel, abs_tol=1e-9
                ), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)

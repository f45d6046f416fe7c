"""Named queries on submitted backtest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.catalog import common as c
from tickfold.operators import cleaning, requests

CLEAN = c.CLEAN_PRICES_SQL
HOLIDAY_SET = "(SELECT holiday FROM market_holidays WHERE holiday IS NOT NULL)"


def _strict(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


PARSED_DATES_SQL = f"""
SELECT DISTINCT request_id, {_strict('start_date')} AS start_day, {_strict('end_date')} AS end_day
FROM backtest_requests
"""


def parse_request_dates(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_request_dates(c.requests(spark, folder))


_CHECKED_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (note), {_strict('start_date')} AS s, {_strict('end_date')} AS e
           FROM backtest_requests),
p AS ({CLEAN}),
g AS (SELECT min(trade_date) AS first_d, max(trade_date) AS last_d FROM p),
k AS (SELECT count(*) AS n_sym, max(n) AS longest FROM (SELECT symbol, count(*) AS n FROM p GROUP BY symbol)),
cal AS (
  SELECT request_id, count(*) AS n_days FROM (
    SELECT request_id, CAST(d AS DATE) AS day
    FROM r, range(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
  WHERE isodow(day) < 6 AND day NOT IN {HOLIDAY_SET}
  GROUP BY request_id),
checks AS (
  SELECT r.request_id, [
    ('dates_parse', s IS NOT NULL AND e IS NOT NULL),
    ('start_not_after_end', s <= e),
    ('start_within_data', s >= first_d),
    ('end_within_data', e <= last_d),
    ('pool_size', pool_size BETWEEN 1 AND n_sym),
    ('sample_size', sample_size BETWEEN 1 AND longest),
    ('runs', runs >= 1),
    ('fund', fund > 0),
    ('on_missing', on_missing IS NULL OR lower(trim(on_missing)) IN ('carry', 'drop')),
    ('calendar_not_empty', coalesce(n_days, 0) > 0)
  ] AS rs
  FROM r CROSS JOIN g CROSS JOIN k LEFT JOIN cal USING (request_id))
SELECT request_id, x[1] AS rule, coalesce(x[2], false) AS passed
FROM (SELECT request_id, unnest(rs) AS x FROM checks)
"""

VALIDATION_SQL = _CHECKED_SQL


def validate_backtest_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_requests(
        c.requests(spark, folder), c.clean(spark, folder), c.holidays(spark, folder)
    )


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    reqs = c.requests(spark, folder)
    checks = requests.validate_requests(reqs, c.clean(spark, folder), c.holidays(spark, folder))
    return requests.valid_requests(reqs, checks)


REQUEST_TRADING_DAYS_SQL = f"""
WITH v AS (SELECT request_id FROM ({VALIDATION_SQL}) GROUP BY request_id HAVING bool_and(passed)),
r AS (SELECT DISTINCT request_id, {_strict('start_date')} AS s, {_strict('end_date')} AS e
      FROM backtest_requests WHERE request_id IN (SELECT request_id FROM v)),
d AS (SELECT request_id, CAST(t.d AS DATE) AS trade_date
      FROM r, range(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT request_id, trade_date,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY trade_date) AS INTEGER) AS day_number
FROM d WHERE isodow(trade_date) < 6 AND trade_date NOT IN {HOLIDAY_SET}
"""


def request_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_trading_days(_valid(spark, folder), c.holidays(spark, folder))


VALIDITY_BY_ACCOUNT_SQL = f"""
WITH v AS ({VALIDATION_SQL}),
a AS (SELECT DISTINCT request_id, account FROM backtest_requests),
ok AS (SELECT request_id, bool_and(passed) AS ok FROM v GROUP BY request_id),
f AS (SELECT a.account, v.rule, count(*) AS n FROM v JOIN a USING (request_id)
      WHERE NOT v.passed GROUP BY a.account, v.rule),
top AS (SELECT account, arg_min(rule, (-n, rule)) AS top_failure FROM f GROUP BY account)
SELECT a.account, count(*) AS requests, count(*) FILTER (WHERE ok.ok) AS valid, top.top_failure
FROM a JOIN ok USING (request_id) LEFT JOIN top USING (account)
GROUP BY a.account, top.top_failure
"""


def request_validity_by_account(spark: SparkSession, folder: str) -> DataFrame:
    reqs = c.requests(spark, folder)
    checks = requests.validate_requests(reqs, c.clean(spark, folder), c.holidays(spark, folder))
    return requests.validity_by_account(reqs, checks)

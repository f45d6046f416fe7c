"""Named research queries: policy search over sell levels and basket sizes,
and the next-close direction forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.catalog import common as c
from tickfold.catalog import sampling as csa
from tickfold.operators import adjustments, calendar
from tickfold.plans import backtest, forecast, price_range, search


def threshold_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the default grid of sell levels and basket sizes by mean final
    value over the default runs, pool and range."""
    pooled, quotes = csa.pool_quotes(spark, folder)
    days = backtest.replay_days(spark, quotes, c.holidays(spark, folder), c.START, c.END)
    return search.threshold_search(
        spark, pooled, quotes, days, c.RUNS, c.SEED, c.FUND, c.SAMPLE_SIZE, c.ON_MISSING
    )


def close_direction_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on trading days before ``FORECAST_CUTOFF``, predict every symbol's
    next-close direction on the days after it."""
    quotes = calendar.trading_quotes(c.clean(spark, folder), c.holidays(spark, folder))
    return forecast.close_direction_forecast(quotes, c.FORECAST_CUTOFF)


def forecast_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """The range in which each symbol's adjusted close will probably lie 21
    prices ahead."""
    adjusted = adjustments.adjust_prices(c.clean(spark, folder), c.corporate_actions(spark, folder))
    return price_range.forecast_price_range(adjusted, seed=c.SEED)


def _threshold_search_sql() -> str:
    from tickfold.catalog.backtest import _settings_runs_sql

    return _settings_runs_sql(
        """
, v AS (SELECT h.setting_id, h.run_id, d.trade_date, sum(h.shares * h.close) AS value
        FROM h JOIN days d USING (day_no) WHERE h.shares > 0 GROUP BY h.setting_id, h.run_id, d.trade_date),
f AS (SELECT setting_id, run_id, arg_max(value, trade_date) AS final FROM v GROUP BY setting_id, run_id),
s AS (SELECT setting_id, count(*) AS runs, avg(final) AS mean_final_value, min(final) AS min_final_value,
             max(final) AS max_final_value FROM f GROUP BY setting_id)
SELECT s.setting_id, st.level, st.min_size, st.max_size, s.runs, s.mean_final_value, s.min_final_value,
       s.max_final_value, CAST(rank() OVER (ORDER BY s.mean_final_value DESC) AS INTEGER) AS rank
FROM s JOIN st USING (setting_id)
""",
        search.LEVELS,
        search.BASKET_SIZES,
    )


THRESHOLD_SEARCH_SQL = _threshold_search_sql()

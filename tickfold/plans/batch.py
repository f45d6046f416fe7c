"""Many backtest requests in one distributed plan.

Each valid request brings its own date range, pool size, number of runs,
loss sample size, fund, seed and missing-quote rule. They all run together:
every table below is keyed by ``request_id`` (and ``run_id``), so a batch of
thousands of requests is one set of Spark jobs, not a loop over requests.

Per request, exactly as a single backtest does it: draw the pool, profile
the pooled symbols over their whole history (statistics, a sampled loss and
its normalisation within the request), take the range's trading-day quotes,
open every run on the first quoted day with the whole fund over all quoted
symbols, and after that buy each run's random basket with the day's sale
proceeds. The statistics that do not depend on the request (mean, maximum,
percentiles) are computed once per symbol and shared by all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import calendar, risk, sampling, selection, stats
from tickfold.plans import backtest
from tickfold.session import cut

GROUP = ["request_id"]


def request_settings(valid: DataFrame) -> DataFrame:
    """Run parameters of valid requests (as from ``requests.valid_requests``).

    A request without a seed gets its request id as seed, so its draws are
    still reproducible.
    """
    return valid.select(
        "request_id",
        "start_day",
        "end_day",
        F.col("pool_size").cast("long").alias("pool_size"),
        F.col("runs").cast("long").alias("runs"),
        F.col("sample_size").cast("long").alias("sample_size"),
        F.col("fund").cast("double").alias("fund"),
        F.coalesce(F.col("seed"), F.col("request_id")).cast("long").alias("seed"),
        (F.col("missing_rule") == "drop").alias("drop"),
    )


def parameter_settings(
    spark: SparkSession,
    holidays: DataFrame,
    start,
    end,
    pool_size: int,
    runs: int,
    sample_size: int,
    fund: float,
    seed: int,
    on_missing: str = "carry",
    request_id: int = 0,
) -> DataFrame:
    """One backtest's parameters as a one-row settings table.

    Raises ``ValueError`` before any price work for a reversed range, a
    range without a trading day, non-positive sizes or fund, or an unknown
    missing-quote rule. A pool larger than the universe is allowed: draws
    are with replacement.
    """
    from tickfold.operators.calendar import check_range, trading_calendar

    s, e = check_range(start, end)
    if min(pool_size, runs, sample_size) < 1 or not fund > 0:
        raise ValueError("pool_size, runs and sample_size must be at least 1 and fund above 0")
    if on_missing not in backtest.ON_MISSING:
        raise ValueError(f"on_missing must be one of {backtest.ON_MISSING}")
    if trading_calendar(spark, holidays, s, e).isEmpty():
        raise ValueError(f"no trading day between {s} and {e}")
    row = (request_id, s, e, pool_size, runs, sample_size, float(fund), seed, on_missing == "drop")
    schema = (
        "request_id long, start_day date, end_day date, pool_size long, runs long, sample_size long, "
        "fund double, seed long, drop boolean"
    )
    return spark.createDataFrame([row], schema)


def request_quotes(spark: SparkSession, prices: DataFrame, holidays: DataFrame, settings: DataFrame) -> DataFrame:
    """The trading-day quotes of each request's pool and range, with the
    profile of the pool's whole history.

    Returns ``request_id, symbol, trade_date, close, p75, risk``, materialised
    since the replay reads it several times. Statistics that no draw touches
    are computed once per symbol, whatever the number of requests.
    """
    g = GROUP
    # One row per request and pooled symbol (parameter-sized); it feeds three
    # branches, so it is materialised once rather than re-drawn in each.
    members = cut(sampling.draw_pools(spark, prices, settings, g).select(*g, "symbol").distinct())
    pooled = cut(selection.restrict_to_pool(prices.select("symbol", "trade_date", "close"), members))
    wanted = members.join(settings.select(*g, "seed", "sample_size"), g)
    losses = risk.normalize_losses(risk.sampled_losses(sampling.draw_history(pooled, wanted, g), g), g)
    profile = losses.join(stats.close_statistics(pooled).select("symbol", "p75"), "symbol")

    span = settings.agg(F.min("start_day"), F.max("end_day")).first()
    ranges = members.join(settings.select(*g, "start_day", "end_day"), g)
    quotes = calendar.trading_quotes(selection.prices_in_range(pooled, *span), holidays) if span[0] else pooled.limit(0)
    ranged = quotes.join(ranges, "symbol").where(F.col("trade_date").between(F.col("start_day"), F.col("end_day")))
    return cut(ranged.join(profile, [*g, "symbol"]).select(*g, "symbol", "trade_date", "close", "p75", "risk"))


def run_requests(
    spark: SparkSession,
    prices: DataFrame,
    holidays: DataFrame,
    settings: DataFrame,
    min_size: int = 3,
    max_size: int = 6,
) -> backtest.Replay:
    """Replay every run of every request in ``settings``."""
    g = GROUP
    settings = cut(settings)
    enriched = request_quotes(spark, prices, holidays, settings)

    first = enriched.groupBy(*g).agg(F.min("trade_date").alias("first_day"))
    days = calendar.is_trading_day(
        holidays,
        settings.select(*g, "drop", F.explode(F.sequence("start_day", "end_day")).alias("trade_date")),
    )
    days = cut(days.join(first, g).where(F.col("trade_date") >= F.col("first_day")).select(*g, "trade_date", "drop"))

    run_ids = settings.select(*g, F.explode(F.sequence(F.lit(1).cast("long"), F.col("runs"))).alias("run_id"))
    dated = enriched.join(first, g)
    opening = risk.loss_weights(
        dated.where(F.col("trade_date") == F.col("first_day")).select(*g, "symbol", "trade_date", "risk"),
        [*g, "trade_date"],
    ).join(run_ids, g)
    later = dated.where(F.col("trade_date") > F.col("first_day"))
    sizes = settings.select(
        *g, "runs", "seed", F.lit(min_size).cast("long").alias("min_size"), F.lit(max_size).cast("long").alias("max_size")
    )
    baskets = sampling.draw_baskets(later.select(*g, "trade_date", "symbol"), sizes, g)
    cols = [*g, "run_id", "trade_date", "symbol", "weight"]
    buys = opening.select(*cols).unionByName(risk.basket_weights(baskets, later, g).select(*cols))

    funds = run_ids.join(settings.select(*g, F.col("fund").alias("cash")), g)
    return backtest.replay(enriched, days, buys, funds=funds, group=g)

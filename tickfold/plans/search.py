"""Policy search: replay one backtest under several sell levels and basket
sizes and rank the settings by final portfolio value.

All settings share the pool, the sampled profile, the calendar and the seed,
so they differ only in the rule under test. They are replayed together as
one grouped replay keyed by ``setting_id``: the quotes are repeated once per
setting (the grid is a parameter, a handful of rows), never per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.operators import risk, sampling, stats
from tickfold.plans import backtest
from tickfold.session import cut

# Settings tried by default: sell levels crossed with basket size ranges.
LEVELS = (0.5, 0.75, 0.9, 0.95)
BASKET_SIZES = ((1, 3), (3, 6), (6, 10))


def settings_grid(spark: SparkSession, levels=LEVELS, sizes=BASKET_SIZES) -> DataFrame:
    rows = [
        (i * len(sizes) + j + 1, i, float(level), int(mn), int(mx))
        for i, level in enumerate(levels)
        for j, (mn, mx) in enumerate(sizes)
    ]
    return spark.createDataFrame(rows, "setting_id long, level_pos int, level double, min_size long, max_size long")


def threshold_search(
    spark: SparkSession,
    pooled: DataFrame,
    quotes: DataFrame,
    days: DataFrame,
    runs: int,
    seed: int,
    fund: float,
    sample_size: int,
    on_missing: str = "carry",
    levels=LEVELS,
    sizes=BASKET_SIZES,
) -> DataFrame:
    """Rank sell-level and basket-size settings by mean final value.

    ``pooled`` is the pool's whole clean history, ``quotes`` its trading-day
    quotes in the range and ``days`` the range's trading days from the first
    quoted one. Returns one row per setting: setting_id, level, min_size,
    max_size, runs, mean_final_value, min_final_value, max_final_value and
    rank (1 for the highest mean, ties sharing the smaller rank).
    """
    grid = settings_grid(spark, levels, sizes)
    ids = [r["setting_id"] for r in grid.select("setting_id").collect()]
    g = ["setting_id"]

    profile = risk.symbol_profile(pooled, sample_size, seed).select("symbol", "risk")
    levels_arr = F.array(*[stats.exact_quantile(float(x)) for x in levels])
    thresholds = pooled.groupBy("symbol").agg(levels_arr.alias("qs")).select(
        "symbol", F.posexplode("qs").alias("level_pos", "p75")
    )
    per_setting = F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("setting_id")
    enriched = (
        quotes.select("symbol", "trade_date", "close", per_setting)
        .join(F.broadcast(grid.select("setting_id", "level_pos")), "setting_id")
        .join(thresholds, ["symbol", "level_pos"])
        .join(profile, "symbol")
        .select("setting_id", "symbol", "trade_date", "close", "p75", "risk")
    )
    enriched = cut(enriched)
    first = enriched.agg(F.min("trade_date")).first()[0]
    set_days = days.select("trade_date", per_setting)

    run_list = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(int(runs)).cast("long"))).alias("run_id")
    day1 = enriched.where(F.col("trade_date") == F.lit(first)).select(*g, "symbol", "trade_date", "risk")
    opening = risk.loss_weights(day1, [*g, "trade_date"]).select(*g, run_list, "trade_date", "symbol", "weight")
    later = enriched.where(F.col("trade_date") > F.lit(first))
    draw = grid.select(
        *g, F.lit(int(runs)).cast("long").alias("runs"), F.lit(int(seed)).cast("long").alias("seed"), "min_size", "max_size"
    )
    baskets = sampling.draw_baskets(later.select(*g, "trade_date", "symbol"), draw, g)
    buys = opening.unionByName(risk.basket_weights(baskets, later, g))
    funds = grid.select(*g, run_list, F.lit(float(fund)).alias("cash"))

    rep = backtest.replay(enriched, set_days, buys, funds=funds, group=g, on_missing=on_missing)
    finals = rep.valuations().groupBy(*g, "run_id").agg(F.max_by("value", "trade_date").alias("final"))
    summary = finals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("final").alias("mean_final_value"),
        F.min("final").alias("min_final_value"),
        F.max("final").alias("max_final_value"),
    )
    # One row per setting: the ranking window sees only the small grid.
    rank = F.rank().over(Window.orderBy(F.col("mean_final_value").desc())).cast("int")
    return summary.join(grid, g).select(
        *g, "level", "min_size", "max_size", "runs", "mean_final_value", "min_final_value", "max_final_value",
        rank.alias("rank"),
    )

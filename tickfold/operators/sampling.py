"""Seeded random draws that any partitioning reproduces.

Each draw is a pure function of (seed, purpose, key), computed with a hash
inside Spark, so a rerun after a lost executor or on another cluster picks
the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.scalars import literal_of

from tickfold.functions.hashing import seeded_hash, uniform_index
from tickfold.session import cut, spread

# Symbols are spread over this many hash buckets to number them 0..N-1
# without funnelling the universe through one task.
INDEX_BUCKETS = 256


def dense_index(
    keys: DataFrame, key: str, groups: list[str] | None = None, buckets: int = INDEX_BUCKETS
) -> DataFrame:
    """Number the distinct values of ``key`` 0..N-1 within each group.

    Values are hashed into ``buckets`` sub-groups, each sub-group is numbered
    on its own (ordered by value), and a running total of sub-group sizes -
    at most ``buckets`` rows per group - gives each its offset. A large group
    is therefore never numbered by a single task. The numbering depends only
    on the data, not on partitioning.
    """
    groups = list(groups or [])
    b = F.pmod(seeded_hash(0, "bucket", F.col(key)), F.lit(buckets)).alias("bucket")
    tagged = keys.select(*groups, key, b)
    sizes = tagged.groupBy(*groups, "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(*groups).orderBy("bucket") if groups else Window.orderBy("bucket")
    offsets = sizes.select(
        *groups, "bucket", (F.sum("size").over(before) - F.col("size")).alias("offset")
    )
    rn = F.row_number().over(Window.partitionBy(*groups, "bucket").orderBy(key)) - 1
    return tagged.withColumn("rn", rn).join(offsets, [*groups, "bucket"]).select(
        *groups, key, (F.col("offset") + F.col("rn")).alias("idx")
    )


def sample_pool(spark: SparkSession, universe: DataFrame, pool_size: int, seed: int) -> DataFrame:
    """``pool_size`` independent uniform draws, with replacement.

    Draw ``d`` picks index ``hash(seed, "pool", d) mod N`` of the numbered
    universe; the draws table has ``pool_size`` rows.
    """
    if pool_size < 1:
        raise ValueError("pool_size must be at least 1")
    indexed = dense_index(universe.select("symbol").distinct(), "symbol")
    n = literal_of(indexed.select(F.count(F.lit(1))))
    draws = spark.range(1, pool_size + 1).select(F.col("id").alias("draw"))
    picks = draws.select("draw", uniform_index(seed, "pool", n, F.col("draw")).alias("idx"))
    return picks.join(indexed, "idx").select("draw", "symbol")


def number_history(prices: DataFrame) -> DataFrame:
    """``symbol, pos, trade_date, close``: each symbol's closes numbered from 0
    in date order. The window holds one symbol's history, which has at most
    one row per date, so it is bounded by the length of the calendar."""
    pos = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")) - 1
    return prices.select("symbol", pos.cast("long").alias("pos"), "trade_date", "close")


def draw_history(prices: DataFrame, wanted: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Draw observations and an anchor from symbols' histories by position.

    ``wanted`` has ``*group, symbol, sample_size, seed``. Each row gets up to
    ``sample_size`` observations, uniformly without replacement, and one
    anchor, uniform and independent of them. Only the drawn positions meet the
    prices, so a history is numbered once however many groups draw from it.
    Returns ``*group, symbol, trade_date, close, anchor`` (boolean).
    """
    group = list(group or [])
    sizes = prices.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    n, seed, symbol = F.col("n"), F.col("seed"), F.col("symbol")
    observed = _floyd_subset(n, F.least(F.col("sample_size").cast("long"), n), [symbol], seed, "obs")
    drawn = F.concat(
        F.transform(observed, lambda pos: F.struct(pos.alias("pos"), F.lit(False).alias("anchor"))),
        F.array(F.struct(uniform_index(seed, "anchor", n, symbol).alias("pos"), F.lit(True).alias("anchor"))),
    )
    # These rows are small but cost many draws each.
    picks = spread(wanted.join(sizes, "symbol")).select(*group, "symbol", F.inline(drawn))
    return picks.join(number_history(prices), ["symbol", "pos"]).select(
        *group, "symbol", "trade_date", "close", "anchor"
    )


def draw_per_symbol(prices: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """``draw_history`` for every symbol with one sample size and seed."""
    size, seed = F.lit(int(sample_size)).alias("sample_size"), F.lit(int(seed)).cast("long").alias("seed")
    return draw_history(prices, prices.select("symbol").distinct().select("symbol", size, seed))


def sample_observations(prices: DataFrame, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per symbol, uniformly without replacement."""
    if k < 1:
        raise ValueError("sample size must be at least 1")
    return draw_per_symbol(prices, k, seed).where("not anchor").drop("anchor")


def sample_anchor(prices: DataFrame, seed: int) -> DataFrame:
    """One uniformly chosen row per symbol, independent of the observations."""
    return draw_per_symbol(prices, 0, seed).where("anchor").drop("anchor")


def draw_pools(spark: SparkSession, universe: DataFrame, settings: DataFrame, group: list[str]) -> DataFrame:
    """Pools for many backtests: ``settings`` has ``*group, pool_size, seed``;
    each group gets draws 1..pool_size exactly as ``sample_pool`` draws them."""
    # One row per symbol, read several times: the prices behind it are read once.
    symbols = cut(universe.select("symbol").distinct())
    indexed = dense_index(symbols, "symbol")
    n = literal_of(symbols.select(F.count(F.lit(1))))
    draws = settings.select(
        *group, "seed", F.explode(F.sequence(F.lit(1).cast("long"), F.col("pool_size").cast("long"))).alias("draw")
    )
    picks = draws.select(*group, "draw", uniform_index(F.col("seed"), "pool", n, F.col("draw")).alias("idx"))
    return picks.join(indexed, "idx").select(*group, "draw", "symbol")


def _floyd_subset(q, m, key_cols, seed, tag: str = "basket"):
    """Floyd's algorithm: ``m`` distinct uniform indices in ``[0, q)``.

    For j = q-m .. q-1 draw t uniform in [0, j]; add t unless already taken,
    else add j. Every m-subset is equally likely. Runs as one higher-order
    expression over at most ``m`` steps per row.
    """
    steps = F.sequence(q - m, q - F.lit(1))

    def step(acc, j):
        t = uniform_index(seed, tag, j + F.lit(1), *key_cols, j)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(
            F.array_append(acc, t)
        )

    empty = F.array().cast("array<bigint>")
    return F.when(m > 0, F.aggregate(steps.cast("array<bigint>"), empty, step)).otherwise(empty)


def sample_baskets(
    spark: SparkSession,
    quotes: DataFrame,
    runs: int,
    seed: int,
    min_size: int = 3,
    max_size: int = 6,
) -> DataFrame:
    """Each run's purchase basket on each quoted day (one set of settings)."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    if not 1 <= min_size <= max_size:
        raise ValueError("need 1 <= min_size <= max_size")
    settings = {"runs": runs, "seed": seed, "min_size": min_size, "max_size": max_size}
    return draw_baskets(quotes, {k: F.lit(v).cast("long") for k, v in settings.items()})


def draw_baskets(quotes: DataFrame, settings, group: list[str] | None = None) -> DataFrame:
    """Baskets for many backtests at once.

    ``quotes`` has ``*group, trade_date, symbol``. ``settings`` gives each
    group's ``runs, seed, min_size, max_size``: either a DataFrame keyed by
    ``group`` or a dict of literal columns. For each group, run 1..runs and
    quoted day, a size is drawn uniformly from min_size..max_size, then that
    many distinct quoted symbols (all of them if fewer are quoted).

    Baskets are drawn as index sets per (run, day) with Floyd's algorithm -
    at most max_size hash draws each - and resolved by an equi-join to the
    day's numbered quotes, so quotes are never copied once per run and no
    run-day ever materialises its whole cross-section.
    """
    group = list(group or [])
    numbered = dense_index(quotes.select(*group, "trade_date", "symbol"), "symbol", [*group, "trade_date"])
    per_day = quotes.groupBy(*group, "trade_date").agg(F.count(F.lit(1)).alias("q"))
    if isinstance(settings, DataFrame):
        per_day = per_day.join(settings.select(*group, "runs", "seed", "min_size", "max_size"), group)
    else:
        per_day = per_day.withColumns(settings)
    # These rows are small but cost many draws each.
    run_days = spread(per_day).select(
        *group, "trade_date", "q", "seed", "min_size", "max_size",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("runs").cast("long"))).alias("run_id"),
    )
    seed = F.col("seed")
    keys = [F.col("run_id"), F.col("trade_date")]
    span = F.col("max_size") - F.col("min_size") + F.lit(1)
    size = F.col("min_size") + uniform_index(seed, "size", span, *keys)
    m = F.least(size, F.col("q"))
    picks = run_days.select(
        *group, "run_id", "trade_date", F.explode(_floyd_subset(F.col("q"), m, keys, seed)).alias("idx")
    )
    return picks.join(numbered, [*group, "trade_date", "idx"]).select(*group, "run_id", "trade_date", "symbol")

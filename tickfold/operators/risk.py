"""Loss scores, their normalisation into risk, and risk-based weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.scalars import literal_of
from tickfold.operators import sampling, stats


def average_loss(observations: DataFrame, anchors: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Mean price drop between each observation and its symbol's anchor.

    For an observation (d, c) and anchor (d0, c0) the loss is ``c - c0`` when
    ``d < d0`` and ``c0 - c`` otherwise: the earlier price minus the later,
    positive when the price fell. Repeated observations all count. The
    anchors table has one row per symbol (and group), so the join never
    multiplies rows.
    """
    group = list(group or [])
    a = anchors.select(
        *group, "symbol", F.col("trade_date").alias("d0"), F.col("close").alias("c0")
    )
    loss = F.when(
        F.col("trade_date") < F.col("d0"), F.col("close") - F.col("c0")
    ).otherwise(F.col("c0") - F.col("close"))
    return (
        observations.select(*group, "symbol", "trade_date", "close")
        .join(a, [*group, "symbol"])
        .groupBy(*group, "symbol")
        .agg(F.avg(loss).alias("avg_loss"))
    )


def sampled_losses(drawn: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``average_loss`` of drawn observations against their drawn anchor.

    ``drawn`` comes from ``sampling.draw_history``. The window holds one
    symbol's draws, the sample size and one more.
    """
    group = list(group or [])
    mine = Window.partitionBy(*group, "symbol")
    date, close = F.col("trade_date"), F.col("close")
    anchor = F.max(F.when(F.col("anchor"), F.struct(date.alias("date"), close.alias("close")))).over(mine)
    loss = F.when(date < F.col("a.date"), close - F.col("a.close")).otherwise(F.col("a.close") - close)
    return drawn.withColumn("a", anchor).where("not anchor").groupBy(*group, "symbol").agg(
        F.avg(loss).alias("avg_loss")
    )


def _loss_to_latest() -> Column:
    return (F.avg("close") - F.max_by("close", "trade_date")).alias("avg_loss")


def full_history_losses(prices: DataFrame) -> DataFrame:
    """``average_loss`` of all rows against each symbol's latest one: every
    row is earlier than the anchor, so it is the mean close less the last."""
    return prices.groupBy("symbol").agg(_loss_to_latest())


def normalize_losses(losses: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Shift losses so that risk is positive.

    With ``m`` the smallest loss over all symbols (of the group): if
    ``m > 0`` risk is the loss; otherwise every loss is shifted by
    ``|m| + 1`` so the smallest becomes 1. Without a group ``m`` is computed
    once and put into the plan as a constant; with one, a grouped minimum is
    joined back - never a one-partition window. Other columns are kept.
    """
    group = list(group or [])
    if group:
        mins = losses.groupBy(*group).agg(F.min("avg_loss").alias("_m"))
        losses = losses.join(mins, group)
        m = F.col("_m")
    else:
        # One row per symbol: materialised once so the minimum and the
        # shifted scores do not each recompute the losses.
        from tickfold.session import cut

        losses = cut(losses)
        m = literal_of(losses.select(F.min("avg_loss")))
    shift = F.when(m > 0, F.lit(0.0)).otherwise(F.abs(m) + F.lit(1.0))
    return losses.withColumn("risk", F.col("avg_loss") + shift).drop("_m")


PROFILE_COLUMNS = [
    "symbol", "avg_close", "max_close", "p25", "p50", "p75", "p95", "avg_loss", "risk",
]


def full_history_profile(prices: DataFrame) -> DataFrame:
    """Deterministic profile: all rows are observations, the latest is the anchor."""
    profile = stats.close_statistics(prices, _loss_to_latest())
    return normalize_losses(profile).select(*PROFILE_COLUMNS)


def symbol_profile(prices: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Profile with a sampled loss: ``sample_size`` observations drawn without
    replacement and a separately drawn anchor per symbol."""
    losses = normalize_losses(sampled_losses(sampling.draw_per_symbol(prices, sample_size, seed)))
    return stats.close_statistics(prices).join(losses, "symbol").select(*PROFILE_COLUMNS)


def _risk_weight(risk: Column, total: Column, n: Column) -> Column:
    return F.when(n == 1, F.lit(1.0)).otherwise((total - risk) / ((n - 1) * total))


def loss_weights(quotes: DataFrame, group: list[str], risk: str = "risk") -> DataFrame:
    """Risk weights within each group: ``(L - risk) / ((n - 1) * L)``.

    ``L`` is the group's total risk and ``n`` its size; a group of one gets
    weight 1. Weights sum to 1 and lower risk gets more. Group totals come
    from a partially aggregated ``groupBy`` joined back on the group key, so
    a very large cross-section is never sorted into one window partition.
    """
    totals = quotes.groupBy(*group).agg(
        F.sum(risk).alias("_L"), F.count(F.lit(1)).alias("_n")
    )
    w = _risk_weight(F.col(risk), F.col("_L"), F.col("_n"))
    return quotes.join(totals, group).withColumn("weight", w).drop("_L", "_n")


def basket_weights(baskets: DataFrame, quotes: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``*group, run_id, trade_date, symbol, weight``: each basket's symbols
    weighted by their risk as in ``loss_weights``. Symbols without a quote that
    day are left out. The window holds one basket."""
    group = list(group or [])
    picked = baskets.join(quotes.select(*group, "symbol", "trade_date", "risk"), [*group, "symbol", "trade_date"])
    basket = Window.partitionBy(*group, "run_id", "trade_date")
    weight = _risk_weight(F.col("risk"), F.sum("risk").over(basket), F.count(F.lit(1)).over(basket))
    return picked.select(*group, "run_id", "trade_date", "symbol", weight.alias("weight"))

"""Portfolio replay: many portfolios over many days in one distributed plan.

The rule, per portfolio (``run_id``) and trading day D after the first::

    sell[s]    = quoted[s] and close[s] > p75[s]
    cash       = sum of shares[s] * close[s] where sell[s]
    shares'[s] = (0 if sell[s] else shares[s]) + w[s] * cash / close[s]

On the first day the whole fund is spread over the day's basket. Under
``drop`` a held symbol without a quote vanishes; under ``carry`` it keeps
its shares at its last close and cannot be sold.

How it runs without a loop over days
------------------------------------
Sell flags, carried closes and the day a position next ends depend on the
symbol and the day only, so they are worked out once per symbol for all
portfolios (``symbol_marks``). A purchase looks its day up there and learns
when it will be sold. What remains couples days only through the daily cash.
Write ``b[j, s] = w[j, s] / close[j, s]`` for what one unit of day-j cash buys
of s. A position bought on day j is worth ``close[e, s] * b[j, s] * cash[j]``
when it is next sold on day e, so::

    cash[e] = sum over j < e of K[e, j] * cash[j]
    K[e, j] = sum over symbols s bought on j and next sold on e
              of close[e, s] * b[j, s]

Each purchase adds to exactly one cell of K, which a partially aggregated
``groupBy`` sums. K has at most days^2/2 cells per run whatever the number of
symbols, and the forward substitution over it is the only sequential step: a
sum per run and sale day, runs in parallel. Purchases then add up to
stretches of days with constant shares, and only the result itself has a row
per run, symbol and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickfold.functions.scalars import literal_of
from tickfold.operators import calendar, risk
from tickfold.operators.calendar import check_range
from tickfold.session import cut

ON_MISSING = ("carry", "drop")


def _cash_solver(keys: list[str]):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Forward substitution of each portfolio's cash recurrence.

        Rows are ``(*keys, e, j, k)`` in order of keys and e: ``cash[e] += k *
        cash[j]``, with ``j = -1`` marking a fixed amount ``k`` (the opening
        fund). A portfolio or a day may go on in the next batch.
        """
        names = [*keys, "day_no", "cash"]
        current, day, cash = None, None, {}
        for rows in batches:
            found = []
            for *portfolio, e, j, k in rows[[*keys, "e", "j", "k"]].itertuples(index=False, name=None):
                if e != day or portfolio != current:
                    if current is not None:
                        found.append((*current, day, cash[day]))
                    if portfolio != current:
                        current, cash = portfolio, {-1: 1.0}
                    day = e
                    cash[day] = 0.0
                cash[day] += k * cash.get(j, 0.0)
            if found:
                yield pd.DataFrame(found, columns=names)
        if current is not None:
            yield pd.DataFrame([(*current, day, cash[day])], columns=names)

    return solve


@dataclass
class Replay:
    """Replayed portfolios. A portfolio is identified by ``keys`` (``run_id``
    after any batch keys such as ``request_id``).

    days:      batch keys, day_no, trade_date.
    marks:     ``symbol_marks`` of those days.
    purchases: keys, symbol, day_no, trade_date, close, bought (shares).
    stretches: keys, symbol, day_no, until, shares: what a portfolio holds
               after trading on each day from day_no to the one before until.
    """

    days: DataFrame
    marks: DataFrame
    purchases: DataFrame
    stretches: DataFrame
    first_sale_day: int
    keys: list[str]

    def _marked(self, positions: DataFrame, first: Column, last: Column) -> DataFrame:
        """``positions`` once for each day from first to last, with its marks."""
        group = self.keys[:-1]
        daily = positions.where(first <= last).withColumn("day_no", F.explode(F.sequence(first, last)))
        return daily.join(daily_marks(self.marks), [*group, "symbol", "day_no"]).join(self.days, [*group, "day_no"])

    def _after_trading(self) -> DataFrame:
        return self._marked(self.stretches, F.greatest("day_no", F.lit(1)), F.col("until") - 1)

    def _before_trading(self) -> DataFrame:
        """The previous day's positions, at the day's closes."""
        return self._marked(
            self.stretches, F.greatest(F.col("day_no") + 1, F.lit(self.first_sale_day)), F.col("until")
        )

    def holdings(self) -> DataFrame:
        return self._after_trading().select(*self.keys, "trade_date", "symbol", "close", "shares")

    def valuations(self) -> DataFrame:
        return portfolio_value(self.holdings(), self.keys)

    def sell_positions(self) -> DataFrame:
        return self._before_trading().where(F.col("quoted") | ~F.col("drop")).select(
            *self.keys, "trade_date", "symbol", "close", "shares", "quoted", "sell"
        )

    def sale_proceeds(self) -> DataFrame:
        sold = F.when(F.col("sell"), F.col("shares") * F.col("close")).otherwise(F.lit(0.0))
        return self._before_trading().groupBy(*self.keys, "trade_date").agg(F.sum(sold).alias("cash"))

    def reinvestments(self) -> DataFrame:
        return self.purchases.where(F.col("day_no") >= self.first_sale_day).select(
            *self.keys, "trade_date", "symbol", "close", "bought"
        )

    def profit_by_symbol(self) -> DataFrame:
        """Days held, profit and final worth of each symbol ever held.

        A position earns its shares times the change of its close since the
        day before; trading at the close is neither gain nor loss. So profits
        sum to the last value less the fund, unless positions are dropped.
        """
        worth = F.when(F.col("day_no") == F.col("last_day"), F.col("shares") * F.col("close"))
        held = self._after_trading().select(
            *self.keys, "symbol", F.lit(1).alias("days"), F.lit(0.0).alias("gain"), worth.alias("worth")
        )
        earned = self._before_trading().select(
            *self.keys, "symbol", F.lit(0).alias("days"),
            (F.col("shares") * (F.col("close") - F.col("prev_close"))).alias("gain"),
            F.lit(None).cast("double").alias("worth"),
        )
        return held.unionByName(earned).groupBy(*self.keys, "symbol").agg(
            F.sum("days").alias("days_held"),
            F.sum("gain").alias("profit"),
            F.coalesce(F.sum("worth"), F.lit(0.0)).alias("end_value"),
        ).where("days_held > 0")

    def against_holding(self) -> DataFrame:
        """Each day's ``value`` and ``hold_value``, the worth of the first
        day's purchase had it never been traded; for carried positions."""
        first = self.purchases.where("day_no = 1").select(
            *self.keys, "symbol", "day_no", "bought", F.col("last_day").alias("end")
        )
        kept = self._marked(first, F.col("day_no"), F.col("end"))
        zero = F.lit(0.0)
        worth = self._after_trading().select(
            *self.keys, "trade_date", (F.col("shares") * F.col("close")).alias("value"), zero.alias("hold_value")
        ).unionByName(kept.select(
            *self.keys, "trade_date", zero.alias("value"), (F.col("bought") * F.col("close")).alias("hold_value")
        ))
        return worth.groupBy(*self.keys, "trade_date").agg(
            F.sum("value").alias("value"), F.sum("hold_value").alias("hold_value")
        )


def portfolio_value(holdings: DataFrame, keys: list[str] = ["run_id"]) -> DataFrame:
    """Sum of shares times close per portfolio and day (no row for an empty day)."""
    return holdings.groupBy(*keys, "trade_date").agg(
        F.sum(F.col("shares") * F.col("close")).alias("value")
    )


def number_days(days: DataFrame, group: list[str]) -> DataFrame:
    """Number each group's replay days 1..T. A group's days are those of its
    requested range, so each ordered window is bounded by the range length."""
    w = Window.partitionBy(*group).orderBy("trade_date") if group else Window.orderBy("trade_date")
    return days.withColumn("day_no", F.row_number().over(w).cast("long"))


def symbol_marks(
    quotes: DataFrame, numbered: DataFrame, group: list[str], first_sale_day: int, held: DataFrame | None = None
) -> DataFrame:
    """What the replay needs to know of each quote, whoever holds the symbol.

    One row per ``*group, symbol`` and quoted day: day_no, trade_date, close,
    prev_close, sell, drop, last_day, until (the day of the next quote, or the
    one after the last day), and when a position held after this day ends:
    ``ends.day``, ``ends.sale`` (else it is dropped) and ``ends.close``.
    ``held`` (``*group, symbol, close``) adds a day 0 with the last closes of
    positions from before the first day.
    """
    days = numbered.select(*group, "trade_date", "day_no")
    marks = quotes.join(days, [*group, "trade_date"]).select(
        *group, "symbol", "day_no", "trade_date", "close",
        ((F.col("close") > F.col("p75")) & (F.col("day_no") >= first_sale_day)).alias("sell"),
    )
    if held is not None:
        before = held.groupBy(*group, "symbol").agg(F.max("close").alias("close"))
        marks = marks.unionByName(before.select(
            *group, "symbol", F.lit(0).cast("long").alias("day_no"), F.lit(None).cast("date").alias("trade_date"),
            "close", F.lit(False).alias("sell"),
        ))
    last = numbered.groupBy(*group).agg(F.max("day_no").alias("last_day"), F.first("drop").alias("drop"))
    if group:
        marks = marks.join(last, group).select(*marks.columns, "last_day", "drop")
    else:
        marks = marks.withColumns({name: literal_of(last.select(name)) for name in ("last_day", "drop")})

    by_day = Window.partitionBy(*group, "symbol").orderBy("day_no")
    later = Window.partitionBy(*group, "symbol").orderBy(F.col("day_no").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def end(day: Column, sale: bool, close: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(sale).alias("sale"), close.alias("close"))

    marks = marks.withColumns({
        "until": F.coalesce(F.lead("day_no").over(by_day), F.col("last_day") + 1),
        "prev_close": F.lag("close").over(by_day),
    })
    next_day = F.col("day_no") + 1
    gap = F.col("drop") & (F.col("until") > next_day) & (F.col("day_no") < F.col("last_day"))
    dropped = F.when(gap, end(next_day, False, F.lit(None).cast("double")))
    sold = F.when(F.col("sell"), end(F.col("day_no"), True, F.col("close")))
    return marks.withColumn("ends", F.coalesce(dropped, F.min(F.coalesce(sold, dropped)).over(later)))


def daily_marks(marks: DataFrame) -> DataFrame:
    """``symbol_marks`` with a row for every day: days without a quote have the
    carried close, or none where unquoted positions are dropped."""
    day, quoted = F.col("day"), F.col("day") == F.col("day_no")
    kept = marks.columns[: marks.columns.index("day_no")]
    days = marks.withColumn("day", F.explode(F.sequence("day_no", F.col("until") - 1)))
    return days.select(
        *kept, "last_day", "drop", day.alias("day_no"), quoted.alias("quoted"), (quoted & F.col("sell")).alias("sell"),
        F.when(quoted | ~F.col("drop"), F.col("close")).alias("close"),
        F.when(quoted, F.col("prev_close")).otherwise(F.col("close")).alias("prev_close"),
    )


def replay(
    quotes: DataFrame,
    days: DataFrame,
    buys: DataFrame,
    *,
    fund: float | None = None,
    funds: DataFrame | None = None,
    opening: DataFrame | None = None,
    on_missing: str = "carry",
    group: list[str] | None = None,
) -> Replay:
    """Replay portfolios over their trading days.

    quotes:  ``*group, symbol, trade_date, close, p75`` on the replay's days.
    days:    ``*group, trade_date`` and optionally ``drop`` (boolean, per
             group: unquoted holdings vanish) overriding ``on_missing``.
    buys:    ``*group, run_id, trade_date, symbol, weight``: each run's
             basket weights per day (on day 1 the opening basket).
    fund:    cash every run spends on day 1, or ``funds`` with
             ``*group, run_id, cash`` per run (a fresh start); or
    opening: ``*group, run_id, symbol, shares, close``: positions held
             before day 1, at their latest closes (one per symbol).
    group:   columns shared by quotes, days and runs of one batch entry,
             e.g. ``["request_id"]``; runs are keyed by ``*group, run_id``.
    """
    group = list(group or [])
    keys = [*group, "run_id"]
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    fresh = fund is not None or funds is not None
    if fresh == (opening is not None):
        raise ValueError("give a fund (or funds) or opening positions, not both")
    if fund is not None and not fund > 0:
        raise ValueError("fund must be above 0")
    if "drop" not in days.columns:
        days = days.withColumn("drop", F.lit(on_missing == "drop"))

    numbered = number_days(days.select(*group, "trade_date", "drop"), group)
    first_sale_day = 2 if fresh else 1
    marks = cut(symbol_marks(quotes, numbered, group, first_sale_day, opening))

    bought = buys.join(marks, [*group, "symbol", "trade_date"]).withColumn("b", F.col("weight") / F.col("close"))
    wanted = [*keys, "symbol", "day_no", "trade_date", "close", "b", "ends", "last_day"]
    purchases = bought.select(*wanted)
    if opening is not None:
        held = opening.select(*keys, "symbol", F.col("shares").alias("b")).join(
            marks.where("day_no = 0"), [*group, "symbol"]
        )
        purchases = purchases.unionByName(held.select(*wanted))
        seeds = opening.select(*keys).distinct().select(*keys, F.lit(0).alias("e"), F.lit(1.0).alias("k"))
    else:
        if funds is None:
            funds = buys.select(*keys).distinct().withColumn("cash", F.lit(float(fund)))
        seeds = funds.select(*keys, F.lit(1).alias("e"), F.col("cash").cast("double").alias("k"))

    kernel = purchases.where((F.col("b") > 0) & F.col("ends.sale")).groupBy(
        *keys, F.col("ends.day").alias("e"), F.col("day_no").alias("j")
    ).agg(F.sum(F.col("ends.close") * F.col("b")).alias("k"))
    seeds = seeds.select(*keys, F.col("e").cast("long"), F.lit(-1).cast("long").alias("j"), "k")
    schema = StructType(
        [*(kernel.schema[k] for k in keys), StructField("day_no", LongType()), StructField("cash", DoubleType())]
    )
    # Tasks take many portfolios each: most have a few dozen cells, too few to
    # be worth a call of their own.
    cells = kernel.unionByName(seeds).repartition(*keys).sortWithinPartitions(*keys, "e", "j")
    cash = cells.mapInPandas(_cash_solver(keys), schema)

    purchases = purchases.join(cash.where("cash > 0"), [*keys, "day_no"]).where("b > 0").withColumn(
        "bought", F.col("b") * F.col("cash")
    )
    holding = Window.partitionBy(*keys, "symbol", "ends.day").orderBy("day_no")
    stretches = purchases.select(
        *keys, "symbol", "day_no",
        F.coalesce(F.lead("day_no").over(holding), "ends.day", F.col("last_day") + 1).alias("until"),
        F.sum("bought").over(holding.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("shares"),
    )
    return Replay(numbered.select(*group, "day_no", "trade_date"), marks, purchases, stretches, first_sale_day, keys)


def trade_day(positions: DataFrame, quotes: DataFrame, baskets: DataFrame) -> DataFrame:
    """One day's trading of many portfolios that buy given baskets.

    positions: ``run_id, symbol, close, shares`` held before the day.
    quotes:    ``symbol, close, p75, risk`` of the day.
    baskets:   ``run_id, symbol``; repeats count once, unquoted symbols not.

    A run sells its positions above their p75 and spreads the cash over its
    basket by risk; one without a quoted basket symbol keeps what it has.
    Positions without a quote are carried at their close. Returns ``run_id,
    symbol, close, shares``.
    """
    day = quotes.select("symbol", F.col("close").alias("quote"), "p75")
    wanted = baskets.where("run_id is not null").select("run_id", "symbol").distinct().join(
        quotes.select("symbol", "close", "risk"), "symbol"
    )
    wanted = risk.loss_weights(wanted, ["run_id"])
    held = positions.join(day, "symbol", "left").join(
        wanted.select("run_id", F.lit(True).alias("buys")).distinct(), "run_id", "left"
    ).select(
        "run_id", "symbol", F.coalesce("quote", "close").alias("close"), "shares",
        F.coalesce(F.col("buys") & (F.col("quote") > F.col("p75")), F.lit(False)).alias("sell"),
    )
    cash = held.where("sell").groupBy("run_id").agg(F.sum(F.col("shares") * F.col("close")).alias("cash"))
    bought = wanted.join(cash, "run_id").select(
        "run_id", "symbol", "close", (F.col("weight") * F.col("cash") / F.col("close")).alias("shares")
    )
    return held.where("not sell").drop("sell").unionByName(bought).groupBy("run_id", "symbol").agg(
        F.max("close").alias("close"), F.sum("shares").alias("shares")
    ).where("shares > 0")


def range_calendar(spark: SparkSession, holidays: DataFrame, start, end) -> DataFrame:
    """Trading days of the range. Raises ``ValueError`` for start after end or
    a range without a trading day; call it before any price work."""
    cal = calendar.trading_calendar(spark, holidays, start, end)
    if not cal.take(1):
        raise ValueError(f"no trading day between {start} and {end}")
    return cal


def replay_days(spark: SparkSession, quotes: DataFrame, holidays: DataFrame, start, end) -> DataFrame:
    """Trading days of the range from the first day with a quote, checked as
    by ``range_calendar``."""
    cal = range_calendar(spark, holidays, start, end)
    first = literal_of(quotes.select(F.min("trade_date")))
    return cal.where(F.col("trade_date") >= first)


def single_portfolio(
    spark: SparkSession,
    enriched: DataFrame,
    holidays: DataFrame,
    start,
    end,
    fund: float = 1000.0,
    on_missing: str = "carry",
) -> Replay:
    """One portfolio whose basket each day is every quoted symbol.

    ``enriched`` holds the quotes of the range with ``p75`` and ``risk``.
    The replay reads it several times, so it is materialised once.
    """
    check_range(start, end)
    enriched = cut(enriched)
    days = replay_days(spark, enriched, holidays, start, end)
    weights = risk.loss_weights(enriched.select("symbol", "trade_date", "risk"), ["trade_date"])
    buys = weights.select(F.lit(1).cast("long").alias("run_id"), "trade_date", "symbol", "weight")
    return replay(enriched, days, buys, fund=fund, on_missing=on_missing)


def run_summary(valuations: DataFrame) -> DataFrame:
    """Opening, closing, lowest and highest value and closing rank per run."""
    per_run = valuations.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("value", "trade_date").alias("first_value"),
        F.max_by("value", "trade_date").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # One row per run of one backtest: the ranking window sees ``runs`` rows.
    rank = F.rank().over(Window.orderBy(F.col("last_value").desc()))
    return per_run.withColumn("rank", rank.cast("int"))


def run_drawdowns(valuations: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each run's value curve.

    ``drawdown`` is ``value / running peak - 1`` (0 at a new high); per run
    the most negative one is reported with the peak day before it and its
    trough day. The window covers one run's days, which are bounded by the
    requested range.
    """
    w = Window.partitionBy("run_id").orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = valuations.select(
        "run_id", "trade_date", "value",
        F.max("value").over(upto).alias("peak_value"),
    ).withColumn("drawdown", F.col("value") / F.col("peak_value") - F.lit(1.0))
    peak_day = F.max_by("trade_date", F.struct("value", "trade_date")).over(upto)
    curve = curve.withColumn("peak_date", peak_day)
    worst = F.min(F.struct("drawdown", "trade_date", "peak_date", "peak_value", "value"))
    return curve.groupBy("run_id").agg(worst.alias("w")).select(
        "run_id",
        F.col("w.drawdown").alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.trade_date").alias("trough_date"),
        F.col("w.peak_value").alias("peak_value"),
        F.col("w.value").alias("trough_value"),
    )


def value_bands(valuations: DataFrame) -> DataFrame:
    """Spread of values across runs per day; p50 is the value at rank
    ceil(runs / 2)."""
    return valuations.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("p50_value"),
    )

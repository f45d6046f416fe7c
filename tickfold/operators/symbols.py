"""Prices delivered under a mistyped symbol.

Feeds sometimes pad a symbol with white space or write it in small letters.
Such lines would become phantom symbols with a price or two each, which pools
draw and profiles rate like real ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators import cleaning


def proper_symbol(symbol: Column) -> Column:
    """The symbol without Unicode white space at either end and with a to z as
    capitals; everything else stays."""
    bare = F.regexp_replace(symbol, r"(?U)\A\s+|\s+\z", "")
    return F.translate(bare, string.ascii_lowercase, string.ascii_uppercase)


def mistyped_symbols(lines: DataFrame) -> DataFrame:
    """Every symbol of a valid line that is not proper, with the ``proper`` one
    its prices go to and the number of ``lines``."""
    counted = cleaning.valid_lines(lines).groupBy("symbol").agg(F.count("*").alias("lines"))
    return counted.select("symbol", proper_symbol(F.col("symbol")).alias("proper"), "lines").where("symbol != proper")


def repaired_prices(lines: DataFrame) -> DataFrame:
    """The clean price table with all spellings of a symbol joined to the
    proper one: ``symbol, trade_date, close, repaired``.

    Of all valid lines of a symbol and date the latest delivery wins, ties
    going to the greater close, as in the clean load. ``repaired`` is false if
    the winning delivery and close also came under the proper spelling.
    Profiles and backtests take this table in place of the clean one.
    """
    proper = proper_symbol(F.col("symbol"))
    latest = F.max(F.struct("received_at", "close", (F.col("symbol") == proper).alias("exact"))).alias("w")
    found = cleaning.valid_lines(lines).groupBy(proper.alias("symbol"), "trade_date").agg(latest)
    return found.select("symbol", "trade_date", F.col("w.close").alias("close"), (~F.col("w.exact")).alias("repaired"))

"""Scalar results of one-row aggregates, embedded as literals.

A whole-table minimum or count is computed once as its own small job and put
into the plan as a constant. This keeps the main plan flat (no nested scalar
subqueries) and moves exactly one value to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_of(agg: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = agg.first()
    return None if row is None else row[0]


def literal_of(agg: DataFrame) -> Column:
    """The value of a one-row, one-column aggregate as a typed literal."""
    v = value_of(agg)
    return F.lit(v).cast(agg.schema[0].dataType)


def literals_of(agg: DataFrame) -> dict[str, Column]:
    """Every column of a one-row aggregate as a typed literal, computed in
    one job."""
    row = agg.first()
    return {
        f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in agg.schema.fields
    }

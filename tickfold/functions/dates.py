"""Date helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text is a date only in this exact shape: four digits, hyphen, two digits,
# hyphen, two digits, nothing before or after.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly: anything else, or an impossible
    calendar date such as 2019-02-30, becomes null. Zone-free."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_key(day: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text, for grouping keys and text output."""
    return F.date_format(day, "yyyy-MM-dd")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday (``weekday`` is 0 for Monday)."""
    return F.weekday(day) >= 5


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ``yyyy-MM-dd`` text as a Python date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday dates in the inclusive range (0 when empty).

    Closed form: five per whole week plus the weekdays among the remaining
    days, so even a range of centuries costs one expression.
    """
    n = F.datediff(end, start) + 1
    full = F.floor(n / 7).cast("long")
    rest = F.pmod(n, F.lit(7))
    first = F.weekday(start)
    extra = F.size(
        F.filter(
            F.sequence(F.lit(0), F.lit(6)),
            lambda i: (i < rest) & (F.pmod(first + i, F.lit(7)) < 5),
        )
    )
    return F.when(n > 0, full * 5 + extra).otherwise(F.lit(0).cast("long"))

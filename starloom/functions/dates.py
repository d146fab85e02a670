"""Calendar arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_of_year_sunday(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday, 0 before the first Sunday.

    ``weekofyear`` is ISO-8601 and differs on most days.
    """
    d = _c(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def fiscal_year(d: Column | str) -> Column:
    """Fiscal year from April to March, named for the year it starts in."""
    d = _c(d)
    return (F.year(d) - F.when(F.month(d) >= 4, 0).otherwise(1)).cast("bigint")


def fiscal_month(d: Column | str) -> Column:
    """Month of the fiscal year: April is 1, March is 12."""
    d = _c(d)
    return F.when(F.month(d) >= 4, F.month(d) - 3).otherwise(F.month(d) + 9).cast("bigint")


def fiscal_quarter(d: Column | str) -> Column:
    return F.ceil(fiscal_month(d) / F.lit(3.0)).cast("bigint")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def date_range_rows(start: Column, end: Column, name: str = "calendar_date") -> Column:
    """One row per day from ``start`` to ``end``; none when ``start > end``.

    ``sequence`` counts backwards when start is after end, so it is guarded.
    """
    seq = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return F.explode(seq).alias(name)

"""Rule tables turned into CASE expressions: ranges, code lists and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_by_range(
    value: Column,
    bands: Sequence[tuple[float | None, float | None, str, int]],
    default: tuple[str, int],
) -> tuple[Column, Column]:
    """Label and rank from ordered inclusive ranges ``(low, high, label, rank)``.

    ``None`` leaves a side open.  The first matching band wins; NULL input and
    values in no band get ``default``.
    """
    label = None
    rank = None
    for low, high, name, sort in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= F.lit(low))
        if high is not None:
            cond = cond & (value <= F.lit(high))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        rank = F.when(cond, F.lit(sort)) if rank is None else rank.when(cond, F.lit(sort))
    return (
        label.otherwise(F.lit(default[0])),
        rank.otherwise(F.lit(default[1])).cast("bigint"),
    )


def recode(
    value: Column,
    mapping: Sequence[tuple[str | int, str, int | None]],
    default_label: Column | str,
    default_rank: int | None = None,
    ignore_case: bool = False,
) -> tuple[Column, Column | None]:
    """Map codes to ``(label, rank)``; unmatched and NULL codes get the default.

    With ``ignore_case`` both sides are upper-cased before comparing.
    ``default_label`` may be a Column, for example the input itself.
    """
    probe = F.upper(value) if ignore_case else value
    label = None
    rank = None
    for code, name, sort in mapping:
        key = code.upper() if (ignore_case and isinstance(code, str)) else code
        cond = probe == F.lit(key)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        if sort is not None:
            rank = F.when(cond, F.lit(sort)) if rank is None else rank.when(cond, F.lit(sort))
    dflt = F.lit(default_label) if isinstance(default_label, str) else default_label
    label_col = label.otherwise(dflt)
    rank_col = None
    if rank is not None:
        rank_col = rank.otherwise(F.lit(default_rank)).cast("bigint")
    return label_col, rank_col


def segment_by_rules(
    rules: Sequence[tuple[Column, str, int]], default: tuple[str, int]
) -> tuple[Column, Column]:
    """The first true rule gives ``(label, rank)``; NULL conditions count as false."""
    label = None
    rank = None
    for cond, name, sort in rules:
        c = F.coalesce(cond, F.lit(False))
        label = F.when(c, F.lit(name)) if label is None else label.when(c, F.lit(name))
        rank = F.when(c, F.lit(sort)) if rank is None else rank.when(c, F.lit(sort))
    return label.otherwise(F.lit(default[0])), rank.otherwise(F.lit(default[1])).cast("bigint")

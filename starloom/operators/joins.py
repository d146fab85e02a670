"""Dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Narrow lookup rows that are few enough to be sent to every task.
BROADCAST_ROWS = 100_000


def sent_if_small(lookup: DataFrame) -> DataFrame:
    """``lookup``, narrow rows joined from several dimensions, marked for broadcast if it has few rows.

    Spark takes the size of a join for the product of its inputs' sizes. It would
    shuffle every fact line before it measures that the lookup is small.
    """
    return F.broadcast(lookup) if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else lookup


def lookup_current(fact: DataFrame, dim: DataFrame, on: dict[str, str], cols: dict[str, str],
                   current_col: str = "_is_current") -> DataFrame:
    """Left-join ``fact`` to the current rows of ``dim``; unmatched facts stay.

    ``on`` maps fact columns to dimension key columns and ``cols`` maps the
    dimension columns to bring to their output names.  Current rows are one
    per key, so the join never multiplies fact rows.  No side is forced to
    broadcast: adaptive execution measures the dimension and broadcasts it
    only under the size threshold.
    """
    picked = dim.filter(F.col(current_col)).select(
        *[F.col(d).alias(f) for f, d in on.items()],
        *[F.col(d).alias(o) for d, o in cols.items()],
    )
    return fact.join(picked, list(on), "left")

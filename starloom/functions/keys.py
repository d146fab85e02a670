"""Deterministic hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Text that stands for NULL inside a hashed key, so that NULL and '' differ.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column, data_type=None) -> Column:
    """Render one key part as text.

    Dates render as ``YYYY-MM-DD``; timestamps as ``YYYY-MM-DD HH:MM:SS+00``
    (UTC, whole seconds), the warehouse's text form of a zoned timestamp.
    """
    if isinstance(data_type, TimestampType):
        return F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    return col.cast("string")


def surrogate_key(*cols: Column | str, types: dict | None = None) -> Column:
    """Lowercase hex MD5 of the parts joined by ``-``, NULL parts as a token.

    ``types`` maps a column name to its Spark type where the text form depends
    on it (timestamps); other parts are cast to string.
    """
    types = types or {}
    parts = []
    for c in cols:
        name = c if isinstance(c, str) else None
        expr = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(key_text(expr, types.get(name)), F.lit(NULL_KEY_TOKEN)))
    # No part is NULL here, so plain concatenation joins them at less cost than concat_ws.
    joined = [part for p in parts for part in (F.lit("-"), p)][1:]
    return F.md5(F.concat(*joined) if len(parts) > 1 else parts[0])


def timestamp_key_text(col: Column | str) -> Column:
    """Text form of a UTC timestamp used inside version keys."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def version_key(natural_key: str, valid_from: str) -> Column:
    """Hash key of one history version: natural key and its start time."""
    return F.md5(
        F.concat_ws(
            "-",
            F.coalesce(F.col(natural_key).cast("string"), F.lit(NULL_KEY_TOKEN)),
            F.coalesce(timestamp_key_text(valid_from), F.lit(NULL_KEY_TOKEN)),
        )
    )

"""Column-level building blocks: text cleaning, hash keys, rounding, banding
and calendar arithmetic.  Everything here returns a ``Column`` made of Spark
built-ins so that it stays inside whole-stage code generation."""

from starloom.functions.text import trim_ws, UNICODE_WHITESPACE
from starloom.functions.keys import surrogate_key, NULL_KEY_TOKEN
from starloom.functions.numeric import round_half_away, safe_divide
from starloom.functions.rules import band_by_range, recode, segment_by_rules

__all__ = [
    "trim_ws",
    "UNICODE_WHITESPACE",
    "surrogate_key",
    "NULL_KEY_TOKEN",
    "round_half_away",
    "safe_divide",
    "band_by_range",
    "recode",
    "segment_by_rules",
]

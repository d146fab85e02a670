"""Fingerprints of texts that add up: a homomorphic hash of their paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors, each place modulo a power of two. So the order of
paragraphs doesn't matter, equal texts have equal fingerprints, and a
paragraph is inserted or deleted by adding or subtracting its vector.

A vector has two parts. ``EXACT`` places of 32 bits depend on the whole
paragraph and tell whether two texts are equal. The other part counts, for
each of 64 bits, how many of the paragraph's runs of three words have the bit
set in their hash. Differences of these counts estimate how many word runs two
texts share. Two counts are packed into one 64-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 16
PACKED = 32
_TWO_BITS = 0x0000000100000001
_MODULUS = 1 << 32


def fingerprint(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` with ``exact``, ``counts`` and ``runs`` of the text that belongs to them.

    Rows with the same keys are parts of one text, and their fingerprints add
    up, as they do when a repeated row inserts its paragraphs again. A null
    text counts as empty, which is one empty paragraph. Sums are combined
    before the shuffle, so only a few hundred bytes of each text move.
    """
    words = "filter(split(paragraph, ' '), w -> w <> '')"
    runs = "transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(words[i], get(words, i + 1), get(words, i + 2)))"
    paragraphs = texts.select(
        *keys, F.explode(F.split(F.coalesce(text_column, F.lit("")), "\n")).alias("paragraph")
    ).select(*keys, F.xxhash64("paragraph").alias("a"), F.xxhash64(F.lit(1), "paragraph").alias("b"), F.expr(words).alias("words"))
    found = F.when(F.size("words") > 0, F.expr(runs)).otherwise(F.array(F.lit(None).cast("bigint")))
    rows = paragraphs.select(*keys, "a", "b", F.posexplode(found).alias("at", "run"))
    first = F.col("at") == 0
    exact = [
        F.sum(F.when(first, F.xxhash64("a", "b", F.lit(i)).bitwiseAND(_MODULUS - 1)).otherwise(0)).alias(f"e{i}")
        for i in range(EXACT)
    ]
    counts = [F.sum(F.shiftright("run", i).bitwiseAND(_TWO_BITS)).alias(f"c{i}") for i in range(PACKED)]
    summed = rows.groupBy(*keys).agg(F.count("run").alias("runs"), *exact, *counts)
    return summed.select(
        *keys,
        F.array(*[F.pmod(f"e{i}", F.lit(_MODULUS)) for i in range(EXACT)]).alias("exact"),
        F.array(*[F.coalesce(f"c{i}", F.lit(0)) for i in range(PACKED)]).alias("counts"),
        "runs",
    )


def as_text(exact: Column, counts: Column) -> Column:
    """A fingerprint as lowercase hex digits."""
    digits = F.transform(F.concat(exact, counts), lambda place: F.lpad(F.hex(place), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(one: str, other: str) -> Column:
    """Estimated share of word runs that two texts have in common, from 0 to 1.

    ``one`` and ``other`` are structs with the columns of ``fingerprint``.
    Texts with equal exact parts are equal and get 1. Each bit's count less
    half the runs is a random walk over the text's runs. Its mean square
    estimates their number, and that of a difference how many aren't shared.
    """
    places = f"""flatten(zip_with({{0}}.counts, {{1}}.counts, (x, y) -> array(
        struct((x & 4294967295) * 2.0D - {{0}}.runs as x, (y & 4294967295) * 2.0D - {{1}}.runs as y),
        struct(shiftright(x, 32) * 2.0D - {{0}}.runs as x, shiftright(y, 32) * 2.0D - {{1}}.runs as y))))""".format(one, other)
    shared = F.expr(f"aggregate({places}, 0D, (s, p) -> s + p.x * p.y)")
    size = F.expr(f"aggregate({places}, 0D, (s, p) -> s + (p.x * p.x + p.y * p.y) / 2)")
    estimate = F.when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), shared / size))).otherwise(0.0)
    return F.when(F.col(f"{one}.exact") == F.col(f"{other}.exact"), 1.0).otherwise(estimate)

"""Type-2 history (SCD2) with the check strategy, as a closed form over runs.

Each run compares a full extract with the open versions of each key:

=============  ==============  ============================================
open version   key in extract  result
=============  ==============  ============================================
no             yes             open ``[run, NULL)``
yes            yes, equal      nothing
yes            yes, differs    close the open version at run, open a new one
yes            no              close at run
=============  ==============  ============================================

A key with conflicting rows in one extract is skipped in that run: it is
neither compared nor treated as absent.

Per key, a run sequence splits into *segments* of consecutive runs in which
the key is present.  At a segment start nothing is open (the key was absent
or new).  Inside a segment the open values after a run are those of its last
non-skipped row, so a version opens where a row differs from the previous
non-skipped row of the segment, and it closes at the next opening in the
segment or at the first run after the segment.  All of this is a handful of
window functions partitioned by key over one row per key and run, so many
runs are applied in one distributed pass, and an existing history seeds the
computation through its open versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import sent_if_small

_ENTRY_SEED = -1


def _null_safe_equal(a: str, b: str, cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def run_index(runs: DataFrame, run_col: str = "run_ts") -> DataFrame:
    """Number the runs 0, 1, ... in time order.

    ``runs`` has one row per run (one per extract), so this single-partition
    window stays small.
    """
    w = Window.orderBy(run_col)
    return runs.select(run_col).distinct().select(
        F.col(run_col).alias("_run"),
        (F.row_number().over(w) - 1).alias("_idx"),
    )


def repeated_keys(source: DataFrame, key: str, run_col: str) -> DataFrame:
    """Each (key, run) with several rows; only these can disagree."""
    counts = source.filter(F.col(key).isNotNull()).groupBy(key, run_col).agg(F.count(F.lit(1)).alias("_n"))
    return sent_if_small(counts.filter(F.col("_n") > 1).select(key, run_col))


def _compared(repeated: DataFrame, key: str, value_cols: Sequence[str], run_col: str) -> DataFrame:
    """One row per (key, run) of rows that repeat keys, with a conflict flag.

    ``min`` and ``max`` of the row struct agree exactly when all rows of the key
    are equal (NULL equal to NULL), and both aggregate partially on the map side.
    """
    row = F.struct(*[F.col(c) for c in value_cols])
    agg = repeated.groupBy(key, run_col).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(
        key,
        F.col(run_col).alias("_run"),
        F.col("_lo").alias("_vals"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    )


def source_entries(source: DataFrame, key: str, value_cols: Sequence[str],
                   run_col: str) -> DataFrame:
    """One row per (key, run): its values, or a conflict flag when rows differ.

    Repeated rows count once.  Most keys have one row in a run, which is taken
    as it is: whole rows are sorted and shuffled for repeated keys only.
    """
    rows, on = source.filter(F.col(key).isNotNull()), [key, run_col]
    repeated = repeated_keys(source, key, run_col)
    single = rows.join(repeated, on, "left_anti").select(
        key,
        F.col(run_col).alias("_run"),
        F.struct(*[F.col(c) for c in value_cols]).alias("_vals"),
        F.lit(False).alias("_conflict"),
    )
    return single.unionByName(_compared(rows.join(repeated, on, "left_semi"), key, value_cols, run_col))


def conflicting_rows(source: DataFrame, key: str, value_cols: Sequence[str],
                     run_col: str) -> DataFrame:
    """Source rows of keys whose rows disagree within one run (quarantine)."""
    repeated = source.join(repeated_keys(source, key, run_col), [key, run_col], "left_semi")
    bad = _compared(repeated, key, value_cols, run_col).filter("_conflict").select(key, F.col("_run").alias(run_col))
    return repeated.join(bad, [key, run_col], "left_semi")


def scd2_apply(
    source: DataFrame,
    runs: DataFrame,
    key: str,
    value_cols: Sequence[str],
    check_cols: Sequence[str],
    run_col: str = "run_ts",
    history: DataFrame | None = None,
) -> DataFrame:
    """Apply the runs in ``runs`` to ``history`` and return the new history.

    ``source`` holds every extract row with ``run_col``; ``runs`` lists every
    run, including runs whose extract has no usable row (all keys absent).
    ``history`` has ``key``, ``value_cols``, ``valid_from`` and ``valid_to``;
    its open versions seed the runs, and its closed versions pass through.
    Output: one row per version, ``key``, ``value_cols``, ``valid_from``,
    ``valid_to`` (NULL while open).
    """
    # Spark reckons the runs by the size of the extracts they come from. Joined by
    # shuffle, all rows of a run would meet in one task.
    idx = F.broadcast(run_index(runs.select(F.col(run_col)), run_col))
    entries = source_entries(source, key, value_cols, run_col).join(
        idx.select("_run", "_idx"), "_run", "inner"
    )
    entries = entries.select(
        key, "_idx", "_run", "_vals", "_conflict",
        F.lit(None).cast("timestamp").alias("_seed_from"),
    )

    closed = None
    if history is not None:
        # Open versions enter as run -1, just before the first pending run.
        seeds = history.filter(F.col("valid_to").isNull()).select(
            key,
            F.lit(_ENTRY_SEED).alias("_idx"),
            F.col("valid_from").alias("_run"),
            F.struct(*[F.col(c) for c in value_cols]).alias("_vals"),
            F.lit(False).alias("_conflict"),
            F.col("valid_from").alias("_seed_from"),
        )
        entries = entries.unionByName(seeds)
        closed = history.filter(F.col("valid_to").isNotNull()).select(
            key, *value_cols, "valid_from", "valid_to"
        )

    # Gaps and islands: consecutive run numbers share idx - row_number.
    by_key = Window.partitionBy(key).orderBy("_idx")
    entries = entries.withColumn("_seg", F.col("_idx") - F.row_number().over(by_key))
    seg = Window.partitionBy(key, "_seg")
    entries = entries.withColumn("_close_idx", F.max("_idx").over(seg) + 1)
    # The first run after a segment is the run in which the key is absent.
    closes = idx.select(F.col("_idx").alias("_close_idx"), F.col("_run").alias("_seg_close"))
    entries = entries.join(closes, "_close_idx", "left")

    present = entries.filter(~F.col("_conflict"))
    in_seg = Window.partitionBy(key, "_seg").orderBy("_idx")
    prev_vals = F.lag("_vals").over(in_seg)
    changed = F.col("_prev").isNull() | ~_null_safe_equal("_vals", "_prev", check_cols)
    opens = (
        present.withColumn("_prev", prev_vals)
        .filter(changed)
        .drop("_prev")
    )
    next_open = F.lead("_run").over(in_seg)
    versions = opens.select(
        key,
        "_vals",
        F.coalesce(F.col("_seed_from"), F.col("_run")).alias("valid_from"),
        F.coalesce(next_open, F.col("_seg_close")).alias("valid_to"),
    )
    versions = versions.select(
        key, *[F.col(f"_vals.{c}").alias(c) for c in value_cols], "valid_from", "valid_to"
    )
    if closed is not None:
        versions = closed.unionByName(versions)
    return versions


def as_of(history: DataFrame, instant, valid_from: str = "valid_from",
          valid_to: str = "valid_to") -> DataFrame:
    """The version of each key valid at ``instant``: ``[valid_from, valid_to)``."""
    t = F.lit(instant).cast("timestamp")
    return history.filter(
        (F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to)))
    )


def change_log(history: DataFrame, key: str, check_cols: Sequence[str]) -> DataFrame:
    """Per version: the previous version's end and the checked columns that differ."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in check_cols}
    has_prev = F.lag("valid_from").over(w).isNotNull()
    names = F.array(
        *[F.when(has_prev & ~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in check_cols]
    )
    return history.select(
        key,
        "valid_from",
        "valid_to",
        F.lag("valid_to").over(w).alias("previous_valid_to"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"),
    )

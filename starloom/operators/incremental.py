"""Incremental loading.

A load runs once per batch, in ascending batch time.  Replaying the runs one
after another is a sequential loop, but each load rule used by the warehouse
has a closed form over all batches at once, computed here with grouped
aggregates and small windows over per-batch summaries:

* **strict high-water mark** – a run keeps rows strictly after the greatest
  date held before it.  Because every kept row raises the mark to at least
  its own date, the mark before batch *b* is simply the running maximum of the
  per-batch maxima of the batches before *b* (and of the table, if it already
  holds rows).
* **new keys only** – a run admits the rows of keys never loaded before, so a
  key's rows come from the first batch holding it.
* **latest version per key** – an upsert keeps, per key, the row of the latest
  batch, ties resolved by a fixed order of columns.

Per-batch summaries have one row per batch, so their windows and joins stay
small whatever the data volume; the row-level work is one pass with a
map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``; blank strings pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def missing_columns(cols: Sequence[str]) -> Column:
    """Array of the names among ``cols`` whose value is NULL, in order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def after_high_water(src: DataFrame, src_col: str, high_water) -> DataFrame:
    """Rows strictly after ``high_water``; all rows when it is None (empty target)."""
    if high_water is None:
        return src
    return src.filter(F.col(src_col) > F.lit(high_water))


#: Batches whose marks are sent to every task; beyond it the marks are joined by shuffle.
BROADCAST_BATCHES = 100_000


def batch_maxima(rows: DataFrame, batch_col: str, date_col: str) -> DataFrame:
    """The greatest date of each batch."""
    return rows.groupBy(batch_col).agg(F.max(date_col).alias("_batch_max"))


def _with_marks(rows: DataFrame, marks: DataFrame, batch_col: str) -> DataFrame:
    """Rows with their batch's mark. Marks are worked out first and counted, so
    that the rows themselves need no shuffle."""
    few = marks.limit(BROADCAST_BATCHES + 1).collect()
    if len(few) <= BROADCAST_BATCHES:
        marks = F.broadcast(rows.sparkSession.createDataFrame(few, marks.schema))
    return rows.join(marks, batch_col, "inner")


def batch_high_water(rows: DataFrame, batch_col: str, date_col: str,
                     initial=None) -> DataFrame:
    """Per batch: the high-water date held before its run (``high_water``).

    ``rows`` are the rows that pass the load's other filters.  The result has
    one row per batch present in ``rows``; ``high_water`` is NULL when nothing
    was held before (the run keeps everything).
    """
    per_batch = batch_maxima(rows, batch_col, date_col)
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    hw = F.max("_batch_max").over(earlier)
    if initial is not None:
        hw = F.greatest(hw, F.lit(initial))
    return per_batch.select(batch_col, hw.alias("high_water"))


def strict_high_water_replay(rows: DataFrame, batch_col: str, date_col: str,
                             initial=None) -> DataFrame:
    """Rows a run-by-run strict high-water load inserts, over all batches at once.

    ``initial`` is the greatest date already held by the target (None when it
    is empty).  Held and kept rows never share a date, so merging on a key that
    includes the date inserts every kept row: the merge is an append.
    """
    return rows_after_marks(rows, batch_high_water(rows, batch_col, date_col, initial), batch_col, date_col)


def rows_after_marks(rows: DataFrame, marks: DataFrame, batch_col: str, date_col: str) -> DataFrame:
    """Rows strictly after their batch's ``high_water``; all rows of a batch without one."""
    joined = _with_marks(rows, marks, batch_col)
    kept = joined.filter(F.col("high_water").isNull() | (F.col(date_col) > F.col("high_water")))
    return kept.select(*rows.columns)


def late_rows(rows: DataFrame, batch_col: str, date_col: str, initial=None) -> DataFrame:
    """Rows a strict high-water load drops, with the mark that dropped them."""
    joined = _with_marks(rows, batch_high_water(rows, batch_col, date_col, initial), batch_col)
    late = joined.filter(F.col("high_water").isNotNull() & (F.col(date_col) <= F.col("high_water")))
    return late.select(*rows.columns, "high_water")


def new_keys_only(src: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``src`` whose non-NULL key is not in ``target`` yet.

    A ``NOT IN`` subquery would let one NULL target key block every insert;
    NULL source keys are dropped first and the rest go through an anti join.
    """
    src = src.filter(F.col(key).isNotNull())
    if target is None:
        return src
    return src.join(target.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def first_seen_replay(rows: DataFrame, key: str, batch_col: str,
                      target: DataFrame | None = None) -> DataFrame:
    """Rows a run-by-run new-keys-only load admits, over all batches at once.

    Each key's rows come from the first batch that holds it; repeats within
    that batch stay.  Keys already in ``target`` are never admitted.
    """
    candidates = new_keys_only(rows, target, key)
    first = candidates.groupBy(key).agg(F.min(batch_col).alias(batch_col))
    return candidates.join(first, [key, batch_col], "left_semi").select(*rows.columns)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, NULL lowest).

    Expressed as ``max`` of a struct, which Spark aggregates partially on the
    map side, so a hot key never gathers its rows in one task.
    """
    payload = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    agg = rows.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + payload])


def merge_upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows that match a batch key and insert the rest.

    NULL keys never match, so their rows are kept on both sides.  The first run
    (no target) is a plain create.  Two batch rows that match one target row
    contradict each other: computing the result then fails, and so does a write
    of it.  Repeated rows of new keys are all inserted.
    """
    if target is None:
        return batch
    # Grouping the keys costs no more than making them distinct, and counts them too.
    matches = batch.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_matches"))
    shown = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    twice = F.raise_error(F.concat(F.lit(f"more than one row of the batch matches the row held for {', '.join(keys)} = "), shown))
    kept = target.join(matches, list(keys), "left").filter(F.when(F.col("_matches") > 1, twice).otherwise(F.col("_matches").isNull()))
    return kept.select(*target.columns).unionByName(batch)


def schema_sync(target: DataFrame, batch_schema: StructType) -> DataFrame:
    """Shape ``target`` like ``batch_schema``: new columns NULL, removed dropped,
    changed types cast."""
    existing = {f.name: f for f in target.schema.fields}
    cols = []
    for f in batch_schema.fields:
        if f.name in existing:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def require_convertible(held: DataFrame, schema: StructType) -> None:
    """Fail if a held value has no counterpart in the type that ``schema`` gives its column.

    Held rows are read only if a type changes.
    """
    kinds = dict(held.dtypes)
    changed = [f for f in schema.fields if kinds.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()]
    if not changed:
        return
    lost = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()) for f in changed]
    names = [f"{f.name} ({n} values)" for f, n in zip(changed, held.agg(*lost).first()) if n]
    if names:
        raise ValueError(f"values held don't convert to the new type of {', '.join(names)}")


def trailing_days(df: DataFrame, col: str, run_ts, days: int = 7) -> DataFrame:
    """Rows strictly after ``run_ts`` minus ``days`` days, with no upper bound."""
    since = F.lit(run_ts).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.filter(F.col(col) > since)

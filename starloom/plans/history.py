"""Type-2 history of the lookups (snapshots).

Each lookup extract is a full picture of its entity at ``ExtractedAt``; one
run compares it with the open versions (see :mod:`starloom.operators.scd2`).
Source rows are typed and trimmed exactly as in staging; repeated rows count
once and keys with conflicting rows in one extract are skipped in that run and
quarantined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.scd2 import conflicting_rows, scd2_apply
from starloom.plans.staging import BATCH, LOADED, LookupSpec, batch_times, pending_batches
from starloom.sources.store import TableStore, materialize, overwrite_partitions, remove_staged


#: Partition of a version: the run that closed it in microseconds, or while it is
#: open, one of ``BUCKETS`` that its key's hash names.
ENDED = "_ended"
OPEN = "open"
BUCKETS = 32


def snapshot_table(spec: LookupSpec) -> str:
    return spec.table.replace("stg_", "snap_")


def _runs_of(raw: DataFrame) -> DataFrame:
    return raw.select(F.col(BATCH).alias(LOADED)).distinct()


def history_all_runs(spec: LookupSpec, raw: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """History after applying every extract in ``raw`` in one distributed pass."""
    staged = spec.stage(raw)
    return scd2_apply(
        staged, _runs_of(raw), spec.key, spec.value_cols(staged), spec.check_cols,
        run_col=LOADED, history=history,
    )


def price_history(history: DataFrame) -> DataFrame:
    """Price and cost per product version with the change from the previous one.

    The change is a percentage of the previous price, NULL when either price is
    NULL or the previous price is 0; versions opened by another column show 0.
    """
    w = Window.partitionBy("product_key").orderBy("valid_from")
    prev = F.lag("product_price").over(w)
    out = history.select(
        "product_key", "valid_from", "valid_to", "product_price", "product_cost",
        prev.alias("previous_price"),
    )
    return out.withColumn(
        "price_change_pct",
        F.when(F.col("previous_price") == 0, F.lit(None).cast("double")).otherwise(
            (F.col("product_price") - F.col("previous_price")) / F.col("previous_price") * F.lit(100.0)
        ),
    )


def quarantined(spec: LookupSpec, raw: DataFrame) -> DataFrame:
    """Staged rows of keys with conflicting rows in one extract."""
    staged = spec.stage(raw)
    return conflicting_rows(staged, spec.key, spec.value_cols(staged), LOADED)


def write_quarantine(store: TableStore, spec: LookupSpec, pending: DataFrame) -> None:
    """Quarantine the conflicting rows of the pending extracts.

    It depends on the extracts alone, so one write covers all pending runs;
    each run's partition is replaced, so a repeat adds nothing.
    """
    overwrite_partitions(store.spark, quarantined(spec, pending),
                         f"{store.path(snapshot_table(spec))}_quarantine", [LOADED])


def read_history(store: TableStore, spec: LookupSpec, raw: DataFrame) -> DataFrame:
    """The history written so far; empty before the first run."""
    held = store.read(snapshot_table(spec))
    return history_all_runs(spec, raw.limit(0)) if held is None else held.drop(ENDED)


def with_partitions(versions: DataFrame, key: str) -> DataFrame:
    bucket = F.concat_ws("-", F.lit(OPEN), F.pmod(F.hash(key), F.lit(BUCKETS)))
    return versions.withColumn(ENDED, F.coalesce(F.unix_micros("valid_to").cast("string"), bucket))


def snapshot(store: TableStore, spec: LookupSpec, raw: DataFrame, quarantine: bool = True) -> DataFrame:
    """Apply pending extracts one run at a time, writing the history after each.

    Each run compares its extract with the open versions. It writes the versions
    that it opens or closes, and anew the open versions that share a bucket with
    these; all others stay in their files. A stop resumes at the next unapplied
    extract. Conflicting rows go to ``<snapshot>_quarantine``.
    """
    table = snapshot_table(spec)
    last, _ = store.last_run(table)
    pending = pending_batches(raw, last)
    runs = batch_times(pending)
    if runs and quarantine:
        write_quarantine(store, spec, pending)
    for run in runs:
        extract, held = pending.filter(F.col(BATCH) == F.lit(run)), store.read(table)
        if held is None:
            rows, replaced, staged = with_partitions(history_all_runs(spec, extract), spec.key), [], None
        else:
            was_open = held.filter(F.col(ENDED).startswith(OPEN))
            versions = history_all_runs(spec, extract, was_open.drop(ENDED))
            changed = with_partitions(versions.filter((F.col("valid_from") == F.lit(run)) | F.col("valid_to").isNotNull()), spec.key)
            staged = f"{store.path(table)}/changes-{uuid.uuid4().hex}"
            changed = materialize(changed, staged)
            touched = with_partitions(changed.select(spec.key, F.lit(None).cast("timestamp").alias("valid_to")), spec.key)
            replaced = [row[0] for row in touched.select(ENDED).distinct().collect()]
            beside = was_open.filter(F.col(ENDED).isin(replaced)).join(changed.select(spec.key), spec.key, "left_anti")
            rows = beside.select(changed.columns).unionByName(changed)
        location, partitions = store.replace_partitions(rows, table, ENDED, replaced=replaced)
        store.log_runs(table, [run], location, layer="silver",
                       description=f"Type-2 history of {spec.extract}", schema=rows.schema, partitions=partitions)
        if staged:
            remove_staged(store.spark, staged)
    return read_history(store, spec, raw)


def lookup_conflicts(spec: LookupSpec, raw: DataFrame) -> DataFrame:
    """Keys whose rows disagree within one extract, and so skip that run.

    One row per (key, extract) with the extract's rows for the key and how
    many distinct rows they form (repeats count once).  Grouping treats NULL
    fields as equal, as history does.
    """
    staged = spec.stage(raw).filter(F.col(spec.key).isNotNull())
    values = spec.value_cols(staged)
    per_version = staged.groupBy(spec.key, LOADED, *values).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(spec.key, LOADED).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("distinct_rows") > 1).select(
        F.lit(spec.extract).alias("lookup"),
        F.col(spec.key).alias("key"),
        F.col(LOADED).alias("extracted_at"),
        "rows",
        "distinct_rows",
    )

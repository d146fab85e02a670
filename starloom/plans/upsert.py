"""Line-key upsert of order lines and schema-evolving merges.

Unlike the strict high-water load, the upsert takes every batch: a late,
re-sent or corrected line replaces the one held for its key.  Per key the
row of the latest batch wins, ties going to the largest quantity, then the
latest stock date, the largest customer and the largest territory (NULL
lowest).  That choice is associative, so applying batches one at a time or
many at once gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.incremental import (
    batch_high_water,
    latest_per_key,
    merge_upsert,
    require_columns,
    rows_after_marks,
    schema_sync,
)
from starloom.plans.staging import BATCH, LOADED, batch_times, held_high_water, pending_batches, sales_columns
from starloom.sources.store import TableStore

UPSERT_REQUIRED = ("OrderDate", "OrderNumber", "ProductKey", "OrderLineItem")
LINE_KEY = ["order_date", "order_number", "order_line_item", "product_key"]
TIE_ORDER = ["_extracted_at", "order_quantity", "stock_date", "customer_key", "territory_key"]
STAGING_COLUMNS = [
    "order_date", "stock_date", "order_number", "product_key", "customer_key",
    "territory_key", "order_line_item", "order_quantity", "_extracted_at",
]
MONTH = "_order_month"


def keyed_lines(raw: DataFrame) -> DataFrame:
    return require_columns(raw, UPSERT_REQUIRED).select(*sales_columns(), F.col(BATCH).alias(LOADED))


def upsert_lines(rows: DataFrame) -> DataFrame:
    """One row per line key: the winning version among ``rows``."""
    return latest_per_key(rows, LINE_KEY, TIE_ORDER).select(*STAGING_COLUMNS)


def rows_missing_key(raw: DataFrame) -> DataFrame:
    missing = F.lit(False)
    for c in UPSERT_REQUIRED:
        missing = missing | F.col(c).isNull()
    return raw.filter(missing)


def within_lookback(store: TableStore, table: str, rows: DataFrame, days: int) -> DataFrame:
    """Rows dated after the high-water date held before their batch's run, less ``days``."""
    marks = batch_high_water(rows, LOADED, "order_date", held_high_water(store, table, "order_date"))
    return rows_after_marks(rows, marks.withColumn("high_water", F.date_sub("high_water", days)), LOADED, "order_date")


def load_upsert(store: TableStore, raw: DataFrame, table: str = "stg_sales_lines",
                lookback_days: int | None = None) -> DataFrame:
    """Merge pending batches into ``table`` on the line key.

    With ``lookback_days`` a batch's lines count only if they are dated after
    the table's latest date before the run, less these days.

    The table is partitioned by order month; a run rewrites only the months
    its batches touch.  The merged months are a new commit that counts once it
    is logged; files that are there stay as they are.  Rows
    with a NULL key column go to ``<table>_quarantine``.
    """
    last, _ = store.last_run(table)
    pending = pending_batches(raw, last)
    runs = batch_times(pending)
    if runs:
        lines = keyed_lines(pending)
        if lookback_days is not None:
            lines = within_lookback(store, table, lines, lookback_days)
        winners = upsert_lines(lines).withColumn(MONTH, F.trunc("order_date", "month"))
        held = store.read(table)
        merged = winners
        if held is not None:
            touched = held.join(winners.select(MONTH).distinct(), MONTH, "left_semi").drop(MONTH)
            merged = upsert_lines(touched.unionByName(winners.drop(MONTH)))
            merged = merged.withColumn(MONTH, F.trunc("order_date", "month"))
        location, partitions = store.replace_partitions(merged, table, MONTH, LINE_KEY, ranges_of=lines)
        rejected = rows_missing_key(pending)
        kept_at, commit = store.append(rejected, f"{table}_quarantine", run_column=BATCH)
        store.log_runs(f"{table}_quarantine", runs, kept_at, layer="silver",
                       description="Order lines without a complete line key", schema=rejected.schema, commit=commit)
        store.log_runs(table, runs, location, layer="silver",
                       description="Order lines merged on the line key, latest batch wins",
                       partitioned_by=["month(order_date)"], clustered_by=LINE_KEY,
                       schema=merged.schema, partitions=partitions)
    out = store.read(table)
    if out is None:
        return upsert_lines(keyed_lines(raw.limit(0)))
    return out.select(*STAGING_COLUMNS)


def merge_with_schema_sync(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` after shaping the target like the batch:
    new columns are NULL in old rows, removed columns are dropped and changed
    types are cast."""
    synced = schema_sync(target, batch.schema)
    return merge_upsert(synced, batch, keys)


def sync_and_store(store: TableStore, table: str, batch: DataFrame, keys: list[str],
                   run_ts: dt.datetime) -> DataFrame:
    """Merge a batch with a changed schema into a stored table, as a new version."""
    target = store.read(table)
    merged = batch if target is None else merge_with_schema_sync(target, batch, keys)
    location = store.write_version(merged, f"{table}", run_ts)
    store.log_runs(table, [run_ts], location, layer="silver",
                   description="Merged with schema evolution", schema=merged.schema)
    return store.read(table)

"""Order lines from deliveries whose columns change over time.

A source system adds, drops and retypes columns without notice. Each delivery
is staged with the columns it has, and the staging table follows the newest one.
Rows loaded before stay in the files they were written to; readers map these to
the newest columns, so a change of columns rewrites nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import trim_ws
from starloom.operators.incremental import require_columns
from starloom.plans.staging import BATCH, LOADED, SALES_REQUIRED, batch_times, load_high_water, pending_batches
from starloom.sources.store import TableStore

TABLE = "stg_sales_delivered"


def snake_case(name: str) -> str:
    """``OrderLineItem`` as ``order_line_item``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def stage_delivered(raw: DataFrame) -> DataFrame:
    """Complete order lines with the columns and types of their delivery; only order numbers are trimmed."""
    values = [
        (trim_ws(name) if name == "OrderNumber" else F.col(name)).alias(snake_case(name)) for name in raw.columns if name != BATCH
    ]
    return require_columns(raw, SALES_REQUIRED).select(*values, F.col(BATCH).alias(LOADED))


def load_deliveries(store: TableStore, deliveries: Sequence[DataFrame], table: str = TABLE) -> DataFrame:
    """Apply pending batches of all deliveries in the order of their times and return the table.

    Each delivery holds one or more batches with the same columns, and a batch
    lies in one delivery. The rows admitted are those after the high-water
    order date, as in the load of deliveries that never change.
    """
    last, _ = store.last_run(table)
    times = sorted((time, i) for i, raw in enumerate(deliveries) for time in batch_times(pending_batches(raw, last)))
    if len({time for time, _ in times}) < len(times):
        raise ValueError("a batch lies in two deliveries")
    for i, own in groupby(times, key=lambda found: found[1]):
        batches = [time for time, _ in own]
        raw = deliveries[i].filter(F.col(BATCH).between(F.lit(batches[0]), F.lit(batches[-1])))
        load_high_water(store, table, raw, stage_delivered, "order_date", "Complete order lines with the columns delivered last")
    held = store.read(table)
    return stage_delivered(deliveries[-1].limit(0)) if held is None else held

"""Streaming loads of sales and returns staging.

The extract is read as a file stream.  Each micro-batch may hold one or more
extract batches; ``foreachBatch`` applies them with the same closed-form rule
as the batch loader (strict high-water marks, kept for each extract batch), so the
table does not depend on how batches are grouped into micro-batches, as long
as they arrive in order.  Progress lives in the stream's checkpoint; each
micro-batch writes a commit named after its id and is logged afterwards, and
a logged id is skipped, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.incremental import batch_maxima, rows_after_marks
from starloom.plans.staging import LOADED, stage_returns, stage_sales
from starloom.sources.extracts import EXTRACT_SCHEMAS, extract_path
from starloom.sources.store import TableStore

# Micro-batch ids are logged as run times at this epoch plus the id in seconds.
_EPOCH = dt.datetime(1970, 1, 1)


def _batch_run(batch_id: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(seconds=int(batch_id))


def _marks_of(arriving: list, held: list) -> list[tuple]:
    """The mark that each arriving extract batch is held against; one row per batch.

    A batch may arrive over several micro-batches, so its own first part never
    counts: a mark is the greatest date of all other batches loaded before, and
    of earlier ones that arrive together with it.
    """
    marks = []
    for batch, _ in arriving:
        dates = [date for other, date in held if other != batch] + [date for other, date in arriving if other < batch]
        marks.append((batch, max((date for date in dates if date is not None), default=None)))
    return marks


def stream_source(spark: SparkSession, source_dir: str, extract: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract as a file stream.

    An extract is a folder of Parquet files that grows as batches land, or a
    single file; a file stream needs a folder, so a single file is streamed
    from its folder through a file-name filter.
    """
    path = extract_path(source_dir, extract)
    schema = EXTRACT_SCHEMAS[extract]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_staging(spark: SparkSession, store: TableStore, source_dir: str, extract: str,
                   table: str, stage, date_col: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until all available input is processed; return the table."""
    stream = stream_source(spark, source_dir, extract, max_files_per_trigger)

    def apply(micro: DataFrame, batch_id: int) -> None:
        run = _batch_run(batch_id)
        if store.is_applied(table, run):
            return
        marks = f"{table}_marks"
        staged = stage(micro)
        own_marks = batch_maxima(staged, LOADED, date_col)
        held = store.read(marks)
        known = _marks_of(own_marks.collect(), held.collect() if held is not None else [])
        schema = f"{LOADED} timestamp, high_water date"
        rows = rows_after_marks(staged, staged.sparkSession.createDataFrame(known, schema), LOADED, date_col)
        # The commit is named after the micro-batch, so a replay after a stop
        # rewrites it instead of adding it twice.
        location, commit = store.append(rows, table, commit=f"microbatch-{int(batch_id):012d}")
        marks_at, _ = store.append(own_marks, marks, commit=commit)
        if not store.is_applied(marks, run):
            store.log_runs(marks, [run], marks_at, schema=own_marks.schema, commit=commit)
        store.log_runs(table, [run], location, layer="silver",
                       description=f"{table} loaded from the {extract} stream", schema=rows.schema,
                       commit=commit)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.path(table)}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = TableStore(spark, store.root).read(table)
    if out is None:
        return stage(spark.read.schema(EXTRACT_SCHEMAS[extract]).parquet(extract_path(source_dir, extract)).limit(0))
    return out


def stream_stg_sales(spark: SparkSession, store: TableStore, source_dir: str, **kw) -> DataFrame:
    return stream_staging(spark, store, source_dir, "sales_extract", "stream_stg_sales",
                          stage_sales, "order_date", **kw)


def stream_stg_returns(spark: SparkSession, store: TableStore, source_dir: str, **kw) -> DataFrame:
    return stream_staging(spark, store, source_dir, "returns_extract", "stream_stg_returns",
                          stage_returns, "return_date", **kw)

"""Hourly job usage per user from the job log read as a stream.

Late rows must still count, so there is no watermark that would drop them.
Instead each micro-batch is pre-aggregated to (hour, user) partial sums and
written under its own batch id (overwriting a replayed id, so a restart never
double counts); the result sums the partials.  State never grows with the
number of hours, and the final aggregation is one shuffle over partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.extracts import EXTRACT_SCHEMAS, extract_path
from starloom.sources.store import TableStore
from starloom.streaming.loaders import stream_source


def hourly_partials(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy(
        F.window("creation_time", "1 hour").start.alias("window_start"), "user_email"
    ).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.sum("total_bytes_processed").alias("bytes_processed"),
        F.sum("total_slot_ms").alias("slot_ms"),
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "user_email").agg(
        F.sum("job_count").cast("bigint").alias("job_count"),
        F.sum("bytes_processed").cast("bigint").alias("bytes_processed"),
        F.sum("slot_ms").cast("bigint").alias("slot_ms"),
    )


def stream_job_usage_hourly(spark: SparkSession, store: TableStore, source_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    table = "job_usage_hourly"
    stream = stream_source(spark, source_dir, "job_history", max_files_per_trigger)
    partial_root = f"{store.path(table)}/partials"

    def apply(micro: DataFrame, batch_id: int) -> None:
        hourly_partials(micro).write.mode("overwrite").parquet(f"{partial_root}/batch={int(batch_id)}")

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.path(table)}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    partials = store.try_read(partial_root)
    if partials is None:
        partials = hourly_partials(spark.read.schema(EXTRACT_SCHEMAS["job_history"]).parquet(
            extract_path(source_dir, "job_history")).limit(0))
    return combine_partials(partials.drop("batch"))

"""Warehouse usage reports and materialization advice from catalog metadata.

Inputs are the warehouse's own metadata tables: stored tables and their
sizes, column catalog, job log, recorded advice and model lineage edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.graph import clean_edges
from starloom.operators.incremental import trailing_days

PRODUCTION_PROJECT = "retail-dw-prod"
GIB = 1024.0 ** 3
TIB = 1024.0 ** 4
MS_PER_HOUR = 3_600_000.0
# Column types that count as large (wide) columns.
LARGE_TYPES = ["ARRAY", "STRUCT", "JSON", "STRING"]
LARGE_STRING_LENGTH = 1000
# Advice thresholds: a small table, a medium table, a small join input, a wide table.
SMALL_ROWS = 100_000
MEDIUM_ROWS = 10_000_000
SMALL_JOIN_ROWS = 10_000
WIDE_COLUMNS = 20


def table_metrics(table_storage: DataFrame) -> DataFrame:
    """Size in GiB and latest creation per ``schema.table``, largest first."""
    return (
        table_storage.groupBy(F.concat(F.col("table_schema"), F.lit("."), F.col("table_name")).alias("table_path"))
        .agg(
            (F.sum("total_logical_bytes") / F.lit(GIB)).alias("total_gb"),
            F.max("creation_time").alias("created_at"),
        )
        .orderBy(F.col("total_gb").desc_nulls_last())
    )


def user_metrics(job_history: DataFrame, run_ts: dt.datetime, days: int = 7) -> DataFrame:
    """Jobs, TiB processed and slot hours per user over the trailing days."""
    return (
        trailing_days(job_history, "creation_time", run_ts, days)
        .groupBy("user_email")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            (F.sum("total_bytes_processed") / F.lit(TIB)).alias("total_tb_processed"),
            (F.sum("total_slot_ms") / F.lit(MS_PER_HOUR)).alias("total_slot_hours"),
        )
        .orderBy(F.col("total_slot_hours").desc_nulls_last())
    )


def table_profile(table_storage: DataFrame, catalog_columns: DataFrame,
                  project: str = PRODUCTION_PROJECT) -> DataFrame:
    """Rows, columns and large columns per production table."""
    tables = (
        table_storage.filter(F.col("project_id") == project)
        .groupBy("table_name")
        .agg(F.max("total_rows").alias("row_count"))
    )
    large = F.col("data_type").isin(*LARGE_TYPES) & (
        F.col("character_maximum_length").isNull()
        | (F.col("character_maximum_length") > LARGE_STRING_LENGTH)
    )
    cols = catalog_columns.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(large).alias("large_column_count"),
    )
    return tables.join(cols, "table_name", "left").select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("column_count", F.lit(0)).cast("bigint").alias("column_count"),
        F.coalesce("large_column_count", F.lit(0)).cast("bigint").alias("large_column_count"),
    )


def latest_recommendation(metrics_history: DataFrame) -> DataFrame:
    """The most recent recorded advice per table.

    The latest time per table is a partial aggregate; only the rows at that
    time are ranked, so a table with many records never sorts them all.
    """
    latest = metrics_history.groupBy("table_name").agg(F.max("last_updated").alias("_at"))
    at_latest = metrics_history.join(
        latest,
        (metrics_history["table_name"] == latest["table_name"])
        & metrics_history["last_updated"].eqNullSafe(latest["_at"]),
        "left_semi",
    )
    w = Window.partitionBy("table_name").orderBy(
        F.col("recommended_materialization").asc_nulls_last(),
        F.col("row_count").desc_nulls_last(),
        F.col("column_count").desc_nulls_last(),
    )
    return (
        at_latest.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("table_name", "recommended_materialization", "last_updated", "row_count", "column_count")
    )


def upstream_profile(lineage_edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Per model, the latest metrics of its distinct direct inputs."""
    edges = clean_edges(lineage_edges)
    inputs = edges.join(
        latest.select(F.col("table_name").alias("source_model"), "row_count", "column_count"),
        "source_model",
        "inner",
    )
    return inputs.groupBy("model").agg(
        F.avg("row_count").alias("avg_source_rows"),
        F.max("row_count").alias("max_source_rows"),
        F.avg("column_count").alias("avg_source_cols"),
        F.count(F.lit(1)).alias("source_count"),
    )


def materialization_advice(lineage_edges: DataFrame, metrics_history: DataFrame) -> DataFrame:
    """view, table or incremental per model, from recorded advice or input sizes."""
    models = (
        lineage_edges.select(F.col("model"))
        .union(lineage_edges.select(F.col("source_model").alias("model")))
        .union(metrics_history.select(F.col("table_name").alias("model")))
        .filter(F.col("model").isNotNull())
        .distinct()
    )
    latest = latest_recommendation(metrics_history)
    up = upstream_profile(lineage_edges, latest)
    rec = latest.select(
        F.col("table_name").alias("model"),
        F.col("recommended_materialization").alias("_rec"),
        F.lit(True).alias("_has_rec"),
    )
    m = models.join(rec, "model", "left").join(up, "model", "left")
    n, rows, cols = F.col("source_count"), F.col("max_source_rows"), F.col("avg_source_cols")
    single = (
        F.when((rows < SMALL_ROWS) & (cols <= WIDE_COLUMNS), F.lit("view"))
        .when(rows < MEDIUM_ROWS, F.lit("table"))
        .otherwise(F.lit("incremental"))
    )
    joined = F.when(rows < SMALL_JOIN_ROWS, F.lit("table")).otherwise(F.lit("incremental"))
    has_rec = F.coalesce(F.col("_has_rec"), F.lit(False))
    advice = (
        F.when(has_rec, F.col("_rec"))
        .when(n == 1, single)
        .when(n > 1, joined)
        .otherwise(F.lit("table"))
    )
    basis = (
        F.when(has_rec, F.lit("recorded"))
        .when(n == 1, F.lit("single_source"))
        .when(n > 1, F.lit("joined_sources"))
        .otherwise(F.lit("default"))
    )
    return m.select("model", advice.alias("advice"), basis.alias("basis"))


def table_or_view_advice(lineage_edges: DataFrame, table_storage: DataFrame,
                         catalog_columns: DataFrame, project: str = PRODUCTION_PROJECT) -> DataFrame:
    """table or view per model, from its own profile or else its inputs' profiles."""
    profile = table_profile(table_storage, catalog_columns, project)
    models = (
        lineage_edges.select(F.col("model"))
        .union(lineage_edges.select(F.col("source_model").alias("model")))
        .union(table_storage.filter(F.col("project_id") == project).select(F.col("table_name").alias("model")))
        .filter(F.col("model").isNotNull())
        .distinct()
    )
    own = profile.select(
        F.col("table_name").alias("model"),
        F.col("row_count").alias("_rows"),
        F.col("column_count").alias("_cols"),
        F.col("large_column_count").alias("_large"),
        F.lit(True).alias("_exists"),
    )
    inputs = (
        clean_edges(lineage_edges)
        .join(profile.select(F.col("table_name").alias("source_model"), "row_count", "column_count"),
              "source_model", "inner")
        .groupBy("model")
        .agg(F.max("row_count").alias("_max_rows"), F.avg("column_count").alias("_avg_cols"))
        # Mean width rounded to a whole column, halves away from zero.
        .withColumn("_avg_cols", F.round(F.col("_avg_cols"), 0))
        .withColumn("_has_inputs", F.lit(True))
    )
    m = models.join(own, "model", "left").join(inputs, "model", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    has_inputs = F.coalesce(F.col("_has_inputs"), F.lit(False))
    own_view = (F.col("_rows") < SMALL_ROWS) & (F.col("_cols") <= WIDE_COLUMNS) & (F.col("_large") == 0)
    src_view = (F.col("_max_rows") < SMALL_ROWS) & (F.col("_avg_cols") <= WIDE_COLUMNS)
    advice = (
        F.when(exists, F.when(own_view, F.lit("view")).otherwise(F.lit("table")))
        .when(has_inputs, F.when(F.coalesce(src_view, F.lit(False)), F.lit("view")).otherwise(F.lit("table")))
        .otherwise(F.lit("table"))
    )
    basis = (
        F.when(exists, F.lit("table_exists"))
        .when(has_inputs, F.lit("sources"))
        .otherwise(F.lit("default"))
    )
    return m.select("model", advice.alias("advice"), basis.alias("basis"))

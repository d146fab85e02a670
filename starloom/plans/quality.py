"""Load reconciliation and data tests for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import check_equal_rowcount, check_unique
from starloom.operators.incremental import (
    batch_high_water,
    late_rows,
    missing_columns,
    require_columns,
)
from starloom.plans.staging import BATCH, SALES_REQUIRED

RAW_SALES_COLUMNS = [
    "OrderDate", "StockDate", "OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey",
    "OrderLineItem", "OrderQuantity", "SourceFile", "ExtractedAt",
]


def sales_rejected_rows(raw: DataFrame) -> DataFrame:
    """Lines missing a required column, with the names of the missing ones."""
    any_missing = F.lit(False)
    for c in SALES_REQUIRED:
        any_missing = any_missing | F.col(c).isNull()
    return raw.filter(any_missing).select(
        *RAW_SALES_COLUMNS, missing_columns(SALES_REQUIRED).alias("missing_columns")
    )


def late_sales_rows(raw: DataFrame) -> DataFrame:
    """Complete lines the strict high-water load drops, with the mark and lateness."""
    complete = require_columns(raw, SALES_REQUIRED)
    late = late_rows(complete, BATCH, "OrderDate")
    return late.select(
        *RAW_SALES_COLUMNS,
        F.col("high_water"),
        F.datediff(F.col("high_water"), F.col("OrderDate")).cast("bigint").alias("days_late"),
    )


def sales_load_reconciliation(raw: DataFrame) -> DataFrame:
    """Rows read, rejected, dropped as late and loaded per source file and batch."""
    complete = require_columns(raw, SALES_REQUIRED)
    marks = batch_high_water(complete, BATCH, "OrderDate")
    rejected = F.lit(False)
    for c in SALES_REQUIRED:
        rejected = rejected | F.col(c).isNull()
    rows = raw.join(marks, BATCH, "left")
    late = ~rejected & F.col("high_water").isNotNull() & (F.col("OrderDate") <= F.col("high_water"))
    per = rows.groupBy(F.col("SourceFile").alias("source_file"), F.col(BATCH).alias("extracted_at")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(rejected).alias("rows_rejected"),
        F.count_if(late).alias("rows_late"),
    )
    return per.withColumn("rows_loaded", F.col("rows_read") - F.col("rows_rejected") - F.col("rows_late"))


def check_unique_sale_key(fact_sales: DataFrame) -> DataFrame:
    return check_unique(fact_sales, "sale_key")


def check_not_null_territory(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.filter(F.col("territory_key").isNull())


def check_rowcount_incremental_vs_full(incremental: DataFrame, full: DataFrame) -> DataFrame:
    out = check_equal_rowcount(incremental, full)
    return out.select(
        F.col("a_rows").alias("incremental_rows"),
        F.col("b_rows").alias("full_rows"),
        F.col("difference"),
    )

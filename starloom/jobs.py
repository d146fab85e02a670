"""Named warehouse jobs.

Each job takes a ``SparkSession`` and the folder holding the landed extracts
(one Parquet dataset per extract) and returns a DataFrame.  Build jobs keep
their tables in the warehouse for that folder under the cluster's shared
checkpoint folder (see :class:`starloom.sources.store.TableStore`); they apply
only runs not applied yet, so calling a job again is cheap and changes
nothing.  Report jobs read the built tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd2 import as_of as version_as_of
from starloom.operators.scd2 import change_log
from starloom.plans import lineage, marts, monitoring, quality, reports
from starloom.plans.history import lookup_conflicts as history_conflicts
from starloom.plans.history import price_history
from starloom.plans.staging import (
    CATEGORIES,
    CUSTOMERS,
    LOOKUPS,
    PRODUCTS,
    SUBCATEGORIES,
    TERRITORIES,
    rebuild_sales,
)
from starloom.plans.upsert import load_upsert
from starloom.plans.warehouse import DIMENSIONS, Warehouse
from starloom.sources.extracts import read_extract
from starloom.streaming import loaders, usage

# The instant whose customer versions ``customers_as_of`` reports.
CUSTOMERS_AS_OF = dt.datetime(2022, 12, 15, tzinfo=dt.timezone.utc)
# Lines may come up to six monthly batches late.
LOOKBACK_DAYS = 186


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _categories(wh: Warehouse) -> DataFrame:
    return reports.product_categories(
        wh.dimension("dim_products"),
        wh.dimension("dim_product_subcategories"),
        wh.dimension("dim_product_categories"),
    )


# -- staging ---------------------------------------------------------------

def load_stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer staging: typed, trimmed, new keys only, one run per extract."""
    return _wh(spark, source_dir).staging(CUSTOMERS)


def load_stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product staging with trimmed text and margins, new keys only."""
    return _wh(spark, source_dir).staging(PRODUCTS)


def load_stg_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staging(CATEGORIES)


def load_stg_product_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staging(SUBCATEGORIES)


def load_stg_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).staging(TERRITORIES)


def load_stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines after the strict high-water order date, batch by batch."""
    return _wh(spark, source_dir).stg_sales()


def load_stg_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).stg_returns()


def rebuild_stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of sales staging from every batch at once."""
    wh = _wh(spark, source_dir)
    return rebuild_sales(wh.store, wh.extract("sales_extract"), wh.clock.run_ts)


def upsert_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every batch merged on the line key; late and corrected lines replace held ones."""
    wh = _wh(spark, source_dir)
    return load_upsert(wh.store, wh.extract("sales_extract"))


def stg_sales_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches merged on the line key, lines older than the lookback window left out."""
    wh = _wh(spark, source_dir)
    return load_upsert(wh.store, wh.extract("sales_extract"), "stg_sales_lookback", LOOKBACK_DAYS)


def sales_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines missing a required column, written to their own table."""
    wh = _wh(spark, source_dir)
    table = "stg_sales_rejected"
    last, _ = wh.store.last_run(table)
    raw = wh.extract("sales_extract")
    pending = raw if last is None else raw.filter(F.col("ExtractedAt") > F.lit(last))
    runs = [r[0] for r in pending.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    if runs:
        rejected = quality.sales_rejected_rows(pending)
        location, commit = wh.store.append(rejected, table, run_column="ExtractedAt" if "ExtractedAt" in rejected.columns else None)
        wh.store.log_runs(table, runs, location, layer="silver",
                          description="Order lines rejected for a missing required column",
                          schema=rejected.schema, commit=commit)
    out = wh.store.read(table)
    return out if out is not None else quality.sales_rejected_rows(raw.limit(0))


def late_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_sales_rows(read_extract(spark, source_dir, "sales_extract"))


def sales_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_load_reconciliation(read_extract(spark, source_dir, "sales_extract"))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_sales_lines(_wh(spark, source_dir).stg_sales())


# -- history ---------------------------------------------------------------

def _snapshot(spark: SparkSession, source_dir: str, spec) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.history(spec)


def snapshot_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir, CUSTOMERS)


def snapshot_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir, PRODUCTS)


def snapshot_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir, CATEGORIES)


def snapshot_product_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir, SUBCATEGORIES)


def snapshot_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _snapshot(spark, source_dir, TERRITORIES)


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _wh(spark, source_dir).history(CUSTOMERS)
    return change_log(history, "customer_key", list(CUSTOMERS.check_cols))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price and cost per product version with the change from the previous one."""
    return price_history(_wh(spark, source_dir).history(PRODUCTS))


def lookup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lookup extract, the keys skipped by history for conflicting rows."""
    parts = [history_conflicts(spec, read_extract(spark, source_dir, spec.extract))
             for spec in LOOKUPS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customers_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _wh(spark, source_dir).history(CUSTOMERS)
    return version_as_of(history, CUSTOMERS_AS_OF)


# -- dimensions and facts --------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_products")


def dim_products_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_products")


def dim_customers_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, merged after each customer extract's history run."""
    return _wh(spark, source_dir).dimension("dim_customers")


def dim_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_product_categories")


def dim_product_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_product_subcategories")


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dimension("dim_territory")


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_dates()


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_sales()


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_returns()


def fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_sales_incremental()


# -- marts -----------------------------------------------------------------

def agg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.publish_view(marts.agg_customers(wh.dimension("dim_customers")), "agg_customers")


def agg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.publish_view(marts.agg_products(wh.dimension("dim_products")), "agg_products")


def agg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.publish_view(marts.agg_sales(wh.fact_sales()), "agg_sales")


def agg_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.publish_view(marts.agg_returns(wh.fact_returns()), "agg_returns")


def agg_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.publish_view(marts.agg_territories(wh.dimension("dim_territory")), "agg_territories")


# -- whole warehouse ---------------------------------------------------------

def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build or advance every layer; returns the sales fact."""
    return _wh(spark, source_dir).build()


def warehouse_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared data tests over the built tables, one row per check."""
    return _wh(spark, source_dir).test()


def check_unique_sale_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_sale_key(_wh(spark, source_dir).fact_sales())


def check_not_null_stg_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null_territory(_wh(spark, source_dir).stg_sales())


def check_rowcount_incremental_vs_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_rowcount_incremental_vs_full(
        load_stg_sales(spark, source_dir), rebuild_stg_sales(spark, source_dir)
    )


# -- reports -----------------------------------------------------------------

def revenue_by_fiscal_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.revenue_by_fiscal_month_category(wh.fact_sales(), _categories(wh))


def sales_by_territory_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.sales_by_territory_year(wh.fact_sales(), wh.dimension("dim_territory"))


def customer_segment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_segment_sales(wh.fact_sales(), wh.dimension("dim_customers"))


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.return_rate_by_product(wh.fact_sales(), wh.fact_returns())


def fulfillment_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fulfillment_by_month(_wh(spark, source_dir).fact_sales())


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.daily_sales_calendar(wh.fact_sales())


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_products_by_category(wh.fact_sales(), _categories(wh))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_order_summary(_wh(spark, source_dir).fact_sales())


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_active_customers(_wh(spark, source_dir).stg_sales())


def customer_profile_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_profile_mix(_wh(spark, source_dir).dimension("dim_customers"))


def returns_vs_sales_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.returns_vs_sales_by_territory(wh.stg_sales(), wh.stg_returns())


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_wh(spark, source_dir).stg_sales())


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.products_bought_together(_wh(spark, source_dir).stg_sales())


def fact_returns_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    lines = load_upsert(wh.store, wh.extract("sales_extract"))
    return reports.returns_by_product_month(lines, wh.extract("return_lines_extract"), _categories(wh))


def sales_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat sales table, written again when the fact or a dimension has moved on."""
    wh, name = _wh(spark, source_dir), "sales_wide_table"
    fact, dims = wh.fact_sales(), {table: wh.dimension(table) for table in DIMENSIONS}
    newest = max((run for table in ("fact_sales", *dims) if (run := wh.store.last_run(table)[0])), default=wh.clock.run_ts)
    held, _ = wh.store.last_run(name)
    if held is None or held < newest:
        wide = reports.sales_wide_table(fact, dims)
        location = wh.store.write_version(wide, name, newest)
        wh.store.log_runs(name, [newest], location, layer="gold", description="Sales lines with attributes as ordered",
                          schema=wide.schema)
    return wh.store.read(name)


def approx_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_total_orders(_wh(spark, source_dir).fact_sales())


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_monthly_active_customers(_wh(spark, source_dir).stg_sales())


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_lead_time_quantiles(_wh(spark, source_dir).fact_sales())


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.orphan_fact_keys(
        wh.fact_sales(), wh.dimension("dim_products"), wh.dimension("dim_customers"),
        wh.dimension("dim_territory"),
    )


# -- streaming -----------------------------------------------------------------

def stream_stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return loaders.stream_stg_sales(spark, wh.store, source_dir)


def stream_stg_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return loaders.stream_stg_returns(spark, wh.store, source_dir)


def stream_job_usage_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return usage.stream_job_usage_hourly(spark, wh.store, source_dir)


# -- monitoring and lineage ------------------------------------------------------

def _report_table(wh: Warehouse, name: str, df: DataFrame, order) -> DataFrame:
    location = wh.store.write_version(df, name, wh.clock.run_ts)
    wh.store.log_runs(name, [wh.clock.run_ts], location, layer="monitoring",
                      description=f"{name} report", schema=df.schema)
    return wh.store.read(name).orderBy(order)


def table_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    df = monitoring.table_metrics(wh.extract("table_storage"))
    return _report_table(wh, "table_metrics", df, F.col("total_gb").desc_nulls_last())


def user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    df = monitoring.user_metrics(wh.extract("job_history"), wh.clock.run_ts)
    return _report_table(wh, "user_metrics", df, F.col("total_slot_hours").desc_nulls_last())


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.table_profile(
        read_extract(spark, source_dir, "table_storage"), read_extract(spark, source_dir, "catalog_columns")
    )


def latest_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.latest_recommendation(read_extract(spark, source_dir, "metrics_history"))


def upstream_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = monitoring.latest_recommendation(read_extract(spark, source_dir, "metrics_history"))
    return monitoring.upstream_profile(read_extract(spark, source_dir, "lineage_edges"), latest)


def materialization_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.materialization_advice(
        read_extract(spark, source_dir, "lineage_edges"), read_extract(spark, source_dir, "metrics_history")
    )


def table_or_view_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.table_or_view_advice(
        read_extract(spark, source_dir, "lineage_edges"),
        read_extract(spark, source_dir, "table_storage"),
        read_extract(spark, source_dir, "catalog_columns"),
    )


def lineage_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.lineage_ancestors(read_extract(spark, source_dir, "lineage_edges"))


def model_build_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.model_build_layers(read_extract(spark, source_dir, "lineage_edges"))


def downstream_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.downstream_impact(read_extract(spark, source_dir, "lineage_edges"))

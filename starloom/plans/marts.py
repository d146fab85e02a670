"""One-row KPI marts, published as views computed on read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import safe_divide


def agg_customers(dim_customers: DataFrame) -> DataFrame:
    cur = dim_customers.filter(F.col("_is_current"))
    return cur.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("annual_income").alias("avg_annual_income"),
    )


def agg_products(dim_products: DataFrame) -> DataFrame:
    cur = dim_products.filter(F.col("_is_current"))
    return cur.agg(
        F.count_distinct("product_key").alias("count_products"),
        F.count_distinct("product_brand").alias("count_brands"),
        F.count_distinct("product_color").alias("count_colors"),
        F.avg("product_price").alias("avg_product_price"),
        F.min("product_price").alias("min_product_price"),
        F.max("product_price").alias("max_product_price"),
        F.avg("product_margin").alias("avg_product_margin"),
        F.avg("product_margin_pct").alias("avg_margin_percentage"),
        F.count_if(F.col("product_margin_pct") < 20).alias("count_low_margin_products"),
    )


def agg_sales(fact_sales: DataFrame) -> DataFrame:
    cat = F.col("fulfillment_category")
    lines = F.count(F.lit(1))
    quick = F.count_if(cat == "Quick")
    normal = F.count_if(cat == "Normal")
    extended = F.count_if(cat == "Extended")
    return fact_sales.agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("order_quantity").alias("total_order_quantity"),
        F.avg("order_quantity").alias("avg_order_quantity"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.max("lead_time_days").alias("max_lead_time_days"),
        F.min("lead_time_days").alias("min_lead_time_days"),
        quick.alias("quick_fulfillment_count"),
        normal.alias("normal_fulfillment_count"),
        extended.alias("extended_fulfillment_count"),
        (safe_divide(quick, lines) * 100).alias("quick_fulfillment_percentage"),
        (safe_divide(normal, lines) * 100).alias("normal_fulfillment_percentage"),
        (safe_divide(extended, lines) * 100).alias("extended_fulfillment_percentage"),
    )


def agg_returns(fact_returns: DataFrame) -> DataFrame:
    n = F.count("return_date")
    qty = F.sum("return_quantity")
    return fact_returns.agg(
        n.alias("total_return_count"),
        qty.alias("total_return_quantity"),
        F.when(n == 0, F.lit(0.0)).otherwise(qty / n).alias("avg_quantity_per_return"),
        F.count_distinct("territory_key").alias("territory_return_count"),
        F.count_distinct("product_key").alias("product_return_count"),
    )


def agg_territories(dim_territory: DataFrame) -> DataFrame:
    cur = dim_territory.filter(F.col("_is_current"))
    return cur.agg(
        F.count_distinct("region").alias("unique_regions_count"),
        F.count_distinct("country").alias("unique_countries_count"),
        F.count_distinct("continent").alias("unique_continents_count"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

"""Facts: order lines priced at a product version, and returns with hash keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.numeric import round_half_away, safe_divide
from starloom.operators.joins import lookup_current

# Fulfilment bands on lead time in days, inclusive upper bounds:
# up to 14 (negatives included) Quick (1), up to 30 Normal (2), else Extended (3).
FULFILLMENT_BANDS = [(14, "Quick", 1), (30, "Normal", 2)]
FULFILLMENT_OTHER = ("Extended", 3)

FACT_SALES_COLUMNS = [
    "sale_key", "order_date", "stock_date", "order_number", "order_line_item", "product_key",
    "customer_key", "territory_key", "order_quantity", "product_dim_key", "customer_dim_key",
    "territory_dim_key", "lead_time_days", "fulfillment_category", "fulfillment_category_sort",
    "product_price", "product_cost", "revenue", "total_cost", "profit",
    "transaction_margin_pct", "_loaded_at",
]


def fulfillment(lead: Column) -> tuple[Column, Column]:
    label = None
    rank = None
    for bound, name, sort in FULFILLMENT_BANDS:
        cond = lead <= bound
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        rank = F.when(cond, F.lit(sort)) if rank is None else rank.when(cond, F.lit(sort))
    return (
        label.otherwise(F.lit(FULFILLMENT_OTHER[0])),
        rank.otherwise(F.lit(FULFILLMENT_OTHER[1])).cast("bigint"),
    )


def priced_columns() -> list[Column]:
    """Sales fact columns of staged lines carrying ``_price`` and ``_cost``.

    The money measures test the unit amounts before they default to 0: a
    missing price zeroes revenue, a missing cost zeroes cost, and either
    zeroes profit and margin.  Each is rounded to the cent, halves away from
    zero; margin is NULL for a zero quantity.
    """
    qty = F.col("order_quantity")
    price, cost = F.col("_price"), F.col("_cost")
    lead = F.datediff(F.col("order_date"), F.col("stock_date")).cast("bigint")
    band, band_sort = fulfillment(lead)
    both = price.isNotNull() & cost.isNotNull()
    margin = safe_divide(qty * (price - cost), qty * price) * F.lit(100.0)
    return [
        surrogate_key("order_date", "order_number", "order_line_item", "product_key").alias("sale_key"),
        *[F.col(c) for c in FACT_SALES_COLUMNS[1:9]],
        surrogate_key("product_key").alias("product_dim_key"),
        surrogate_key("customer_key").alias("customer_dim_key"),
        surrogate_key("territory_key").alias("territory_dim_key"),
        lead.alias("lead_time_days"),
        band.alias("fulfillment_category"),
        band_sort.alias("fulfillment_category_sort"),
        F.coalesce(price, F.lit(0.0)).alias("product_price"),
        F.coalesce(cost, F.lit(0.0)).alias("product_cost"),
        F.when(price.isNull(), F.lit(0.0)).otherwise(round_half_away(qty * price, 2)).alias("revenue"),
        F.when(cost.isNull(), F.lit(0.0)).otherwise(round_half_away(qty * cost, 2)).alias("total_cost"),
        F.when(~both, F.lit(0.0)).otherwise(round_half_away(qty * (price - cost), 2)).alias("profit"),
        F.when(~both | (price <= 0), F.lit(0.0)).otherwise(round_half_away(margin, 2))
        .alias("transaction_margin_pct"),
        F.col("_extracted_at").alias("_loaded_at"),
    ]


def with_current_price(stg_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each staged line with price and cost of the current product version (left join).

    The dimension side is not forced to broadcast: adaptive execution
    broadcasts it when its measured size is under the threshold and uses a
    shuffle join (with skew splitting) beyond it.
    """
    return lookup_current(
        stg_sales, dim_products, {"product_key": "source_product_key"},
        {"product_price": "_price", "product_cost": "_cost"},
    )


def fact_sales(stg_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each staged line priced at the current product version."""
    return with_current_price(stg_sales, dim_products).select(*priced_columns())


def with_price_as_of_load(stg_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each staged line with price and cost of the product version open when its batch loaded.

    An equi-join on the product key followed by the validity test: a key has
    only a few versions, so the join stays linear in the lines.
    """
    versions = dim_products.select(
        F.col("source_product_key").alias("_pk"),
        F.col("_valid_from").alias("_vf"),
        F.col("_valid_to").alias("_vt"),
        F.col("product_price").alias("_price"),
        F.col("product_cost").alias("_cost"),
    )
    t = F.col("_extracted_at")
    cond = (
        (F.col("product_key") == F.col("_pk"))
        & (F.col("_vf") <= t)
        & (F.col("_vt").isNull() | (t < F.col("_vt")))
    )
    return stg_sales.join(versions, cond, "left").drop("_pk", "_vf", "_vt")


def returns_columns() -> list[Column]:
    """Returns fact columns of staged returns: hash key and hash references."""
    return [
        surrogate_key("return_date", "product_key", "territory_key", "return_quantity").alias("return_key"),
        *[F.col(c) for c in ("return_date", "product_key", "territory_key", "return_quantity")],
        surrogate_key("product_key").alias("product_dim_key"),
        surrogate_key("territory_key").alias("territory_dim_key"),
        F.col("_extracted_at"),
    ]

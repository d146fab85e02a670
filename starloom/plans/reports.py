"""Sales, customer and returns reports over the warehouse tables.

Dimension lookups join on natural keys (``source_*_key``) against current
versions only; those have one row per key, so a join never multiplies fact
lines.  No large dimension is forced to broadcast: its size is measured first,
by adaptive execution or, where several are joined, by a count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import fiscal_month, fiscal_year, month_start
from starloom.functions.keys import surrogate_key
from starloom.functions.text import trim_ws
from starloom.operators.joins import lookup_current, sent_if_small
from starloom.plans.calendar import CALENDAR_START, calendar_columns, days_between

# Relative standard deviation of the HyperLogLog++ sketches behind the
# approximate distinct counts (about 1%, so 5% is several deviations away).
APPROX_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _current(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("_is_current"))


def product_categories(dim_products: DataFrame, dim_subcategories: DataFrame,
                       dim_categories: DataFrame) -> DataFrame:
    """(product_key, category_name) through the current dimension chain.

    A missing link at any level leaves the category NULL.
    """
    p = _current(dim_products).select(
        F.col("source_product_key").alias("product_key"),
        F.col("product_subcategory_key").alias("_sub"),
    )
    s = _current(dim_subcategories).select(
        F.col("source_product_subcategory_key").alias("_sub"),
        F.col("product_category_key").alias("_cat"),
    )
    c = _current(dim_categories).select(
        F.col("source_category_key").alias("_cat"), "category_name"
    )
    return p.join(s, "_sub", "left").join(c, "_cat", "left").select("product_key", "category_name")


def revenue_by_fiscal_month_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    lines = fact.join(sent_if_small(categories), "product_key", "left")
    return lines.groupBy(
        fiscal_year("order_date").alias("fiscal_year"),
        fiscal_month("order_date").alias("fiscal_month"),
        "category_name",
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("order_quantity").alias("quantity"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_territory_year(fact: DataFrame, dim_territory: DataFrame) -> DataFrame:
    per = fact.groupBy(
        F.year("order_date").cast("bigint").alias("order_year"), "territory_key"
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("order_quantity").alias("quantity"),
    )
    # Aggregate first, then attach the territory labels: the join sees one
    # row per year and territory instead of every line.
    labelled = lookup_current(per, dim_territory, {"territory_key": "source_territory_key"},
                              {"region": "region", "market_type": "market_type"})
    return labelled.select(
        "order_year", "territory_key", "region", "market_type", "revenue", "orders", "quantity"
    )


def customer_segment_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    lines = lookup_current(fact, dim_customers, {"customer_key": "source_customer_key"},
                           {"customer_segment": "customer_segment", "income_tier": "income_tier"})
    return lines.groupBy("customer_segment", "income_tier").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def return_rate_by_product(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    sold = fact_sales.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("order_quantity").alias("sold_quantity")
    )
    returned = fact_returns.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("return_quantity").alias("returned_quantity")
    )
    both = sold.join(returned, "product_key", "full")
    sold_q = F.coalesce("sold_quantity", F.lit(0)).cast("bigint")
    ret_q = F.coalesce("returned_quantity", F.lit(0)).cast("bigint")
    return both.select(
        "product_key",
        sold_q.alias("sold_quantity"),
        ret_q.alias("returned_quantity"),
        F.when(sold_q == 0, F.lit(None).cast("double")).otherwise(ret_q / sold_q).alias("return_rate"),
    )


def fulfillment_by_month(fact: DataFrame) -> DataFrame:
    cat = F.col("fulfillment_category")
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cat == "Quick").alias("quick_lines"),
        F.count_if(cat == "Normal").alias("normal_lines"),
        F.count_if(cat == "Extended").alias("extended_lines"),
        F.avg("lead_time_days").alias("avg_lead_time_days"),
        F.max("lead_time_days").alias("max_lead_time_days"),
    )


def daily_sales_calendar(fact: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, with its sales.

    The days are generated between the two dates, so none depends on how far
    the stored calendar reaches.
    """
    daily = fact.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    lo, hi = fact.agg(F.min("order_date"), F.max("order_date")).first()
    days = days_between(fact.sparkSession, lo or CALENDAR_START, hi or CALENDAR_START - dt.timedelta(days=1))
    days = days.select(*calendar_columns(F.col("calendar_date")))
    out = days.join(daily, days["calendar_date"] == daily["order_date"], "left")
    return out.select(
        "calendar_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "is_weekend", "is_holiday", "fiscal_year",
    )


def top_products_by_category(fact: DataFrame, categories: DataFrame, top_n: int = 5) -> DataFrame:
    per_product = fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("revenue").alias("revenue")
    )
    ranked = per_product.join(categories, "product_key", "left")
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return (
        ranked.withColumn("rank_in_category", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank_in_category") <= top_n)
        .select("category_name", "rank_in_category", "product_key", "revenue")
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_active_customers(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count_distinct("customer_key").alias("active_customers"),
        F.count_distinct("order_number").alias("orders"),
    )


def customer_profile_mix(dim_customers: DataFrame) -> DataFrame:
    return _current(dim_customers).groupBy("age_group", "income_tier", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def returns_vs_sales_by_territory(stg_sales: DataFrame, stg_returns: DataFrame) -> DataFrame:
    sold = stg_sales.groupBy("territory_key", month_start("order_date").alias("month")).agg(
        F.sum("order_quantity").alias("sold_quantity")
    )
    returned = stg_returns.groupBy("territory_key", month_start("return_date").alias("month")).agg(
        F.sum("return_quantity").alias("returned_quantity")
    )
    cond = sold["territory_key"].eqNullSafe(returned["territory_key"]) & (sold["month"] == returned["month"])
    both = sold.join(returned, cond, "full")
    return both.select(
        F.coalesce(sold["territory_key"], returned["territory_key"]).alias("territory_key"),
        F.coalesce(sold["month"], returned["month"]).alias("month"),
        F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce("returned_quantity", F.lit(0)).cast("bigint").alias("returned_quantity"),
    )


def approx_total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.approx_count_distinct("order_number", APPROX_RSD).alias("approx_orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_monthly_active_customers(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.groupBy(month_start("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_key", APPROX_RSD).alias("approx_active_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_lead_time_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx("lead_time_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_year = fact.filter(F.col("lead_time_days").isNotNull()).groupBy(
        F.year("order_date").cast("bigint").alias("order_year")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_year.select(
        "order_year", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def orphan_fact_keys(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     dim_territory: DataFrame) -> DataFrame:
    """Fact keys without a current dimension row, per key type and value.

    The three key columns are unpivoted into one (key_type, key_value) column
    pair so a single anti join and a single aggregate serve all three.
    """
    keyed = fact.select(
        "order_date",
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("key_type"), F.col("product_key").alias("key_value")),
                F.struct(F.lit("customer").alias("key_type"), F.col("customer_key").alias("key_value")),
                F.struct(F.lit("territory").alias("key_type"), F.col("territory_key").alias("key_value")),
            )
        ).alias("_k"),
    ).select("order_date", "_k.key_type", "_k.key_value")
    known = (
        _current(dim_products).select(F.lit("product").alias("key_type"), F.col("source_product_key").alias("key_value"))
        .unionByName(_current(dim_customers).select(F.lit("customer").alias("key_type"), F.col("source_customer_key").alias("key_value")))
        .unionByName(_current(dim_territory).select(F.lit("territory").alias("key_type"), F.col("source_territory_key").alias("key_value")))
        .filter(F.col("key_value").isNotNull())
        .distinct()
    )
    # Aggregate per key first (map-side combined, so a hot key costs one row
    # per task), then drop the keys the dimensions know.
    per_key = keyed.groupBy("key_type", "key_value").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_key.join(known, ["key_type", "key_value"], "left_anti")


def duplicate_sales_lines(stg_sales: DataFrame) -> DataFrame:
    """Line keys held by several staged rows, with their number of distinct versions.

    Grouping columns treat NULL as one value, so NULL matches NULL.
    """
    keys = ["order_date", "order_number", "order_line_item", "product_key"]
    others = [c for c in stg_sales.columns if c not in keys and c != "_extracted_at"]
    per_version = stg_sales.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("row_count") > 1)
    )


def customer_cohort_retention(stg_sales: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    A customer's months fit into one small set, so the lines are shuffled once.
    """
    months = F.collect_set(month_start("order_date"))
    customers = stg_sales.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(months.alias("_months"))
    active = customers.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort_month").cast("bigint").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention_rate"),
    )


def products_bought_together(stg_sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and their lift over chance.

    Lines are shuffled once into baskets of distinct products. Pairs leave a
    basket one by one and are counted in part before they are shuffled.
    """
    baskets = stg_sales.groupBy("order_number").agg(F.collect_set("product_key").alias("_basket"))
    held = baskets.select(F.explode("_basket").alias("_product")).groupBy("_product").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = (
        baskets.select("_basket", F.explode("_basket").alias("product_a"))
        .select("product_a", F.explode(F.filter("_basket", lambda other: other > F.col("product_a"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        own = held.select(F.col("_product").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    total = stg_sales.agg(F.count_distinct("order_number")).first()[0]
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * total / by_chance).alias("lift"),
    )


def returns_by_product_month(lines: DataFrame, return_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sold and returned quantity per category and month of the order.

    A return belongs to the line with its order number and line item; of
    several, to the earliest, then to the smallest product. Returns without a
    line have neither category nor month.
    """
    order_line = ["order_number", "order_line_item"]
    quantity = F.sum(F.coalesce("ReturnQuantity", F.lit(0))).alias("returned_quantity")
    returned = (
        return_lines.distinct()
        .groupBy(trim_ws(F.col("OrderNumber")).alias("order_number"), F.col("OrderLineItem").alias("order_line_item"))
        .agg(quantity)
    )
    # Few lines have returns; the others needn't be grouped.
    owners = lines.join(returned.select(*order_line), order_line, "left_semi").groupBy(*order_line).agg(F.min(F.struct("order_date", "product_key")).alias("_line"))
    line_month = month_start("order_date").alias("order_month")
    none = F.lit(0).cast("bigint")
    returned = returned.join(owners, order_line, "left").select(
        F.col("_line.order_date").alias("order_date"), F.col("_line.product_key").alias("product_key"), "returned_quantity"
    )
    both = lines.select("product_key", line_month, F.coalesce("order_quantity", none).alias("_sold"), none.alias("_returned")).unionByName(
        returned.select("product_key", line_month, none.alias("_sold"), F.col("returned_quantity").alias("_returned"))
    )
    totals = [F.sum("_sold").alias("_sold"), F.sum("_returned").alias("_returned")]
    per_product = both.groupBy("product_key", "order_month").agg(*totals)
    per_category = per_product.join(categories, "product_key", "left").groupBy("category_name", "order_month").agg(*totals)
    return per_category.select(
        "category_name", "order_month", F.col("_sold").alias("sold_quantity"), F.col("_returned").alias("returned_quantity"),
        F.when(F.col("_sold") != 0, F.col("_returned") / F.col("_sold")).alias("return_rate"),
    )


def _in_force(rows: DataFrame, dim: DataFrame, key: str, source_key: str, columns: dict[str, str]) -> DataFrame:
    """Rows with columns of the version of ``key`` in force when their order day ended.

    A key's first version also holds for the days before it. A key has few
    versions, so the join on it stays linear in the rows.
    """
    versions = Window.partitionBy(source_key).orderBy("_valid_from")
    day = F.to_date("_valid_from")
    spans = dim.filter(F.col(source_key).isNotNull()).select(
        F.col(source_key).alias("_key"),
        F.when(F.row_number().over(versions) > 1, day).alias("_first_day"),
        F.lead(day).over(versions).alias("_next_day"),
        *[F.col(c).alias(name) for c, name in columns.items()],
    )
    on = (
        (F.col(key) == F.col("_key"))
        & (F.col("_first_day").isNull() | (F.col("order_date") >= F.col("_first_day")))
        & (F.col("_next_day").isNull() | (F.col("order_date") < F.col("_next_day")))
    )
    return rows.join(spans, on, "left").drop("_key", "_first_day", "_next_day")


def sales_wide_table(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact line with the attributes that held when it was ordered.

    Customers are many, so the lines are shuffled to meet them. That comes first,
    before the lines carry texts of other dimensions, and without the sale key,
    which is made again from the columns that it stands for.
    """
    lines = fact.select("order_date", "order_number", "order_line_item", "product_key", "customer_key",
                        "territory_key", "order_quantity", "revenue", "profit")
    lines = _in_force(lines, dims["dim_customers"], "customer_key", "source_customer_key", {
        "customer_key": "customer_version_key", "customer_segment": "customer_segment", "income_tier": "income_tier"})
    lines = _in_force(lines, dims["dim_products"], "product_key", "source_product_key", {
        "product_key": "product_version_key", "product_name": "product_name", "product_brand": "product_brand",
        "product_subcategory_key": "_subcategory"})
    lines = _in_force(lines, dims["dim_product_subcategories"], "_subcategory", "source_product_subcategory_key", {
        "subcategory_name": "subcategory_name", "product_category_key": "_category"})
    lines = _in_force(lines, dims["dim_product_categories"], "_category", "source_category_key", {
        "category_name": "category_name"})
    lines = _in_force(lines, dims["dim_territory"], "territory_key", "source_territory_key", {
        "territory_key": "territory_version_key", "region": "region", "country": "country"})
    return lines.select(
        surrogate_key("order_date", "order_number", "order_line_item", "product_key").alias("sale_key"),
        "order_date", fiscal_year("order_date").alias("fiscal_year"), fiscal_month("order_date").alias("fiscal_month"),
        "order_number", "order_line_item", "product_version_key", "product_name", "product_brand", "subcategory_name",
        "category_name", "customer_version_key", "customer_segment", "income_tier", "territory_version_key", "region",
        "country", "order_quantity", "revenue", "profit",
    )

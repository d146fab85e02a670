"""What lines of the sales fact carry when reports join them, and how their values are made."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.numeric import round_half_away
from starloom.plans.reports import product_categories, revenue_by_fiscal_month_category, sales_wide_table

DAY, SINCE = dt.date(2022, 5, 2), dt.datetime(2022, 1, 1)


def fact(spark):
    return spark.createDataFrame(
        [("k", DAY, "SO1", 1, 7, 5, 3, 2, 20.0, 8.0), ("k", DAY, "SO1", 2, None, None, None, 1, 0.0, 0.0)],
        "sale_key string, order_date date, order_number string, order_line_item long, product_key long, customer_key long, "
        "territory_key long, order_quantity long, revenue double, profit double",
    )


def dimensions(spark):
    def version(names, *values):
        kinds = {str: "string", int: "long"}
        columns = ", ".join(f"{n} {kinds[type(v)]}" for n, v in zip(names.split(), values))
        return spark.createDataFrame([(*values, SINCE, True)], f"{columns}, _valid_from timestamp, _is_current boolean")

    return {
        "dim_products": version("product_key source_product_key product_name product_brand product_subcategory_key", "p", 7, "Bell", "B", 4),
        "dim_product_subcategories": version("source_product_subcategory_key subcategory_name product_category_key", 4, "Bells", 2),
        "dim_product_categories": version("source_category_key category_name", 2, "Parts"),
        "dim_customers": version("customer_key source_customer_key customer_segment income_tier", "c", 5, "Home", "Low"),
        "dim_territory": version("territory_key source_territory_key region country", "t", 3, "North", "Norway"),
    }


def test_lines_are_not_shuffled_to_find_their_category(spark):
    dims = dimensions(spark)
    categories = product_categories(dims["dim_products"], dims["dim_product_subcategories"], dims["dim_product_categories"])
    report = revenue_by_fiscal_month_category(fact(spark), categories)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in next(line for line in plan.splitlines() if "Join" in line)
    assert {(r.category_name, r.revenue, r.orders, r.lines) for r in report.collect()} == {("Parts", 20.0, 1, 1), (None, 0.0, 1, 1)}


def test_lines_meet_their_customer_before_they_carry_other_texts(spark):
    wide = sales_wide_table(fact(spark), dimensions(spark))
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 5 and "customer_key" in joins[-1]
    assert plan.index("md5") < plan.index("Join LeftOuter")
    rows = {r.order_line_item: r for r in wide.collect()}
    key = F.md5(F.lit("2022-05-02-SO1-1-7"))
    assert rows[1].sale_key == spark.range(1).select(key).first()[0]
    assert (rows[1].category_name, rows[1].customer_segment, rows[1].country) == ("Parts", "Home", "Norway")
    assert (rows[2].category_name, rows[2].customer_segment, rows[2].country) == (None, None, None)


def test_rounding_needs_no_decimal_numbers(spark):
    values = [1.005, 0.005, -0.005, -0.003, 0.125, -0.125, 0.0049999999999999994, 1e300, float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    rounded, exact = round_half_away(F.col("x")), F.round(F.col("x") * 100.0, 0) / 100.0
    assert "round(" not in rows.select(rounded)._jdf.queryExecution().analyzed().toString()
    assert all(a == b for a, b in rows.select(rounded.cast("string"), exact.cast("string")).collect())

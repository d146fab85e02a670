"""Business rules on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.dates import fiscal_month, fiscal_quarter, fiscal_year, week_of_year_sunday
from starloom.functions.keys import surrogate_key
from starloom.functions.text import trim_ws
from starloom.plans import dimensions, facts, marts, staging

T1 = dt.datetime(2023, 1, 1, 1, 0, 0)


def test_trim_removes_unicode_white_space(spark):
    df = spark.createDataFrame([(" \t Ada 　",), ("  ",), (None,), ("a b",)], "s string")
    got = [r[0] for r in df.select(trim_ws("s")).collect()]
    assert got == ["Ada", "", None, "a b"]


def test_only_texts_with_an_unseen_end_are_trimmed(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("\x85~",), ("!\u3000",), ("~ !",), ("é",), ("é\t",), ("a\x7f",)], "s string")
    trimmed = df.select(trim_ws("s"))
    assert "CASE WHEN" in trimmed._jdf.queryExecution().analyzed().toString()
    assert [r[0] for r in trimmed.collect()] == ["a", "a", "~", "!", "~ !", "é", "é", "a\x7f"]


def test_home_owner_flag(spark):
    raw = spark.createDataFrame(
        [(1, "y"), (2, " Y"), (3, None), (4, "yes"), (5, "Y")], "CustomerKey long, HomeOwner string"
    )
    for c in ["Prefix", "FirstName", "LastName", "MaritalStatus", "Gender", "EmailAddress",
              "EducationLevel", "Occupation"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = (raw.withColumn("BirthDate", F.lit(None).cast("date"))
           .withColumn("AnnualIncome", F.lit(None).cast("double"))
           .withColumn("TotalChildren", F.lit(None).cast("long")))
    got = dict(raw.select("CustomerKey", *staging.customer_columns()[-1:]).collect())
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True}


def _customer_history(spark, rows):
    schema = ("customer_key long, prefix string, first_name string, last_name string, birth_date date, "
              "marital_status string, gender string, email_address string, annual_income double, "
              "total_children long, education_level string, occupation string, is_home_owner boolean, "
              "valid_from timestamp, valid_to timestamp")
    full = []
    for i, r in enumerate(rows):
        base = {"customer_key": i, "prefix": None, "first_name": "Ada", "last_name": "Li",
                "birth_date": None, "marital_status": "S", "gender": None, "email_address": None,
                "annual_income": None, "total_children": 0, "education_level": None, "occupation": None,
                "is_home_owner": False, "valid_from": T1, "valid_to": None}
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, schema)


def test_customer_enrichment_boundaries(spark):
    hist = _customer_history(spark, [
        {"birth_date": dt.date(2006, 12, 31)},
        {"prefix": None, "first_name": "Ada", "last_name": "Li", "email_address": "a@b@c"},
        {"prefix": "MS.", "first_name": "Ada", "last_name": None, "email_address": "a@"},
        {"email_address": "none", "annual_income": 29999.0},
        {"annual_income": 30000.0},
        {"annual_income": 69999.5},
        {"annual_income": 70000.0, "is_home_owner": True},
        {"annual_income": 70000.0, "is_home_owner": False},
        {"annual_income": None, "is_home_owner": True, "education_level": "Bachelors"},
        {"annual_income": 120000.0},
    ])
    out = {r["source_customer_key"]: r for r in dimensions.dim_customers(hist, dt.date(2024, 1, 31)).collect()}
    assert (out[0]["age"], out[0]["age_group"], out[0]["age_group_sort"]) == (18, "18-24", 2)
    assert (out[1]["age"], out[1]["age_group"], out[1]["age_group_sort"]) == (None, "Unknown", 99)
    assert out[1]["full_name"] == "Ada Li" and out[1]["display_name"] == "Ada Li"
    assert out[2]["full_name"] is None and out[2]["display_name"] is None
    assert [out[i]["email_domain"] for i in (1, 2, 3)] == ["b", "", None]
    assert [out[i]["income_tier_sort"] for i in (3, 4, 5, 6, 9)] == [1, 2, 99, 3, 4]
    assert out[1]["income_tier"] == "Unknown" and out[1]["income_tier_sort"] == 99
    assert [out[i]["customer_segment"] for i in (6, 7, 8)] == ["Premium", "Standard", "Standard"]
    assert out[0]["customer_key"] == out[0]["customer_key"].lower() and len(out[0]["customer_key"]) == 32


def test_product_labels(spark):
    rows = [(i, p, s, st) for i, (p, s, st) in enumerate(
        [(9.99, "m", "m"), (10.0, "S", "U"), (50.0, "0", "W"), (50.01, None, None), (None, "44", "u")])]
    hist = spark.createDataFrame(rows, "product_key long, product_price double, product_size string, "
                                       "product_style string")
    for c, t in [("product_subcategory_key", "long"), ("product_sku", "string"), ("product_name", "string"),
                 ("product_description", "string"), ("product_color", "string"), ("product_cost", "double")]:
        hist = hist.withColumn(c, F.lit(None).cast(t))
    hist = (hist.withColumn("model_name", F.lit(" Road - 150 "))
            .withColumn("valid_from", F.lit(T1)).withColumn("valid_to", F.lit(None).cast("timestamp")))
    out = {r["source_product_key"]: r for r in dimensions.dim_products(hist).collect()}
    assert [out[i]["price_category"] for i in range(5)] == ["Budget", "Standard", "Standard", "Premium", "Unknown"]
    assert [out[i]["product_size_desc"] for i in range(5)] == ["Medium", "Small", "Universal", "Unknown", "44"]
    assert [out[i]["product_size_sort"] for i in range(5)] == [2, 1, 4, 99, 99]
    assert [out[i]["product_style_desc"] for i in range(5)] == ["m", "Unisex", "Womens", "Unknown", "u"]
    assert out[0]["product_brand"] == "Road"


def test_territory_with_null_country(spark):
    hist = spark.createDataFrame(
        [(1, "Central", None, "Europe", T1, None), (2, "Nowhere", "United States", "Pacific", T1, None)],
        "sales_territory_key long, region string, country string, continent string, valid_from timestamp, "
        "valid_to timestamp",
    )
    out = {r["source_territory_key"]: r for r in dimensions.dim_territory(hist).collect()}
    assert (out[1]["market_type"], out[1]["is_domestic"], out[1]["region_sort"]) == ("International", None, 3)
    assert (out[2]["market_type"], out[2]["is_domestic"], out[2]["continent_code"]) == ("Domestic", True, "Unknown")
    assert out[2]["territory_category"] == "Expansion"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_date date, stock_date date, order_number string, "
                                       "product_key long, customer_key long, territory_key long, "
                                       "order_line_item long, order_quantity long, _extracted_at timestamp")


def test_fact_money_and_bands(spark):
    d = dt.date(2020, 1, 31)
    lines = _lines(spark, [
        (d, d + dt.timedelta(days=1), "SO1", 1, 1, 1, 1, 3, T1),    # lead -1, price 10 cost 4
        (d, d - dt.timedelta(days=14), "SO1", 2, 1, 1, 2, 3, T1),   # lead 14, cost NULL
        (d, d - dt.timedelta(days=15), "SO1", 3, 1, 1, 3, 3, T1),   # lead 15, no product row
        (d, d - dt.timedelta(days=30), "SO1", 1, 1, 1, 4, 0, T1),   # lead 30, quantity 0
        (d, d - dt.timedelta(days=31), "SO1", 1, 1, 1, 5, 3, T1),   # lead 31
        (d, None, "SO1", 1, 1, 1, 6, 3, T1),                        # lead NULL
    ])
    dim = spark.createDataFrame(
        [(1, 10.0, 4.0, True), (2, 10.0, None, True)],
        "source_product_key long, product_price double, product_cost double, _is_current boolean",
    )
    out = {r["order_line_item"]: r for r in facts.fact_sales(lines, dim).collect()}
    assert [out[i]["fulfillment_category_sort"] for i in range(1, 7)] == [1, 1, 2, 2, 3, 3]
    assert [out[1][c] for c in ("revenue", "total_cost", "profit", "transaction_margin_pct")] == [30, 12, 18, 60]
    assert [out[2][c] for c in ("revenue", "total_cost", "profit", "transaction_margin_pct")] == [30, 0, 0, 0]
    assert [out[3][c] for c in ("revenue", "total_cost", "profit", "transaction_margin_pct")] == [0, 0, 0, 0]
    assert out[4]["transaction_margin_pct"] is None
    assert len(out) == 6


def test_hash_keys(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), "SO1", 1, 214), (None, None, None, None)],
                               "d date, o string, l long, p long")
    got = df.select(surrogate_key("d", "o", "l", "p"), surrogate_key("p")).collect()
    assert got[0][0] == "b69c2d08ee0aeb50393984649acda0cd"
    assert got[0][1] == "ca46c1b9512a7a8315fa3c5a946e8265"
    assert got[1][1] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_calendar_rules(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 3),), (dt.date(2023, 1, 1),),
                                (dt.date(2021, 3, 31),), (dt.date(2021, 4, 1),)], "d date")
    got = df.select(week_of_year_sunday("d"), fiscal_year("d"), fiscal_month("d"), fiscal_quarter("d")).collect()
    assert [r[0] for r in got[:3]] == [0, 1, 1]
    assert tuple(got[3][1:]) == (2020, 12, 4)
    assert tuple(got[4][1:]) == (2021, 1, 1)


def test_calendar_matches_strftime_week(spark):
    from starloom.plans.calendar import dim_dates

    cal = dim_dates(spark, dt.date(2003, 1, 1))
    rows = cal.select("calendar_date", "calendar_week", "day_of_week", "day_of_week_iso", "fiscal_quarter").collect()
    assert len(rows) == (dt.date(2003, 12, 31) - dt.date(2000, 1, 1)).days + 1
    for r in rows:
        assert r["calendar_week"] == int(r["calendar_date"].strftime("%U"))
        assert r["day_of_week_iso"] == r["calendar_date"].isoweekday()
        assert r["day_of_week"] == r["calendar_date"].isoweekday() % 7 + 1


def test_returns_mart_on_no_rows(spark):
    empty = spark.createDataFrame([], "return_date date, product_key long, territory_key long, "
                                      "return_quantity long")
    row = marts.agg_returns(empty).first()
    assert tuple(row) == (0, None, 0.0, 0, 0)
    unknown = spark.createDataFrame([(dt.date(2022, 1, 5), 1, 2, None)], empty.schema)
    assert tuple(marts.agg_returns(unknown).first()) == (1, None, None, 1, 1)


def test_sales_mart_on_no_rows(spark):
    empty = spark.createDataFrame([], "order_number string, order_quantity long, lead_time_days long, "
                                      "fulfillment_category string")
    row = marts.agg_sales(empty).first()
    assert row["total_orders"] == 0 and row["quick_fulfillment_percentage"] is None

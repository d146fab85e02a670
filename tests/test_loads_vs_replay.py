"""Staging loads and type-2 history against a run-by-run simulation."""

from collections import Counter

import pytest

import replay
from conftest import data_dir
from starloom import jobs
from starloom.plans import staging


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _bag(rows, cols):
    return Counter(tuple(replay.norm(r[c]) for c in cols) for r in rows)


def _raw(spark, folder, name):
    from starloom.sources.extracts import read_extract

    return [r.asDict() for r in read_extract(spark, folder, name).collect()]


def _round2(x):
    # Halves away from zero on the binary value scaled by 100.
    import math

    if x is None:
        return None
    y = x * 100.0
    r = math.floor(abs(y) + 0.5) if abs(y) % 1 != 0.5 else math.floor(abs(y)) + 1
    return math.copysign(r, y) / 100.0


def stage_sales(r, t):
    return {
        "order_date": r["OrderDate"], "stock_date": r["StockDate"],
        "order_number": replay.trim(r["OrderNumber"]), "product_key": r["ProductKey"],
        "customer_key": r["CustomerKey"], "territory_key": r["TerritoryKey"],
        "order_line_item": r["OrderLineItem"], "order_quantity": r["OrderQuantity"],
        "_extracted_at": t,
    }


def stage_returns(r, t):
    return {
        "return_date": r["ReturnDate"], "territory_key": r["TerritoryKey"],
        "product_key": r["ProductKey"], "return_quantity": r["ReturnQuantity"],
        "_extracted_at": t,
    }


def stage_customer(r, t):
    out = {"customer_key": r["CustomerKey"]}
    for raw, name in [("Prefix", "prefix"), ("FirstName", "first_name"), ("LastName", "last_name")]:
        out[name] = replay.trim(r[raw])
    out["birth_date"] = r["BirthDate"]
    for raw, name in [("MaritalStatus", "marital_status"), ("Gender", "gender"), ("EmailAddress", "email_address")]:
        out[name] = replay.trim(r[raw])
    out["annual_income"] = r["AnnualIncome"]
    out["total_children"] = r["TotalChildren"]
    out["education_level"] = replay.trim(r["EducationLevel"])
    out["occupation"] = replay.trim(r["Occupation"])
    out["is_home_owner"] = r["HomeOwner"] is not None and r["HomeOwner"].upper() == "Y"
    out["_extracted_at"] = t
    return out


def stage_product(r, t):
    price, cost = r["ProductPrice"], r["ProductCost"]
    margin = None if price is None or cost is None else _round2(price - cost)
    pct = None if price is None or cost is None or price == 0 else _round2((price - cost) / price * 100)
    return {
        "product_key": r["ProductKey"], "product_subcategory_key": r["ProductSubcategoryKey"],
        "product_sku": replay.trim(r["ProductSKU"]), "product_name": replay.trim(r["ProductName"]),
        "model_name": replay.trim(r["ModelName"]),
        "product_description": replay.trim(r["ProductDescription"]),
        "product_color": replay.trim(r["ProductColor"]), "product_size": r["ProductSize"],
        "product_style": r["ProductStyle"], "product_cost": cost, "product_price": price,
        "product_margin": margin, "product_margin_pct": pct, "_extracted_at": t,
    }


def stage_territory(r, t):
    return {
        "sales_territory_key": r["SalesTerritoryKey"], "region": replay.trim(r["Region"]),
        "country": replay.trim(r["Country"]), "continent": replay.trim(r["Continent"]),
        "_extracted_at": t,
    }


def stage_category(r, t):
    return {"product_category_key": r["ProductCategoryKey"], "category_name": replay.trim(r["CategoryName"]),
            "_extracted_at": t}


def stage_subcategory(r, t):
    return {"product_subcategory_key": r["ProductSubcategoryKey"],
            "subcategory_name": replay.trim(r["SubcategoryName"]),
            "product_category_key": r["ProductCategoryKey"], "_extracted_at": t}


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_stg_sales(spark, folder):
    d = data_dir(folder)
    expected = replay.strict_high_water_load(
        _raw(spark, d, "sales_extract"), ["OrderDate", "OrderNumber", "ProductKey"], "order_date",
        list(staging.SALES_LINE_KEY), stage_sales,
    )
    got = _rows(jobs.load_stg_sales(spark, d))
    cols = list(expected[0])
    assert _bag(got, cols) == _bag(expected, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_stg_returns(spark, folder):
    d = data_dir(folder)
    expected = replay.strict_high_water_load(
        _raw(spark, d, "returns_extract"), ["ReturnDate", "TerritoryKey", "ProductKey"], "return_date",
        list(staging.RETURNS_KEY), stage_returns,
    )
    got = _rows(jobs.load_stg_returns(spark, d))
    cols = list(expected[0])
    assert _bag(got, cols) == _bag(expected, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_stg_sales_equals_batch_load(spark, folder):
    d = data_dir(folder)
    cols = ["order_date", "stock_date", "order_number", "product_key", "customer_key",
            "territory_key", "order_line_item", "order_quantity", "_extracted_at"]
    assert _bag(_rows(jobs.stream_stg_sales(spark, d)), cols) == _bag(_rows(jobs.load_stg_sales(spark, d)), cols)


LOOKUP_CASES = [
    ("customer_lookup", "CustomerKey", stage_customer, jobs.load_stg_customers, jobs.snapshot_customers,
     staging.CUSTOMERS),
    ("product_lookup", "ProductKey", stage_product, jobs.load_stg_products, jobs.snapshot_products,
     staging.PRODUCTS),
    ("territory_lookup", "SalesTerritoryKey", stage_territory, jobs.load_stg_territories,
     jobs.snapshot_territories, staging.TERRITORIES),
    ("product_category_lookup", "ProductCategoryKey", stage_category, jobs.load_stg_product_categories,
     jobs.snapshot_product_categories, staging.CATEGORIES),
    ("product_subcategory_lookup", "ProductSubcategoryKey", stage_subcategory,
     jobs.load_stg_product_subcategories, jobs.snapshot_product_subcategories, staging.SUBCATEGORIES),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", LOOKUP_CASES, ids=[c[0] for c in LOOKUP_CASES])
def test_lookup_staging(spark, folder, case):
    extract, raw_key, stage, load, _, _ = case
    d = data_dir(folder)
    expected = replay.new_keys_load(_raw(spark, d, extract), raw_key, stage)
    got = _rows(load(spark, d))
    cols = list(expected[0])
    assert _bag(got, cols) == _bag(expected, cols)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", LOOKUP_CASES, ids=[c[0] for c in LOOKUP_CASES])
def test_snapshot_history(spark, folder, case):
    extract, _, stage, _, snap, spec = case
    d = data_dir(folder)
    sample = stage(_raw(spark, d, extract)[0], None)
    value_cols = [c for c in sample if c not in (spec.key, "_extracted_at")]
    expected = replay.scd2(_raw(spark, d, extract), spec.key, value_cols, list(spec.check_cols), stage)
    got = _rows(snap(spark, d))
    cols = [spec.key, *value_cols, "valid_from", "valid_to"]
    assert _bag(got, cols) == _bag(expected, cols)
    opened = Counter(r[spec.key] for r in got if r["valid_to"] is None)
    assert max(opened.values(), default=0) <= 1

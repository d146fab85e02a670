"""Dimensions: one enriched row per history version.

Every dimension starts with a version key, the MD5 of the natural key and the
version start, followed by the natural key, enriched attributes and the
validity columns ``_valid_from``, ``_valid_to`` and ``_is_current``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import version_key
from starloom.functions.rules import band_by_range, recode, segment_by_rules
from starloom.functions.text import trim_ws
from starloom.plans.staging import product_margin, product_margin_pct


def _validity() -> list[Column]:
    return [
        F.col("valid_from").alias("_valid_from"),
        F.col("valid_to").alias("_valid_to"),
        F.col("valid_to").isNull().alias("_is_current"),
    ]


# Age bands (label, sort): inclusive ranges on whole years of age.
AGE_BANDS = [
    (None, 17, "Under 18", 1),
    (18, 24, "18-24", 2),
    (25, 34, "25-34", 3),
    (35, 44, "35-44", 4),
    (45, 54, "45-54", 5),
    (55, 64, "55-64", 6),
    (65, 74, "65-74", 7),
    (75, None, "75+", 8),
]

# Income tiers: below 30000 Low (1); 30000 to 69999 Middle (2); 70000 to
# 119999 Upper Middle (3); from 120000 High (4).  Incomes strictly between
# 69999 and 70000, or 119999 and 120000, fall in no tier and are Unknown (99).
INCOME_TIERS = [
    ("Low Income", 1),
    ("Middle Income", 2),
    ("Upper Middle Income", 3),
    ("High Income", 4),
]


def income_tier(income: Column) -> tuple[Column, Column]:
    conds = [
        income < 30000,
        income.between(30000, 69999),
        income.between(70000, 119999),
        income >= 120000,
    ]
    label = F.when(conds[0], F.lit(INCOME_TIERS[0][0]))
    rank = F.when(conds[0], F.lit(INCOME_TIERS[0][1]))
    for cond, (name, sort) in zip(conds[1:], INCOME_TIERS[1:]):
        label = label.when(cond, F.lit(name))
        rank = rank.when(cond, F.lit(sort))
    return label.otherwise(F.lit("Unknown")), rank.otherwise(F.lit(99)).cast("bigint")


def age_columns(as_of: dt.date) -> dict[str, Column]:
    """Age by calendar year and its group; stored ages are renewed by these when read."""
    age = (F.lit(as_of.year) - F.year("birth_date")).cast("bigint")
    age_group, age_sort = band_by_range(age, AGE_BANDS, ("Unknown", 99))
    return {"age": age, "age_group": age_group, "age_group_sort": age_sort}


def customer_enrichment(as_of: dt.date) -> dict[str, Column]:
    income = F.col("annual_income")
    tier, tier_sort = income_tier(income)
    owner = F.col("is_home_owner")
    segment, segment_sort = segment_by_rules(
        [
            ((income >= 100000) | (owner & (income >= 70000)), "Premium", 1),
            ((income >= 50000) | (owner & F.col("education_level").isin("Bachelors", "Graduate Degree")),
             "Standard", 2),
        ],
        ("Basic", 3),
    )
    first, last = F.col("first_name"), F.col("last_name")
    names_known = first.isNotNull() & last.isNotNull()
    full = trim_ws(F.concat(F.coalesce(F.col("prefix"), F.lit("")), F.lit(" "), first, F.lit(" "), last))
    display = trim_ws(F.concat(first, F.lit(" "), last))
    email = F.col("email_address")
    domain = F.when(email.contains("@"), trim_ws(F.get(F.split(email, "@", -1), 1)))
    return {
        **age_columns(as_of),
        "full_name": F.when(names_known, full),
        "display_name": F.when(names_known, display),
        "email_domain": domain,
        "income_tier": tier,
        "income_tier_sort": tier_sort,
        "customer_segment": segment,
        "customer_segment_sort": segment_sort,
    }


def dim_customers(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer dimension from the customer history, ages taken at ``as_of``."""
    e = customer_enrichment(as_of)
    return history.select(
        version_key("customer_key", "valid_from").alias("customer_key"),
        F.col("customer_key").alias("source_customer_key"),
        "prefix", "first_name", "last_name",
        e["display_name"].alias("display_name"),
        e["full_name"].alias("full_name"),
        "birth_date",
        e["age"].alias("age"),
        e["age_group"].alias("age_group"),
        e["age_group_sort"].alias("age_group_sort"),
        "marital_status", "gender", "email_address",
        e["email_domain"].alias("email_domain"),
        "annual_income",
        e["income_tier"].alias("income_tier"),
        e["income_tier_sort"].alias("income_tier_sort"),
        "total_children", "education_level", "occupation", "is_home_owner",
        e["customer_segment"].alias("customer_segment"),
        e["customer_segment_sort"].alias("customer_segment_sort"),
        *_validity(),
        F.year("valid_from").cast("bigint").alias("_valid_year"),
        F.month("valid_from").cast("bigint").alias("_valid_month"),
    )


# Size codes, compared ignoring case: (code, label, sort).
SIZE_CODES = [("S", "Small", 1), ("M", "Medium", 2), ("L", "Large", 3), ("0", "Universal", 4)]
# Style codes, compared exactly: (code, label).
STYLE_CODES = [("U", "Unisex", None), ("M", "Mens", None), ("W", "Womens", None)]
# Price categories: below 10 Budget (1); 10 to 50 inclusive Standard (2);
# above 50 Premium (3); NULL Unknown (99).
PRICE_CATEGORIES = [("Budget", 1), ("Standard", 2), ("Premium", 3)]


def price_category(price: Column) -> tuple[Column, Column]:
    conds = [price < 10, price.between(10, 50), price > 50]
    label = F.when(conds[0], F.lit(PRICE_CATEGORIES[0][0]))
    rank = F.when(conds[0], F.lit(PRICE_CATEGORIES[0][1]))
    for cond, (name, sort) in zip(conds[1:], PRICE_CATEGORIES[1:]):
        label = label.when(cond, F.lit(name))
        rank = rank.when(cond, F.lit(sort))
    return label.otherwise(F.lit("Unknown")), rank.otherwise(F.lit(99)).cast("bigint")


def dim_products(history: DataFrame) -> DataFrame:
    """Product dimension from the product history."""
    size = F.col("product_size")
    size_desc, size_sort = recode(
        size, SIZE_CODES, F.coalesce(size, F.lit("Unknown")), 99, ignore_case=True
    )
    style = F.col("product_style")
    style_desc, _ = recode(style, STYLE_CODES, F.coalesce(style, F.lit("Unknown")))
    price = F.col("product_price")
    price_cat, price_sort = price_category(price)
    model = F.col("model_name")
    brand = trim_ws(F.split(model, "-", 2).getItem(0))
    cost = F.col("product_cost")
    return history.select(
        version_key("product_key", "valid_from").alias("product_key"),
        F.col("product_key").alias("source_product_key"),
        "product_subcategory_key", "product_sku", "product_name", "model_name",
        "product_description",
        brand.alias("product_brand"),
        "product_color", "product_size", "product_style", "product_cost", "product_price",
        product_margin(price, cost).alias("product_margin"),
        product_margin_pct(price, cost).alias("product_margin_pct"),
        size_desc.alias("product_size_desc"),
        size_sort.alias("product_size_sort"),
        style_desc.alias("product_style_desc"),
        price_cat.alias("price_category"),
        price_sort.alias("price_category_sort"),
        *_validity(),
    )


# Category groups, compared ignoring case: (name, group, sort).
CATEGORY_GROUPS = [
    ("bikes", "Transportation", 1),
    ("components", "Parts", 2),
    ("clothing", "Apparel", 3),
    ("accessories", "Add-ons", 4),
]


def dim_product_categories(history: DataFrame) -> DataFrame:
    name = F.col("category_name")
    group, group_sort = recode(name, CATEGORY_GROUPS, "Other", 99, ignore_case=True)
    core = F.lower(name).isin("bikes", "components")
    return history.select(
        version_key("product_category_key", "valid_from").alias("product_category_key"),
        F.col("product_category_key").alias("source_category_key"),
        "category_name",
        group.alias("category_group"),
        group_sort.alias("category_group_sort"),
        F.when(F.coalesce(core, F.lit(False)), F.lit("Core Products"))
        .otherwise(F.lit("Supporting Products")).alias("product_classification"),
        *_validity(),
    )


# Subcategory type from the parent category key: (key, type, sort).
SUBCATEGORY_TYPES = [(1, "Bike", 1), (2, "Component", 2), (3, "Clothing", 3), (4, "Accessory", 4)]


def dim_product_subcategories(history: DataFrame) -> DataFrame:
    kind, kind_sort = recode(F.col("product_category_key"), SUBCATEGORY_TYPES, "Unknown", 99)
    return history.select(
        version_key("product_subcategory_key", "valid_from").alias("product_subcategory_key"),
        F.col("product_subcategory_key").alias("source_product_subcategory_key"),
        "subcategory_name", "product_category_key",
        kind.alias("subcategory_type"),
        kind_sort.alias("subcategory_type_sort"),
        *_validity(),
    )


# Continent codes, compared exactly: (continent, code).
CONTINENT_CODES = [
    ("North America", "NA", None),
    ("South America", "SA", None),
    ("Europe", "EU", None),
    ("Asia", "AS", None),
    ("Africa", "AF", None),
    ("Oceania", "OC", None),
]
# Core regions and their sort: (region, sort).
CORE_REGIONS = [("Northwest", 1), ("Northeast", 2), ("Central", 3)]


def dim_territory(history: DataFrame) -> DataFrame:
    code, _ = recode(F.col("continent"), CONTINENT_CODES, "Unknown")
    region = F.col("region")
    is_core = region.isin(*[r for r, _ in CORE_REGIONS])
    region_sort = F.when(region == CORE_REGIONS[0][0], CORE_REGIONS[0][1])
    for r, s in CORE_REGIONS[1:]:
        region_sort = region_sort.when(region == r, s)
    domestic = F.col("country") == F.lit("United States")
    return history.select(
        version_key("sales_territory_key", "valid_from").alias("territory_key"),
        F.col("sales_territory_key").alias("source_territory_key"),
        "region", "country", "continent",
        code.alias("continent_code"),
        F.when(F.coalesce(is_core, F.lit(False)), F.lit("Core")).otherwise(F.lit("Expansion"))
        .alias("territory_category"),
        F.when(F.coalesce(domestic, F.lit(False)), F.lit("Domestic")).otherwise(F.lit("International"))
        .alias("market_type"),
        region_sort.otherwise(99).cast("bigint").alias("region_sort"),
        domestic.alias("is_domestic"),
        *_validity(),
    )


def current(dim: DataFrame) -> DataFrame:
    """Rows of the open versions."""
    return dim.filter(F.col("_is_current"))

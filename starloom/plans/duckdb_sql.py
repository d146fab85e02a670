"""What each job returns, stated as DuckDB SQL over the landed extracts.

Every constant is a complete query over the extracts registered as views under
their own names.  They restate the load, history and enrichment rules in a
second engine and serve as tests of the Spark jobs.  Shared steps are CTE
fragments composed into each query.
"""

from __future__ import annotations

# Unicode White_Space code points, trimmed from both ends of text.
_WS_CODES = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WS = "(" + " || ".join(f"chr({c})" for c in _WS_CODES) + ")"


def _t(col: str) -> str:
    return f"trim({col}, {WS})"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# -- staging --------------------------------------------------------------

STG_SALES_CTE = f"""
sales_complete AS (
    SELECT * FROM sales_extract
    WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND ProductKey IS NOT NULL
),
sales_marks AS (
    SELECT ExtractedAt,
           max(batch_max) OVER (ORDER BY ExtractedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT ExtractedAt, max(OrderDate) AS batch_max FROM sales_complete GROUP BY ExtractedAt)
),
stg_sales AS (
    SELECT s.OrderDate AS order_date, s.StockDate AS stock_date, {_t('s.OrderNumber')} AS order_number,
           s.ProductKey AS product_key, s.CustomerKey AS customer_key, s.TerritoryKey AS territory_key,
           s.OrderLineItem AS order_line_item, s.OrderQuantity AS order_quantity,
           s.ExtractedAt AS _extracted_at
    FROM sales_complete s JOIN sales_marks m USING (ExtractedAt)
    WHERE m.high_water IS NULL OR s.OrderDate > m.high_water
)"""

STG_RETURNS_CTE = """
returns_complete AS (
    SELECT * FROM returns_extract
    WHERE ReturnDate IS NOT NULL AND TerritoryKey IS NOT NULL AND ProductKey IS NOT NULL
),
returns_marks AS (
    SELECT ExtractedAt,
           max(batch_max) OVER (ORDER BY ExtractedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM (SELECT ExtractedAt, max(ReturnDate) AS batch_max FROM returns_complete GROUP BY ExtractedAt)
),
stg_returns AS (
    SELECT r.ReturnDate AS return_date, r.TerritoryKey AS territory_key, r.ProductKey AS product_key,
           r.ReturnQuantity AS return_quantity, r.ExtractedAt AS _extracted_at
    FROM returns_complete r JOIN returns_marks m USING (ExtractedAt)
    WHERE m.high_water IS NULL OR r.ReturnDate > m.high_water
)"""

CUSTOMER_COLS = f"""CustomerKey AS customer_key, {_t('Prefix')} AS prefix, {_t('FirstName')} AS first_name,
           {_t('LastName')} AS last_name, BirthDate AS birth_date, {_t('MaritalStatus')} AS marital_status,
           {_t('Gender')} AS gender, {_t('EmailAddress')} AS email_address, AnnualIncome AS annual_income,
           TotalChildren AS total_children, {_t('EducationLevel')} AS education_level,
           {_t('Occupation')} AS occupation, coalesce(upper(HomeOwner) = 'Y', false) AS is_home_owner"""

PRODUCT_COLS = f"""ProductKey AS product_key, ProductSubcategoryKey AS product_subcategory_key,
           {_t('ProductSKU')} AS product_sku, {_t('ProductName')} AS product_name,
           {_t('ModelName')} AS model_name, {_t('ProductDescription')} AS product_description,
           {_t('ProductColor')} AS product_color, ProductSize AS product_size, ProductStyle AS product_style,
           ProductCost AS product_cost, ProductPrice AS product_price,
           round(ProductPrice - ProductCost, 2) AS product_margin,
           CASE WHEN ProductPrice = 0 THEN NULL
                ELSE round((ProductPrice - ProductCost) / ProductPrice * 100, 2) END AS product_margin_pct"""

CATEGORY_COLS = f"""ProductCategoryKey AS product_category_key, {_t('CategoryName')} AS category_name"""

SUBCATEGORY_COLS = f"""ProductSubcategoryKey AS product_subcategory_key,
           {_t('SubcategoryName')} AS subcategory_name, ProductCategoryKey AS product_category_key"""

TERRITORY_COLS = f"""SalesTerritoryKey AS sales_territory_key, {_t('Region')} AS region,
           {_t('Country')} AS country, {_t('Continent')} AS continent"""


def _first_seen(name: str, extract: str, raw_key: str, cols: str) -> str:
    return f"""
{name} AS (
    SELECT {cols}, ExtractedAt AS _extracted_at
    FROM {extract} x
    WHERE {raw_key} IS NOT NULL
      AND ExtractedAt = (SELECT min(ExtractedAt) FROM {extract} y WHERE y.{raw_key} = x.{raw_key})
)"""


STG_CUSTOMERS_CTE = _first_seen("stg_customers", "customer_lookup", "CustomerKey", CUSTOMER_COLS)
STG_PRODUCTS_CTE = _first_seen("stg_products", "product_lookup", "ProductKey", PRODUCT_COLS)
STG_CATEGORIES_CTE = _first_seen("stg_product_categories", "product_category_lookup", "ProductCategoryKey", CATEGORY_COLS)
STG_SUBCATEGORIES_CTE = _first_seen("stg_product_subcategories", "product_subcategory_lookup",
                                    "ProductSubcategoryKey", SUBCATEGORY_COLS)
STG_TERRITORIES_CTE = _first_seen("stg_territory", "territory_lookup", "SalesTerritoryKey", TERRITORY_COLS)


# -- history ----------------------------------------------------------------

def _history(name: str, extract: str, cols: str, key: str, values: list[str], checks: list[str]) -> str:
    """CTEs ending in ``{name}``: one row per version with valid_from and valid_to."""
    v = ", ".join(values)
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER seg" for c in checks)
    return f"""
{name}_src AS (SELECT DISTINCT {cols}, ExtractedAt AS run FROM {extract}),
{name}_runs AS (
    SELECT run, row_number() OVER (ORDER BY run) - 1 AS idx
    FROM (SELECT DISTINCT ExtractedAt AS run FROM {extract})
),
{name}_entries AS (
    SELECT {key}, run, count(*) > 1 AS conflict, {", ".join(f"any_value({c}) AS {c}" for c in values)}
    FROM {name}_src WHERE {key} IS NOT NULL GROUP BY {key}, run
),
{name}_seg AS (
    SELECT e.*, r.idx, r.idx - row_number() OVER (PARTITION BY e.{key} ORDER BY r.idx) AS seg
    FROM {name}_entries e JOIN {name}_runs r USING (run)
),
{name}_close AS (
    SELECT s.*, c.run AS seg_close
    FROM (SELECT *, max(idx) OVER (PARTITION BY {key}, seg) + 1 AS close_idx FROM {name}_seg) s
    LEFT JOIN {name}_runs c ON c.idx = s.close_idx
),
{name}_opens AS (
    SELECT * FROM (
        SELECT *, row_number() OVER seg AS pos, ({changed}) AS changed
        FROM {name}_close WHERE NOT conflict
        WINDOW seg AS (PARTITION BY {key}, seg ORDER BY idx)
    ) WHERE pos = 1 OR changed
),
{name} AS (
    SELECT {key}, {v}, run AS valid_from,
           coalesce(lead(run) OVER (PARTITION BY {key}, seg ORDER BY idx), seg_close) AS valid_to
    FROM {name}_opens
)"""


CUSTOMER_VALUES = ["prefix", "first_name", "last_name", "birth_date", "marital_status", "gender",
                   "email_address", "annual_income", "total_children", "education_level", "occupation",
                   "is_home_owner"]
PRODUCT_VALUES = ["product_subcategory_key", "product_sku", "product_name", "model_name",
                  "product_description", "product_color", "product_size", "product_style",
                  "product_cost", "product_price", "product_margin", "product_margin_pct"]
PRODUCT_CHECKS = ["product_name", "product_sku", "model_name", "product_description", "product_color",
                  "product_size", "product_style", "product_cost", "product_price"]

SNAP_CUSTOMERS_CTE = _history("snap_customers", "customer_lookup", CUSTOMER_COLS, "customer_key",
                              CUSTOMER_VALUES, CUSTOMER_VALUES)
SNAP_PRODUCTS_CTE = _history("snap_products", "product_lookup", PRODUCT_COLS, "product_key",
                             PRODUCT_VALUES, PRODUCT_CHECKS)
SNAP_CATEGORIES_CTE = _history("snap_categories", "product_category_lookup", CATEGORY_COLS,
                               "product_category_key", ["category_name"], ["category_name"])
SNAP_SUBCATEGORIES_CTE = _history("snap_subcategories", "product_subcategory_lookup", SUBCATEGORY_COLS,
                                  "product_subcategory_key", ["subcategory_name", "product_category_key"],
                                  ["subcategory_name", "product_category_key"])
SNAP_TERRITORIES_CTE = _history("snap_territories", "territory_lookup", TERRITORY_COLS, "sales_territory_key",
                                ["region", "country", "continent"], ["region", "country", "continent"])


def _vkey(key: str) -> str:
    return (f"md5(coalesce(CAST({key} AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || "
            f"strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S') || '+00')")


SCD = "valid_from AS _valid_from, valid_to AS _valid_to, valid_to IS NULL AS _is_current"

DIM_CUSTOMERS_CTE = f"""
dim_customers AS (
    SELECT {_vkey('customer_key')} AS customer_key, customer_key AS source_customer_key,
           prefix, first_name, last_name,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL
                ELSE {_t("first_name || ' ' || last_name")} END AS display_name,
           CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL
                ELSE {_t("coalesce(prefix, '') || ' ' || first_name || ' ' || last_name")} END AS full_name,
           birth_date, age,
           CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Under 18' WHEN age <= 24 THEN '18-24'
                WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
                WHEN age <= 64 THEN '55-64' WHEN age <= 74 THEN '65-74' ELSE '75+' END AS age_group,
           CAST(CASE WHEN age IS NULL THEN 99 WHEN age < 18 THEN 1 WHEN age <= 24 THEN 2 WHEN age <= 34 THEN 3
                WHEN age <= 44 THEN 4 WHEN age <= 54 THEN 5 WHEN age <= 64 THEN 6 WHEN age <= 74 THEN 7
                ELSE 8 END AS BIGINT) AS age_group_sort,
           marital_status, gender, email_address,
           CASE WHEN strpos(email_address, '@') = 0 THEN NULL
                ELSE {_t("split_part(email_address, '@', 2)")} END AS email_domain,
           annual_income,
           CASE WHEN annual_income < 30000 THEN 'Low Income'
                WHEN annual_income BETWEEN 30000 AND 69999 THEN 'Middle Income'
                WHEN annual_income BETWEEN 70000 AND 119999 THEN 'Upper Middle Income'
                WHEN annual_income >= 120000 THEN 'High Income' ELSE 'Unknown' END AS income_tier,
           CAST(CASE WHEN annual_income < 30000 THEN 1 WHEN annual_income BETWEEN 30000 AND 69999 THEN 2
                WHEN annual_income BETWEEN 70000 AND 119999 THEN 3 WHEN annual_income >= 120000 THEN 4
                ELSE 99 END AS BIGINT) AS income_tier_sort,
           total_children, education_level, occupation, is_home_owner,
           CASE WHEN coalesce(annual_income >= 100000 OR (is_home_owner AND annual_income >= 70000), false)
                     THEN 'Premium'
                WHEN coalesce(annual_income >= 50000 OR (is_home_owner AND education_level IN
                     ('Bachelors', 'Graduate Degree')), false) THEN 'Standard'
                ELSE 'Basic' END AS customer_segment,
           CAST(CASE WHEN coalesce(annual_income >= 100000 OR (is_home_owner AND annual_income >= 70000), false)
                     THEN 1
                WHEN coalesce(annual_income >= 50000 OR (is_home_owner AND education_level IN
                     ('Bachelors', 'Graduate Degree')), false) THEN 2
                ELSE 3 END AS BIGINT) AS customer_segment_sort,
           {SCD}, CAST(year(timezone('UTC', valid_from)) AS BIGINT) AS _valid_year,
           CAST(month(timezone('UTC', valid_from)) AS BIGINT) AS _valid_month
    FROM (SELECT *, CAST(2023 - year(birth_date) AS BIGINT) AS age FROM snap_customers)
)"""

DIM_PRODUCTS_CTE = f"""
dim_products AS (
    SELECT {_vkey('product_key')} AS product_key, product_key AS source_product_key,
           product_subcategory_key, product_sku, product_name, model_name, product_description,
           {_t("split_part(model_name, '-', 1)")} AS product_brand,
           product_color, product_size, product_style, product_cost, product_price,
           product_margin, product_margin_pct,
           CASE upper(product_size) WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large'
                WHEN '0' THEN 'Universal' ELSE coalesce(product_size, 'Unknown') END AS product_size_desc,
           CAST(CASE upper(product_size) WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 WHEN '0' THEN 4
                ELSE 99 END AS BIGINT) AS product_size_sort,
           CASE product_style WHEN 'U' THEN 'Unisex' WHEN 'M' THEN 'Mens' WHEN 'W' THEN 'Womens'
                ELSE coalesce(product_style, 'Unknown') END AS product_style_desc,
           CASE WHEN product_price < 10 THEN 'Budget' WHEN product_price <= 50 THEN 'Standard'
                WHEN product_price > 50 THEN 'Premium' ELSE 'Unknown' END AS price_category,
           CAST(CASE WHEN product_price < 10 THEN 1 WHEN product_price <= 50 THEN 2
                WHEN product_price > 50 THEN 3 ELSE 99 END AS BIGINT) AS price_category_sort,
           {SCD}
    FROM snap_products
)"""

DIM_CATEGORIES_CTE = f"""
dim_product_categories AS (
    SELECT {_vkey('product_category_key')} AS product_category_key, product_category_key AS source_category_key,
           category_name,
           CASE lower(category_name) WHEN 'bikes' THEN 'Transportation' WHEN 'components' THEN 'Parts'
                WHEN 'clothing' THEN 'Apparel' WHEN 'accessories' THEN 'Add-ons' ELSE 'Other' END AS category_group,
           CAST(CASE lower(category_name) WHEN 'bikes' THEN 1 WHEN 'components' THEN 2 WHEN 'clothing' THEN 3
                WHEN 'accessories' THEN 4 ELSE 99 END AS BIGINT) AS category_group_sort,
           CASE WHEN lower(category_name) IN ('bikes', 'components') THEN 'Core Products'
                ELSE 'Supporting Products' END AS product_classification,
           {SCD}
    FROM snap_categories
)"""

DIM_SUBCATEGORIES_CTE = f"""
dim_product_subcategories AS (
    SELECT {_vkey('product_subcategory_key')} AS product_subcategory_key,
           product_subcategory_key AS source_product_subcategory_key, subcategory_name, product_category_key,
           CASE product_category_key WHEN 1 THEN 'Bike' WHEN 2 THEN 'Component' WHEN 3 THEN 'Clothing'
                WHEN 4 THEN 'Accessory' ELSE 'Unknown' END AS subcategory_type,
           CAST(CASE product_category_key WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 4 THEN 4
                ELSE 99 END AS BIGINT) AS subcategory_type_sort,
           {SCD}
    FROM snap_subcategories
)"""

DIM_TERRITORY_CTE = f"""
dim_territory AS (
    SELECT {_vkey('sales_territory_key')} AS territory_key, sales_territory_key AS source_territory_key,
           region, country, continent,
           CASE continent WHEN 'North America' THEN 'NA' WHEN 'South America' THEN 'SA' WHEN 'Europe' THEN 'EU'
                WHEN 'Asia' THEN 'AS' WHEN 'Africa' THEN 'AF' WHEN 'Oceania' THEN 'OC' ELSE 'Unknown' END
                AS continent_code,
           CASE WHEN region IN ('Northwest', 'Northeast', 'Central') THEN 'Core' ELSE 'Expansion' END
                AS territory_category,
           CASE WHEN country = 'United States' THEN 'Domestic' ELSE 'International' END AS market_type,
           CAST(CASE region WHEN 'Northwest' THEN 1 WHEN 'Northeast' THEN 2 WHEN 'Central' THEN 3 ELSE 99 END
                AS BIGINT) AS region_sort,
           country = 'United States' AS is_domestic,
           {SCD}
    FROM snap_territories
)"""


def _skey(*cols: str) -> str:
    parts = " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), '_dbt_utils_surrogate_key_null_')" for c in cols)
    return f"md5({parts})"


def _fact_sales_select(lines: str, price: str, cost: str, loaded: str) -> str:
    q = "l.order_quantity"
    lead = "CAST(l.order_date - l.stock_date AS BIGINT)"
    return f"""
    SELECT {_skey('l.order_date', 'l.order_number', 'l.order_line_item', 'l.product_key')} AS sale_key,
           l.order_date, l.stock_date, l.order_number, l.order_line_item, l.product_key, l.customer_key,
           l.territory_key, l.order_quantity,
           {_skey('l.product_key')} AS product_dim_key, {_skey('l.customer_key')} AS customer_dim_key,
           {_skey('l.territory_key')} AS territory_dim_key,
           {lead} AS lead_time_days,
           CASE WHEN {lead} <= 14 THEN 'Quick' WHEN {lead} <= 30 THEN 'Normal' ELSE 'Extended' END
                AS fulfillment_category,
           CAST(CASE WHEN {lead} <= 14 THEN 1 WHEN {lead} <= 30 THEN 2 ELSE 3 END AS BIGINT)
                AS fulfillment_category_sort,
           coalesce({price}, 0.0) AS product_price, coalesce({cost}, 0.0) AS product_cost,
           CASE WHEN {price} IS NULL THEN 0.0 ELSE round({q} * {price}, 2) END AS revenue,
           CASE WHEN {cost} IS NULL THEN 0.0 ELSE round({q} * {cost}, 2) END AS total_cost,
           CASE WHEN {price} IS NULL OR {cost} IS NULL THEN 0.0 ELSE round({q} * ({price} - {cost}), 2) END
                AS profit,
           CASE WHEN {price} IS NULL OR {cost} IS NULL OR {price} <= 0 THEN 0.0
                WHEN {q} = 0 THEN NULL
                ELSE round(({q} * ({price} - {cost})) / ({q} * {price}) * 100, 2) END AS transaction_margin_pct,
           {loaded} AS _loaded_at
    FROM {lines}"""


FACT_SALES_CTE = f"""
fact_sales AS ({_fact_sales_select(
    "stg_sales l LEFT JOIN (SELECT source_product_key, product_price, product_cost FROM dim_products "
    "WHERE _is_current) p ON p.source_product_key = l.product_key",
    "p.product_price", "p.product_cost", "l._extracted_at")}
)"""

FACT_RETURNS_CTE = f"""
fact_returns AS (
    SELECT {_skey('return_date', 'product_key', 'territory_key', 'return_quantity')} AS return_key,
           return_date, product_key, territory_key, return_quantity,
           {_skey('product_key')} AS product_dim_key, {_skey('territory_key')} AS territory_dim_key,
           _extracted_at
    FROM stg_returns
)"""

PRODUCT_CHAIN = [SNAP_PRODUCTS_CTE, DIM_PRODUCTS_CTE]
SALES_FACT_CHAIN = [STG_SALES_CTE, *PRODUCT_CHAIN, FACT_SALES_CTE]
CATEGORY_CHAIN = [SNAP_SUBCATEGORIES_CTE, DIM_SUBCATEGORIES_CTE, SNAP_CATEGORIES_CTE, DIM_CATEGORIES_CTE, """
product_category AS (
    SELECT p.source_product_key AS product_key, c.category_name
    FROM (SELECT * FROM dim_products WHERE _is_current) p
    LEFT JOIN (SELECT * FROM dim_product_subcategories WHERE _is_current) s
           ON s.source_product_subcategory_key = p.product_subcategory_key
    LEFT JOIN (SELECT * FROM dim_product_categories WHERE _is_current) c
           ON c.source_category_key = s.product_category_key
)"""]

STAGING_COLUMNS = ("order_date, stock_date, order_number, product_key, customer_key, territory_key, "
                   "order_line_item, order_quantity, _extracted_at")


# -- per-job queries ------------------------------------------------------------

LOAD_STG_SALES_SQL = _with(STG_SALES_CTE) + f"SELECT {STAGING_COLUMNS} FROM stg_sales"
LOAD_STG_RETURNS_SQL = _with(STG_RETURNS_CTE) + (
    "SELECT return_date, territory_key, product_key, return_quantity, _extracted_at FROM stg_returns")
LOAD_STG_CUSTOMERS_SQL = _with(STG_CUSTOMERS_CTE) + "SELECT * FROM stg_customers"
LOAD_STG_PRODUCTS_SQL = _with(STG_PRODUCTS_CTE) + "SELECT * FROM stg_products"
LOAD_STG_PRODUCT_CATEGORIES_SQL = _with(STG_CATEGORIES_CTE) + "SELECT * FROM stg_product_categories"
LOAD_STG_PRODUCT_SUBCATEGORIES_SQL = _with(STG_SUBCATEGORIES_CTE) + "SELECT * FROM stg_product_subcategories"
LOAD_STG_TERRITORIES_SQL = _with(STG_TERRITORIES_CTE) + "SELECT * FROM stg_territory"

REBUILD_STG_SALES_SQL = f"""
SELECT OrderDate AS order_date, StockDate AS stock_date, {_t('OrderNumber')} AS order_number,
       ProductKey AS product_key, CustomerKey AS customer_key, TerritoryKey AS territory_key,
       OrderLineItem AS order_line_item, OrderQuantity AS order_quantity,
       TIMESTAMPTZ '2023-01-10 00:00:00+00' AS _extracted_at
FROM sales_extract
WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND ProductKey IS NOT NULL"""

UPSERT_SALES_LINES_SQL = f"""
SELECT order_date, stock_date, order_number, product_key, customer_key, territory_key,
       order_line_item, order_quantity, _extracted_at
FROM (
    SELECT OrderDate AS order_date, StockDate AS stock_date, {_t('OrderNumber')} AS order_number,
           ProductKey AS product_key, CustomerKey AS customer_key, TerritoryKey AS territory_key,
           OrderLineItem AS order_line_item, OrderQuantity AS order_quantity, ExtractedAt AS _extracted_at,
           row_number() OVER (
               PARTITION BY OrderDate, {_t('OrderNumber')}, OrderLineItem, ProductKey
               ORDER BY ExtractedAt DESC, OrderQuantity DESC NULLS LAST, StockDate DESC NULLS LAST,
                        CustomerKey DESC NULLS LAST, TerritoryKey DESC NULLS LAST) AS rn
    FROM sales_extract
    WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND ProductKey IS NOT NULL
      AND OrderLineItem IS NOT NULL
) WHERE rn = 1"""

SALES_REJECTED_ROWS_SQL = """
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
       OrderQuantity, SourceFile, ExtractedAt,
       list_filter([CASE WHEN OrderDate IS NULL THEN 'OrderDate' END,
                    CASE WHEN OrderNumber IS NULL THEN 'OrderNumber' END,
                    CASE WHEN ProductKey IS NULL THEN 'ProductKey' END], lambda x: x IS NOT NULL) AS missing_columns
FROM sales_extract
WHERE OrderDate IS NULL OR OrderNumber IS NULL OR ProductKey IS NULL"""

LATE_SALES_ROWS_SQL = _with(STG_SALES_CTE) + """
SELECT s.OrderDate, s.StockDate, s.OrderNumber, s.ProductKey, s.CustomerKey, s.TerritoryKey,
       s.OrderLineItem, s.OrderQuantity, s.SourceFile, s.ExtractedAt, m.high_water,
       CAST(m.high_water - s.OrderDate AS BIGINT) AS days_late
FROM sales_complete s JOIN sales_marks m USING (ExtractedAt)
WHERE m.high_water IS NOT NULL AND s.OrderDate <= m.high_water"""

SALES_LOAD_RECONCILIATION_SQL = _with(STG_SALES_CTE) + """
SELECT SourceFile AS source_file, ExtractedAt AS extracted_at, count(*) AS rows_read,
       count(*) FILTER (WHERE OrderDate IS NULL OR OrderNumber IS NULL OR ProductKey IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND ProductKey IS NOT NULL
                          AND m.high_water IS NOT NULL AND OrderDate <= m.high_water) AS rows_late,
       count(*) - count(*) FILTER (WHERE OrderDate IS NULL OR OrderNumber IS NULL OR ProductKey IS NULL)
                - count(*) FILTER (WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL
                                     AND ProductKey IS NOT NULL AND m.high_water IS NOT NULL
                                     AND OrderDate <= m.high_water) AS rows_loaded
FROM sales_extract LEFT JOIN sales_marks m USING (ExtractedAt)
GROUP BY SourceFile, ExtractedAt"""

DUPLICATE_SALES_LINES_SQL = _with(STG_SALES_CTE) + """
SELECT order_date, order_number, order_line_item, product_key, sum(n) AS row_count,
       count(*) AS distinct_versions
FROM (SELECT order_date, order_number, order_line_item, product_key, stock_date, customer_key,
             territory_key, order_quantity, count(*) AS n
      FROM stg_sales GROUP BY ALL)
GROUP BY order_date, order_number, order_line_item, product_key
HAVING sum(n) > 1"""

CHECK_NOT_NULL_STG_TERRITORY_SQL = _with(STG_SALES_CTE) + (
    f"SELECT {STAGING_COLUMNS} FROM stg_sales WHERE territory_key IS NULL")

CHECK_ROWCOUNT_INCREMENTAL_VS_FULL_SQL = _with(STG_SALES_CTE) + """
SELECT * FROM (
    SELECT (SELECT count(*) FROM stg_sales) AS incremental_rows,
           (SELECT count(*) FROM sales_complete) AS full_rows,
           (SELECT count(*) FROM sales_complete) - (SELECT count(*) FROM stg_sales) AS difference
) WHERE difference <> 0"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with(STG_SALES_CTE) + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT order_number) AS orders
FROM stg_sales GROUP BY 1"""

RETURNS_VS_SALES_BY_TERRITORY_SQL = _with(STG_SALES_CTE, STG_RETURNS_CTE) + """
SELECT coalesce(s.territory_key, r.territory_key) AS territory_key, coalesce(s.month, r.month) AS month,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold_quantity, CAST(coalesce(r.ret, 0) AS BIGINT) AS returned_quantity
FROM (SELECT territory_key, date_trunc('month', order_date)::DATE AS month, sum(order_quantity) AS sold
      FROM stg_sales GROUP BY 1, 2) s
FULL JOIN (SELECT territory_key, date_trunc('month', return_date)::DATE AS month, sum(return_quantity) AS ret
           FROM stg_returns GROUP BY 1, 2) r
  ON s.territory_key IS NOT DISTINCT FROM r.territory_key AND s.month = r.month"""

FACT_RETURNS_SQL = _with(STG_RETURNS_CTE, FACT_RETURNS_CTE) + "SELECT * FROM fact_returns"

AGG_RETURNS_SQL = _with(STG_RETURNS_CTE, FACT_RETURNS_CTE) + """
SELECT count(return_date) AS total_return_count,
       CAST(sum(return_quantity) AS BIGINT) AS total_return_quantity,
       CASE WHEN count(return_date) = 0 THEN 0.0
            ELSE sum(return_quantity) / count(return_date) END AS avg_quantity_per_return,
       count(DISTINCT territory_key) AS territory_return_count,
       count(DISTINCT product_key) AS product_return_count
FROM fact_returns"""

SNAPSHOT_CUSTOMERS_SQL = _with(SNAP_CUSTOMERS_CTE) + "SELECT * FROM snap_customers"
SNAPSHOT_PRODUCTS_SQL = _with(SNAP_PRODUCTS_CTE) + "SELECT * FROM snap_products"
SNAPSHOT_PRODUCT_CATEGORIES_SQL = _with(SNAP_CATEGORIES_CTE) + "SELECT * FROM snap_categories"
SNAPSHOT_PRODUCT_SUBCATEGORIES_SQL = _with(SNAP_SUBCATEGORIES_CTE) + "SELECT * FROM snap_subcategories"
SNAPSHOT_TERRITORIES_SQL = _with(SNAP_TERRITORIES_CTE) + "SELECT * FROM snap_territories"

DIM_CUSTOMERS_SQL = _with(SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE) + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = _with(*PRODUCT_CHAIN) + "SELECT * FROM dim_products"
DIM_PRODUCT_CATEGORIES_SQL = _with(SNAP_CATEGORIES_CTE, DIM_CATEGORIES_CTE) + "SELECT * FROM dim_product_categories"
DIM_PRODUCT_SUBCATEGORIES_SQL = _with(SNAP_SUBCATEGORIES_CTE, DIM_SUBCATEGORIES_CTE) + (
    "SELECT * FROM dim_product_subcategories")
DIM_TERRITORY_SQL = _with(SNAP_TERRITORIES_CTE, DIM_TERRITORY_CTE) + "SELECT * FROM dim_territory"

CUSTOMERS_AS_OF_SQL = _with(SNAP_CUSTOMERS_CTE) + """
SELECT * FROM snap_customers
WHERE valid_from <= TIMESTAMPTZ '2022-12-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2022-12-15 00:00:00+00' < valid_to)"""

CUSTOMER_CHANGE_LOG_SQL = _with(SNAP_CUSTOMERS_CTE) + "SELECT customer_key, valid_from, valid_to, " + \
    "lag(valid_to) OVER w AS previous_valid_to, list_filter([" + ", ".join(
        f"CASE WHEN lag(valid_from) OVER w IS NOT NULL AND {c} IS DISTINCT FROM lag({c}) OVER w "
        f"THEN '{c}' END" for c in CUSTOMER_VALUES) + \
    "], lambda x: x IS NOT NULL) AS changed_columns FROM snap_customers " + \
    "WINDOW w AS (PARTITION BY customer_key ORDER BY valid_from)"

PRODUCT_PRICE_HISTORY_SQL = _with(SNAP_PRODUCTS_CTE) + """
SELECT product_key, valid_from, valid_to, product_price, product_cost, previous_price,
       CASE WHEN previous_price = 0 THEN NULL
            ELSE (product_price - previous_price) / previous_price * 100 END AS price_change_pct
FROM (SELECT *, lag(product_price) OVER (PARTITION BY product_key ORDER BY valid_from) AS previous_price
      FROM snap_products)"""

FACT_SALES_SQL = _with(*SALES_FACT_CHAIN) + "SELECT * FROM fact_sales"
WAREHOUSE_BUILD_SQL = FACT_SALES_SQL
DIM_PRODUCTS_REFRESH_SQL = DIM_PRODUCTS_SQL
STREAM_STG_SALES_SQL = LOAD_STG_SALES_SQL
STREAM_STG_RETURNS_SQL = LOAD_STG_RETURNS_SQL

FACT_SALES_INCREMENTAL_SQL = _with(STG_SALES_CTE, *PRODUCT_CHAIN, f"""
fact_sales_incremental AS ({_fact_sales_select(
    "stg_sales l LEFT JOIN dim_products p ON p.source_product_key = l.product_key "
    "AND p._valid_from <= l._extracted_at AND (p._valid_to IS NULL OR l._extracted_at < p._valid_to)",
    "p.product_price", "p.product_cost", "l._extracted_at")}
)""") + "SELECT * FROM fact_sales_incremental"

AGG_SALES_SQL = _with(*SALES_FACT_CHAIN) + """
SELECT count(DISTINCT order_number) AS total_orders, sum(order_quantity) AS total_order_quantity,
       avg(order_quantity) AS avg_order_quantity, avg(lead_time_days) AS avg_lead_time_days,
       max(lead_time_days) AS max_lead_time_days, min(lead_time_days) AS min_lead_time_days,
       count(*) FILTER (WHERE fulfillment_category = 'Quick') AS quick_fulfillment_count,
       count(*) FILTER (WHERE fulfillment_category = 'Normal') AS normal_fulfillment_count,
       count(*) FILTER (WHERE fulfillment_category = 'Extended') AS extended_fulfillment_count,
       count(*) FILTER (WHERE fulfillment_category = 'Quick') / nullif(count(*), 0) * 100
           AS quick_fulfillment_percentage,
       count(*) FILTER (WHERE fulfillment_category = 'Normal') / nullif(count(*), 0) * 100
           AS normal_fulfillment_percentage,
       count(*) FILTER (WHERE fulfillment_category = 'Extended') / nullif(count(*), 0) * 100
           AS extended_fulfillment_percentage
FROM fact_sales"""

AGG_CUSTOMERS_SQL = _with(SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE) + """
SELECT count(*) AS total_customers, avg(annual_income) AS avg_annual_income
FROM dim_customers WHERE _is_current"""

AGG_PRODUCTS_SQL = _with(*PRODUCT_CHAIN) + """
SELECT count(DISTINCT product_key) AS count_products, count(DISTINCT product_brand) AS count_brands,
       count(DISTINCT product_color) AS count_colors, avg(product_price) AS avg_product_price,
       min(product_price) AS min_product_price, max(product_price) AS max_product_price,
       avg(product_margin) AS avg_product_margin, avg(product_margin_pct) AS avg_margin_percentage,
       count(*) FILTER (WHERE product_margin_pct < 20) AS count_low_margin_products
FROM dim_products WHERE _is_current"""

AGG_TERRITORIES_SQL = _with(SNAP_TERRITORIES_CTE, DIM_TERRITORY_CTE) + """
SELECT count(DISTINCT region) AS unique_regions_count, count(DISTINCT country) AS unique_countries_count,
       count(DISTINCT continent) AS unique_continents_count
FROM dim_territory WHERE _is_current"""

CHECK_UNIQUE_SALE_KEY_SQL = _with(*SALES_FACT_CHAIN) + """
SELECT sale_key, count(*) AS n FROM fact_sales WHERE sale_key IS NOT NULL GROUP BY sale_key HAVING count(*) > 1"""

REVENUE_BY_FISCAL_MONTH_CATEGORY_SQL = _with(*SALES_FACT_CHAIN, *CATEGORY_CHAIN) + """
SELECT CAST(year(f.order_date) - CASE WHEN month(f.order_date) >= 4 THEN 0 ELSE 1 END AS BIGINT) AS fiscal_year,
       CAST(CASE WHEN month(f.order_date) >= 4 THEN month(f.order_date) - 3 ELSE month(f.order_date) + 9 END
            AS BIGINT) AS fiscal_month,
       pc.category_name, sum(f.revenue) AS revenue, sum(f.profit) AS profit, sum(f.order_quantity) AS quantity,
       count(DISTINCT f.order_number) AS orders, count(*) AS lines
FROM fact_sales f LEFT JOIN product_category pc ON pc.product_key = f.product_key
GROUP BY 1, 2, 3"""

SALES_BY_TERRITORY_YEAR_SQL = _with(*SALES_FACT_CHAIN, SNAP_TERRITORIES_CTE, DIM_TERRITORY_CTE) + """
SELECT CAST(year(f.order_date) AS BIGINT) AS order_year, f.territory_key, t.region, t.market_type,
       sum(f.revenue) AS revenue, count(DISTINCT f.order_number) AS orders, sum(f.order_quantity) AS quantity
FROM fact_sales f
LEFT JOIN (SELECT * FROM dim_territory WHERE _is_current) t ON t.source_territory_key = f.territory_key
GROUP BY 1, 2, 3, 4"""

CUSTOMER_SEGMENT_SALES_SQL = _with(*SALES_FACT_CHAIN, SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE) + """
SELECT c.customer_segment, c.income_tier, count(DISTINCT f.customer_key) AS customers,
       count(DISTINCT f.order_number) AS orders, sum(f.revenue) AS revenue, count(*) AS lines
FROM fact_sales f
LEFT JOIN (SELECT * FROM dim_customers WHERE _is_current) c ON c.source_customer_key = f.customer_key
GROUP BY 1, 2"""

RETURN_RATE_BY_PRODUCT_SQL = _with(*SALES_FACT_CHAIN, STG_RETURNS_CTE, FACT_RETURNS_CTE) + """
SELECT coalesce(s.product_key, r.product_key) AS product_key,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold_quantity, CAST(coalesce(r.ret, 0) AS BIGINT) AS returned_quantity,
       CASE WHEN coalesce(s.sold, 0) = 0 THEN NULL ELSE coalesce(r.ret, 0) / s.sold END AS return_rate
FROM (SELECT product_key, sum(order_quantity) AS sold FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1) s
FULL JOIN (SELECT product_key, sum(return_quantity) AS ret FROM fact_returns WHERE product_key IS NOT NULL
           GROUP BY 1) r ON s.product_key = r.product_key"""

FULFILLMENT_BY_MONTH_SQL = _with(*SALES_FACT_CHAIN) + """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE fulfillment_category = 'Quick') AS quick_lines,
       count(*) FILTER (WHERE fulfillment_category = 'Normal') AS normal_lines,
       count(*) FILTER (WHERE fulfillment_category = 'Extended') AS extended_lines,
       avg(lead_time_days) AS avg_lead_time_days, max(lead_time_days) AS max_lead_time_days
FROM fact_sales GROUP BY 1"""

DAILY_SALES_CALENDAR_SQL = _with(*SALES_FACT_CHAIN) + """
SELECT d.calendar_date, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, coalesce(s.revenue, 0.0) AS revenue,
       dayofweek(d.calendar_date) IN (0, 6) AS is_weekend,
       (month(d.calendar_date), day(d.calendar_date)) IN ((1, 1), (7, 4), (12, 25)) AS is_holiday,
       CAST(year(d.calendar_date) - CASE WHEN month(d.calendar_date) >= 4 THEN 0 ELSE 1 END AS BIGINT)
           AS fiscal_year
FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
             AS calendar_date FROM fact_sales) d
LEFT JOIN (SELECT order_date, count(*) AS lines, sum(revenue) AS revenue FROM fact_sales
           WHERE order_date IS NOT NULL GROUP BY 1) s ON s.order_date = d.calendar_date"""

TOP_PRODUCTS_BY_CATEGORY_SQL = _with(*SALES_FACT_CHAIN, *CATEGORY_CHAIN) + """
SELECT category_name, rank_in_category, product_key, revenue FROM (
    SELECT pc.category_name, r.product_key, r.revenue,
           CAST(row_number() OVER (PARTITION BY pc.category_name ORDER BY r.revenue DESC, r.product_key)
                AS BIGINT) AS rank_in_category
    FROM (SELECT product_key, sum(revenue) AS revenue FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1) r
    LEFT JOIN product_category pc ON pc.product_key = r.product_key
) WHERE rank_in_category <= 5"""

CUSTOMER_ORDER_SUMMARY_SQL = _with(*SALES_FACT_CHAIN) + """
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_number) AS orders, count(*) AS lines, sum(revenue) AS revenue
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key"""

CUSTOMER_PROFILE_MIX_SQL = _with(SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE) + """
SELECT age_group, income_tier, customer_segment, count(*) AS customers
FROM dim_customers WHERE _is_current GROUP BY 1, 2, 3"""

ORPHAN_FACT_KEYS_SQL = _with(*SALES_FACT_CHAIN, SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE, SNAP_TERRITORIES_CTE,
                             DIM_TERRITORY_CTE) + """
SELECT key_type, key_value, count(*) AS line_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM (
    SELECT 'product' AS key_type, product_key AS key_value, order_date FROM fact_sales
    WHERE product_key IS NULL OR product_key NOT IN
          (SELECT source_product_key FROM dim_products WHERE _is_current AND source_product_key IS NOT NULL)
    UNION ALL
    SELECT 'customer', customer_key, order_date FROM fact_sales
    WHERE customer_key IS NULL OR customer_key NOT IN
          (SELECT source_customer_key FROM dim_customers WHERE _is_current AND source_customer_key IS NOT NULL)
    UNION ALL
    SELECT 'territory', territory_key, order_date FROM fact_sales
    WHERE territory_key IS NULL OR territory_key NOT IN
          (SELECT source_territory_key FROM dim_territory WHERE _is_current AND source_territory_key IS NOT NULL)
) GROUP BY 1, 2"""

WAREHOUSE_TEST_SQL = _with(*SALES_FACT_CHAIN, STG_RETURNS_CTE, FACT_RETURNS_CTE, SNAP_TERRITORIES_CTE,
                           DIM_TERRITORY_CTE) + """,
calendar AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE)
             AS calendar_date),
checks AS (
    SELECT 'unique' AS check_name, 'dim_products' AS table_name, 'product_key' AS column_name,
           (SELECT count(*) FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null', 'dim_products', 'product_key',
           (SELECT count(*) FROM dim_products WHERE product_key IS NULL)
    UNION ALL SELECT 'unique', 'dim_territory', 'territory_key',
           (SELECT count(*) FROM (SELECT territory_key FROM dim_territory WHERE territory_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'dim_territory', 'territory_key',
           (SELECT count(*) FROM dim_territory WHERE territory_key IS NULL)
    UNION ALL SELECT 'unique', 'dim_dates', 'calendar_date', 0
    UNION ALL SELECT 'not_null', 'dim_dates', 'calendar_date', 0
    UNION ALL SELECT 'equal_rowcount', 'dim_dates', NULL, 0
    UNION ALL SELECT 'unique', 'fact_returns', 'return_key',
           (SELECT count(*) FROM (SELECT return_key FROM fact_returns WHERE return_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'fact_returns', 'return_key',
           (SELECT count(*) FROM fact_returns WHERE return_key IS NULL)
    UNION ALL SELECT 'not_null', 'fact_returns', 'return_date',
           (SELECT count(*) FROM fact_returns WHERE return_date IS NULL)
    UNION ALL SELECT 'unique', 'fact_sales', 'sale_key',
           (SELECT count(*) FROM (SELECT sale_key FROM fact_sales WHERE sale_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'fact_sales', 'sale_key',
           (SELECT count(*) FROM fact_sales WHERE sale_key IS NULL)
)
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks"""

STREAM_JOB_USAGE_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', creation_time)) AS window_start, user_email, count(*) AS job_count,
       CAST(sum(total_bytes_processed) AS BIGINT) AS bytes_processed, CAST(sum(total_slot_ms) AS BIGINT) AS slot_ms
FROM job_history GROUP BY 1, 2"""

TABLE_METRICS_SQL = """
SELECT table_schema || '.' || table_name AS table_path, sum(total_logical_bytes) / power(1024, 3) AS total_gb,
       max(creation_time) AS created_at
FROM table_storage GROUP BY 1 ORDER BY total_gb DESC NULLS LAST"""

USER_METRICS_SQL = """
SELECT user_email, count(*) AS job_count, sum(total_bytes_processed) / power(1024, 4) AS total_tb_processed,
       sum(total_slot_ms) / 3600000.0 AS total_slot_hours
FROM job_history
WHERE creation_time > TIMESTAMPTZ '2023-01-10 00:00:00+00' - INTERVAL 7 DAY
GROUP BY user_email ORDER BY total_slot_hours DESC NULLS LAST"""

TABLE_PROFILE_CTE = """
table_profile AS (
    SELECT t.table_name, CAST(coalesce(t.row_count, 0) AS BIGINT) AS row_count,
           CAST(coalesce(c.column_count, 0) AS BIGINT) AS column_count,
           CAST(coalesce(c.large_column_count, 0) AS BIGINT) AS large_column_count
    FROM (SELECT table_name, max(total_rows) AS row_count FROM table_storage
          WHERE project_id = 'retail-dw-prod' GROUP BY 1) t
    LEFT JOIN (SELECT table_name, count(*) AS column_count,
                      count(*) FILTER (WHERE data_type IN ('ARRAY', 'STRUCT', 'JSON', 'STRING')
                                         AND (character_maximum_length IS NULL
                                              OR character_maximum_length > 1000)) AS large_column_count
               FROM catalog_columns GROUP BY 1) c ON c.table_name = t.table_name
)"""

TABLE_PROFILE_SQL = _with(TABLE_PROFILE_CTE) + "SELECT * FROM table_profile"

LATEST_RECOMMENDATION_CTE = """
latest_recommendation AS (
    SELECT table_name, recommended_materialization, last_updated, row_count, column_count FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY last_updated DESC NULLS LAST,
                                     recommended_materialization ASC NULLS LAST, row_count DESC NULLS LAST,
                                     column_count DESC NULLS LAST) AS rn
        FROM metrics_history
    ) WHERE rn = 1
)"""

LATEST_RECOMMENDATION_SQL = _with(LATEST_RECOMMENDATION_CTE) + "SELECT * FROM latest_recommendation"

EDGES_CTE = """
edges AS (SELECT DISTINCT model, source_model FROM lineage_edges WHERE model <> source_model)"""

UPSTREAM_PROFILE_CTE = """
upstream_profile AS (
    SELECT e.model, avg(l.row_count) AS avg_source_rows, max(l.row_count) AS max_source_rows,
           avg(l.column_count) AS avg_source_cols, count(*) AS source_count
    FROM edges e JOIN latest_recommendation l ON l.table_name = e.source_model
    GROUP BY e.model
)"""

UPSTREAM_PROFILE_SQL = _with(LATEST_RECOMMENDATION_CTE, EDGES_CTE, UPSTREAM_PROFILE_CTE) + (
    "SELECT * FROM upstream_profile")

MATERIALIZATION_ADVICE_SQL = _with(LATEST_RECOMMENDATION_CTE, EDGES_CTE, UPSTREAM_PROFILE_CTE) + """
SELECT m.model,
       CASE WHEN l.table_name IS NOT NULL THEN l.recommended_materialization
            WHEN u.source_count = 1 THEN CASE WHEN u.max_source_rows < 100000 AND u.avg_source_cols <= 20 THEN 'view'
                                              WHEN u.max_source_rows < 10000000 THEN 'table' ELSE 'incremental' END
            WHEN u.source_count > 1 THEN CASE WHEN u.max_source_rows < 10000 THEN 'table' ELSE 'incremental' END
            ELSE 'table' END AS advice,
       CASE WHEN l.table_name IS NOT NULL THEN 'recorded' WHEN u.source_count = 1 THEN 'single_source'
            WHEN u.source_count > 1 THEN 'joined_sources' ELSE 'default' END AS basis
FROM (SELECT model FROM lineage_edges UNION SELECT source_model FROM lineage_edges
      UNION SELECT table_name FROM metrics_history) m
LEFT JOIN latest_recommendation l ON l.table_name = m.model
LEFT JOIN upstream_profile u ON u.model = m.model
WHERE m.model IS NOT NULL"""

TABLE_OR_VIEW_ADVICE_SQL = _with(TABLE_PROFILE_CTE, EDGES_CTE) + """,
inputs AS (
    SELECT e.model, max(p.row_count) AS max_rows, round(avg(p.column_count)) AS avg_cols
    FROM edges e JOIN table_profile p ON p.table_name = e.source_model GROUP BY e.model
)
SELECT m.model,
       CASE WHEN p.table_name IS NOT NULL THEN
                CASE WHEN p.row_count < 100000 AND p.column_count <= 20 AND p.large_column_count = 0
                     THEN 'view' ELSE 'table' END
            WHEN i.model IS NOT NULL THEN
                CASE WHEN i.max_rows < 100000 AND i.avg_cols <= 20 THEN 'view' ELSE 'table' END
            ELSE 'table' END AS advice,
       CASE WHEN p.table_name IS NOT NULL THEN 'table_exists' WHEN i.model IS NOT NULL THEN 'sources'
            ELSE 'default' END AS basis
FROM (SELECT model FROM lineage_edges UNION SELECT source_model FROM lineage_edges
      UNION SELECT table_name FROM table_storage WHERE project_id = 'retail-dw-prod') m
LEFT JOIN table_profile p ON p.table_name = m.model
LEFT JOIN inputs i ON i.model = m.model
WHERE m.model IS NOT NULL"""

ANCESTORS_CTE = """
ancestors AS (
    SELECT model, ancestor, min(depth) AS depth FROM (
        WITH RECURSIVE walk(model, ancestor, depth) AS (
            SELECT model, source_model, 1 FROM edges
            UNION
            SELECT w.model, e.source_model, w.depth + 1
            FROM walk w JOIN edges e ON e.model = w.ancestor
            WHERE w.depth < (SELECT count(*) FROM edges) AND e.source_model <> w.model
        )
        SELECT * FROM walk
    ) GROUP BY model, ancestor
)"""

LINEAGE_ANCESTORS_SQL = _with(EDGES_CTE, ANCESTORS_CTE) + (
    "SELECT model, ancestor, CAST(depth AS BIGINT) AS depth FROM ancestors")

DOWNSTREAM_IMPACT_SQL = _with(EDGES_CTE, ANCESTORS_CTE) + """
SELECT m.model, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_dependents,
       CAST(coalesce(t.n, 0) AS BIGINT) AS total_dependents, CAST(t.max_depth AS BIGINT) AS max_distance
FROM (SELECT model FROM edges UNION SELECT source_model FROM edges) m
LEFT JOIN (SELECT source_model AS model, count(DISTINCT model) AS n FROM edges GROUP BY 1) d USING (model)
LEFT JOIN (SELECT ancestor AS model, count(DISTINCT model) AS n, max(depth) AS max_depth
           FROM ancestors GROUP BY 1) t USING (model)"""

MODEL_BUILD_LAYERS_SQL = _with(EDGES_CTE, ANCESTORS_CTE) + """,
models AS (SELECT model FROM edges UNION SELECT source_model FROM edges),
cyclic AS (SELECT DISTINCT a.model FROM ancestors a JOIN ancestors b
           ON a.model = b.ancestor AND a.ancestor = b.model),
blocked AS (SELECT model FROM cyclic
            UNION SELECT a.model FROM ancestors a JOIN cyclic c ON a.ancestor = c.model),
longest AS (
    SELECT model, max(depth) AS layer FROM (
        WITH RECURSIVE chain(model, depth) AS (
            SELECT model, 0 FROM models WHERE model NOT IN (SELECT model FROM edges)
            UNION
            SELECT e.model, c.depth + 1 FROM chain c JOIN edges e ON e.source_model = c.model
            WHERE e.model NOT IN (SELECT model FROM blocked)
        )
        SELECT * FROM chain
    ) GROUP BY model
)
SELECT m.model, CASE WHEN m.model IN (SELECT model FROM blocked) THEN NULL ELSE CAST(l.layer AS BIGINT) END
           AS layer,
       CAST((SELECT count(*) FROM edges e WHERE e.model = m.model) AS BIGINT) AS input_count
FROM models m LEFT JOIN longest l USING (model)"""

DIM_DATES_SQL = """
SELECT d AS calendar_date, CAST(year(d) AS BIGINT) AS calendar_year, CAST(month(d) AS BIGINT) AS calendar_month,
       CAST(day(d) AS BIGINT) AS calendar_day, strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_name_short,
       CAST(quarter(d) AS BIGINT) AS calendar_quarter, 'Q' || quarter(d) AS quarter_name,
       CAST(strftime(d, '%U') AS BIGINT) AS calendar_week, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_name_short, CAST(isodow(d) AS BIGINT) AS day_of_week_iso,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month, last_day(d) AS last_day_of_month,
       CAST(day(last_day(d)) AS BIGINT) AS days_in_month,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS last_day_of_quarter,
       make_date(year(d), 1, 1) AS first_day_of_year, make_date(year(d), 12, 31) AS last_day_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend, (month(d), day(d)) IN ((1, 1), (7, 4), (12, 25)) AS is_holiday,
       last_day(d) = d AS is_last_day_of_month, CAST(isodow(d) AS BIGINT) AS day_name_sort,
       CAST(month(d) AS BIGINT) AS month_sort, CAST(quarter(d) AS BIGINT) AS quarter_sort,
       CAST(year(d) - CASE WHEN month(d) >= 4 THEN 0 ELSE 1 END AS BIGINT) AS fiscal_year,
       CAST(CASE WHEN month(d) >= 4 THEN month(d) - 3 ELSE month(d) + 9 END AS BIGINT) AS fiscal_month,
       CAST(ceil((CASE WHEN month(d) >= 4 THEN month(d) - 3 ELSE month(d) + 9 END) / 3) AS BIGINT) AS fiscal_quarter
FROM (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS d)"""


def _conflicts(extract: str, cols: str, key: str) -> str:
    return f"""
    SELECT '{extract}' AS lookup, {key} AS key, run AS extracted_at, CAST(sum(n) AS BIGINT) AS rows,
           count(*) AS distinct_rows
    FROM (SELECT *, count(*) AS n FROM (SELECT {cols}, ExtractedAt AS run FROM {extract}) GROUP BY ALL)
    WHERE {key} IS NOT NULL
    GROUP BY {key}, run HAVING count(*) > 1"""


LOOKUP_CONFLICTS_SQL = " UNION ALL ".join([
    _conflicts("customer_lookup", CUSTOMER_COLS, "customer_key"),
    _conflicts("product_lookup", PRODUCT_COLS, "product_key"),
    _conflicts("product_category_lookup", CATEGORY_COLS, "product_category_key"),
    _conflicts("product_subcategory_lookup", SUBCATEGORY_COLS, "product_subcategory_key"),
    _conflicts("territory_lookup", TERRITORY_COLS, "sales_territory_key"),
])

STG_SALES_LOOKBACK_SQL = f"""
WITH complete AS (
    SELECT * FROM sales_extract
    WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND ProductKey IS NOT NULL AND OrderLineItem IS NOT NULL
),
marks AS (
    SELECT ExtractedAt, max(newest) OVER (ORDER BY ExtractedAt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM (SELECT ExtractedAt, max(OrderDate) AS newest FROM complete GROUP BY ExtractedAt)
)
SELECT OrderDate AS order_date, StockDate AS stock_date, {_t('OrderNumber')} AS order_number, ProductKey AS product_key,
       CustomerKey AS customer_key, TerritoryKey AS territory_key, OrderLineItem AS order_line_item,
       OrderQuantity AS order_quantity, ExtractedAt AS _extracted_at
FROM complete JOIN marks USING (ExtractedAt)
WHERE held IS NULL OR OrderDate > held - 186
QUALIFY row_number() OVER (
    PARTITION BY OrderDate, {_t('OrderNumber')}, OrderLineItem, ProductKey
    ORDER BY ExtractedAt DESC, OrderQuantity DESC NULLS LAST, StockDate DESC NULLS LAST,
             CustomerKey DESC NULLS LAST, TerritoryKey DESC NULLS LAST) = 1"""

DIM_CUSTOMERS_REFRESH_SQL = DIM_CUSTOMERS_SQL

CUSTOMER_COHORT_RETENTION_SQL = _with(STG_SALES_CTE, """
firsts AS (
    SELECT customer_key, date_trunc('month', min(order_date)) AS cohort
    FROM stg_sales WHERE customer_key IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)""") + """
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, order_date) AS months_since, n AS cohort_size,
       count(DISTINCT customer_key) AS active_customers, count(DISTINCT customer_key) / n AS retention_rate
FROM stg_sales JOIN firsts USING (customer_key) JOIN sizes USING (cohort)
GROUP BY cohort, 2, n"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(STG_SALES_CTE, """
held AS (SELECT DISTINCT order_number, product_key FROM stg_sales),
single AS (SELECT product_key, count(*) AS n FROM held GROUP BY 1)""") + """
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together,
       x.n AS orders_a, y.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM held) / (x.n * y.n) AS lift
FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_key < b.product_key
JOIN single x ON x.product_key = a.product_key JOIN single y ON y.product_key = b.product_key
GROUP BY 1, 2, 4, 5"""

FACT_RETURNS_BY_PRODUCT_MONTH_SQL = _with(f"lines AS ({UPSERT_SALES_LINES_SQL})", *PRODUCT_CHAIN, *CATEGORY_CHAIN, f"""
returned AS (SELECT DISTINCT * FROM return_lines_extract),
owned AS (
    SELECT coalesce(r.ReturnQuantity, 0) AS quantity, l.order_date, l.product_key
    FROM returned r LEFT JOIN (
        SELECT * FROM lines QUALIFY row_number() OVER (
            PARTITION BY order_number, order_line_item ORDER BY order_date, product_key) = 1
    ) l ON l.order_number = {_t('r.OrderNumber')} AND l.order_line_item = r.OrderLineItem
),
moved AS (
    SELECT product_key, order_date, coalesce(order_quantity, 0) AS sold, 0 AS returned FROM lines
    UNION ALL SELECT product_key, order_date, 0, quantity FROM owned
)""") + """
SELECT category_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sold) AS BIGINT) AS sold_quantity, CAST(sum(returned) AS BIGINT) AS returned_quantity,
       CASE WHEN sum(sold) <> 0 THEN sum(returned) / sum(sold) END AS return_rate
FROM moved LEFT JOIN product_category USING (product_key)
GROUP BY 1, 2"""


def _as_ordered(alias: str, dim: str, source_key: str, key: str) -> str:
    """Join of a fact line to the last version before its day ended, else to the first."""
    held = f"{dim}.{source_key} = {key}"
    before = f"{dim}._valid_from < timezone('UTC', CAST(order_date + 1 AS TIMESTAMP))"
    return (f"LEFT JOIN LATERAL (SELECT * FROM {dim} WHERE {held} ORDER BY {before} DESC, "
            f"CASE WHEN {before} THEN -epoch_us(_valid_from) ELSE epoch_us(_valid_from) END LIMIT 1) {alias} ON true")


SALES_WIDE_TABLE_SQL = _with(*SALES_FACT_CHAIN, *CATEGORY_CHAIN[:-1], SNAP_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE,
                             SNAP_TERRITORIES_CTE, DIM_TERRITORY_CTE) + f"""
SELECT sale_key, order_date, year(order_date) - CAST(month(order_date) < 4 AS INT) AS fiscal_year,
       (month(order_date) + 8) % 12 + 1 AS fiscal_month, order_number, order_line_item,
       p.product_key AS product_version_key, p.product_name, p.product_brand, s.subcategory_name, c.category_name,
       u.customer_key AS customer_version_key, u.customer_segment, u.income_tier,
       t.territory_key AS territory_version_key, t.region, t.country, order_quantity, revenue, profit
FROM fact_sales f
{_as_ordered('p', 'dim_products', 'source_product_key', 'f.product_key')}
{_as_ordered('s', 'dim_product_subcategories', 'source_product_subcategory_key', 'p.product_subcategory_key')}
{_as_ordered('c', 'dim_product_categories', 'source_category_key', 's.product_category_key')}
{_as_ordered('u', 'dim_customers', 'source_customer_key', 'f.customer_key')}
{_as_ordered('t', 'dim_territory', 'source_territory_key', 'f.territory_key')}"""

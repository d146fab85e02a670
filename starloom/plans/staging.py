"""Staging: raw extracts typed, trimmed and renamed, loaded run by run.

Each extract holds batches told apart by ``ExtractedAt``; a batch is one run
whose run time is its ``ExtractedAt``.  Three load rules exist:

* lookups admit only keys not loaded before (customers, products, product
  categories and subcategories, territories);
* order lines and returns keep rows strictly after the high-water date held
  before the run, after dropping rows missing a required column;
* a full refresh replaces sales staging with every complete row.

``stg_*`` functions give the table after all runs in one pass; ``load_*``
functions maintain the written table in a :class:`TableStore`, applying only
the runs after the last one logged, so a stopped load resumes where it
stopped and rerunning an applied run adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import round_half_away, safe_divide
from starloom.functions.text import trim_ws
from starloom.operators.incremental import (
    batch_high_water,
    batch_maxima,
    first_seen_replay,
    require_columns,
    require_convertible,
    rows_after_marks,
    strict_high_water_replay,
)
from starloom.sources.store import TableStore

BATCH = "ExtractedAt"
LOADED = "_extracted_at"


def _typed(raw_name: str, dtype: str) -> Column:
    return F.col(raw_name).cast(dtype)


def _trimmed(raw_name: str) -> Column:
    return trim_ws(F.col(raw_name).cast("string"))


def customer_columns() -> list[Column]:
    return [
        _typed("CustomerKey", "bigint").alias("customer_key"),
        _trimmed("Prefix").alias("prefix"),
        _trimmed("FirstName").alias("first_name"),
        _trimmed("LastName").alias("last_name"),
        _typed("BirthDate", "date").alias("birth_date"),
        _trimmed("MaritalStatus").alias("marital_status"),
        _trimmed("Gender").alias("gender"),
        _trimmed("EmailAddress").alias("email_address"),
        _typed("AnnualIncome", "double").alias("annual_income"),
        _typed("TotalChildren", "bigint").alias("total_children"),
        _trimmed("EducationLevel").alias("education_level"),
        _trimmed("Occupation").alias("occupation"),
        # Untrimmed on purpose: ' Y' is not a home owner.
        F.coalesce(F.upper(F.col("HomeOwner")) == F.lit("Y"), F.lit(False)).alias("is_home_owner"),
    ]


def product_columns() -> list[Column]:
    price = F.col("ProductPrice").cast("double")
    cost = F.col("ProductCost").cast("double")
    return [
        _typed("ProductKey", "bigint").alias("product_key"),
        _typed("ProductSubcategoryKey", "bigint").alias("product_subcategory_key"),
        _trimmed("ProductSKU").alias("product_sku"),
        _trimmed("ProductName").alias("product_name"),
        _trimmed("ModelName").alias("model_name"),
        _trimmed("ProductDescription").alias("product_description"),
        _trimmed("ProductColor").alias("product_color"),
        # Size and style are kept as delivered.
        F.col("ProductSize").cast("string").alias("product_size"),
        F.col("ProductStyle").cast("string").alias("product_style"),
        cost.alias("product_cost"),
        price.alias("product_price"),
        product_margin(price, cost).alias("product_margin"),
        product_margin_pct(price, cost).alias("product_margin_pct"),
    ]


def product_margin(price: Column, cost: Column) -> Column:
    """Price minus cost to the cent, halves away from zero."""
    return round_half_away(price - cost, 2)


def product_margin_pct(price: Column, cost: Column) -> Column:
    """Margin as a percentage of price, to two places; NULL for a zero price."""
    return round_half_away(safe_divide(price - cost, price) * F.lit(100.0), 2)


def category_columns() -> list[Column]:
    return [
        _typed("ProductCategoryKey", "bigint").alias("product_category_key"),
        _trimmed("CategoryName").alias("category_name"),
    ]


def subcategory_columns() -> list[Column]:
    return [
        _typed("ProductSubcategoryKey", "bigint").alias("product_subcategory_key"),
        _trimmed("SubcategoryName").alias("subcategory_name"),
        _typed("ProductCategoryKey", "bigint").alias("product_category_key"),
    ]


def territory_columns() -> list[Column]:
    return [
        _typed("SalesTerritoryKey", "bigint").alias("sales_territory_key"),
        _trimmed("Region").alias("region"),
        _trimmed("Country").alias("country"),
        _trimmed("Continent").alias("continent"),
    ]


def sales_columns() -> list[Column]:
    return [
        _typed("OrderDate", "date").alias("order_date"),
        _typed("StockDate", "date").alias("stock_date"),
        _trimmed("OrderNumber").alias("order_number"),
        _typed("ProductKey", "bigint").alias("product_key"),
        _typed("CustomerKey", "bigint").alias("customer_key"),
        _typed("TerritoryKey", "bigint").alias("territory_key"),
        _typed("OrderLineItem", "bigint").alias("order_line_item"),
        _typed("OrderQuantity", "bigint").alias("order_quantity"),
    ]


def returns_columns() -> list[Column]:
    return [
        _typed("ReturnDate", "date").alias("return_date"),
        _typed("TerritoryKey", "bigint").alias("territory_key"),
        _typed("ProductKey", "bigint").alias("product_key"),
        _typed("ReturnQuantity", "bigint").alias("return_quantity"),
    ]


SALES_REQUIRED = ("OrderDate", "OrderNumber", "ProductKey")
RETURNS_REQUIRED = ("ReturnDate", "TerritoryKey", "ProductKey")
SALES_LINE_KEY = ("order_date", "order_number", "order_line_item", "product_key")
RETURNS_KEY = ("return_date", "territory_key", "product_key")


@dataclass(frozen=True)
class LookupSpec:
    """How one lookup extract is staged and historised."""

    table: str
    extract: str
    key: str
    columns: Callable[[], list[Column]]
    check_cols: tuple[str, ...]

    def stage(self, raw: DataFrame) -> DataFrame:
        """Typed, trimmed rows with their run time; NULL keys kept."""
        return raw.select(*self.columns(), F.col(BATCH).alias(LOADED))

    def value_cols(self, staged: DataFrame) -> list[str]:
        return [c for c in staged.columns if c not in (self.key, LOADED)]


CUSTOMERS = LookupSpec(
    "stg_customers", "customer_lookup", "customer_key", customer_columns,
    ("prefix", "first_name", "last_name", "birth_date", "marital_status", "gender",
     "email_address", "annual_income", "total_children", "education_level",
     "occupation", "is_home_owner"),
)
PRODUCTS = LookupSpec(
    "stg_products", "product_lookup", "product_key", product_columns,
    ("product_name", "product_sku", "model_name", "product_description", "product_color",
     "product_size", "product_style", "product_cost", "product_price"),
)
CATEGORIES = LookupSpec(
    "stg_product_categories", "product_category_lookup", "product_category_key",
    category_columns, ("category_name",),
)
SUBCATEGORIES = LookupSpec(
    "stg_product_subcategories", "product_subcategory_lookup", "product_subcategory_key",
    subcategory_columns, ("subcategory_name", "product_category_key"),
)
TERRITORIES = LookupSpec(
    "stg_territory", "territory_lookup", "sales_territory_key", territory_columns,
    ("region", "country", "continent"),
)
LOOKUPS = {s.table: s for s in (CUSTOMERS, PRODUCTS, CATEGORIES, SUBCATEGORIES, TERRITORIES)}


# -- closed forms over all runs ------------------------------------------

def stg_lookup(spec: LookupSpec, raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Lookup staging after applying every run: each key's rows from the first
    run holding it, repeats kept; keys in ``target`` are never admitted."""
    staged = spec.stage(raw)
    return first_seen_replay(staged, spec.key, LOADED, target)


def stage_sales(raw: DataFrame) -> DataFrame:
    """Complete order lines, typed, with their run time."""
    return require_columns(raw, SALES_REQUIRED).select(*sales_columns(), F.col(BATCH).alias(LOADED))


def stage_returns(raw: DataFrame) -> DataFrame:
    return require_columns(raw, RETURNS_REQUIRED).select(*returns_columns(), F.col(BATCH).alias(LOADED))


def stg_sales(raw: DataFrame, initial_high_water=None) -> DataFrame:
    """Sales staging after applying every batch with the strict high-water rule."""
    return strict_high_water_replay(stage_sales(raw), LOADED, "order_date", initial_high_water)


def stg_returns(raw: DataFrame, initial_high_water=None) -> DataFrame:
    """Returns staging after applying every batch with the strict high-water rule."""
    return strict_high_water_replay(stage_returns(raw), LOADED, "return_date", initial_high_water)


def stg_sales_full(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Full refresh: every complete line, stamped with one run time."""
    return require_columns(raw, SALES_REQUIRED).select(
        *sales_columns(), F.lit(run_ts).cast("timestamp").alias(LOADED)
    )


# -- resumable loads into a store -----------------------------------------

def pending_batches(raw: DataFrame, last_run) -> DataFrame:
    """Rows of batches after the last applied run."""
    if last_run is None:
        return raw
    return raw.filter(F.col(BATCH) > F.lit(last_run))


def batch_times(raw: DataFrame) -> list[dt.datetime]:
    """Distinct batch times, ascending (one per run; a short list)."""
    return [r[0] for r in raw.select(BATCH).distinct().orderBy(BATCH).collect()]


def _max_of(df: DataFrame | None, col: str):
    if df is None:
        return None
    return df.agg(F.max(col)).first()[0]


def load_lookup(store: TableStore, spec: LookupSpec, raw: DataFrame) -> DataFrame:
    """Apply pending lookup extracts to ``spec.table`` and return the table.

    Only keys not loaded before are admitted, so the merge on the key inserts
    and never updates; rows are appended and the runs logged afterwards.
    """
    last, _ = store.last_run(spec.table)
    runs = batch_times(pending_batches(raw, last))
    if runs:
        target = store.read(spec.table)
        rows = stg_lookup(spec, pending_batches(raw, last), target)
        location, commit = store.append(rows, spec.table, run_column=LOADED)
        store.log_runs(spec.table, runs, location, layer="silver",
                       description=f"Typed and trimmed {spec.extract}, new keys only", schema=rows.schema,
                       commit=commit)
    out = store.read(spec.table)
    if out is None:
        out = stg_lookup(spec, raw.limit(0))
    return out


def held_high_water(store: TableStore, table: str, date_col: str):
    """Greatest ``date_col`` held by ``table``: from the run log, else by a scan."""
    hw = store.high_water(table)
    if hw is None and store.last_run(table)[0] is not None:
        hw = _max_of(store.read(table), date_col)
    return hw


def load_high_water(store: TableStore, table: str, raw: DataFrame, stage, date_col: str,
                    description: str) -> DataFrame:
    """Apply pending batches to ``table`` with the strict high-water rule and return it.

    The table takes the columns that ``stage`` gives: new ones are NULL in rows
    loaded before, missing ones go, and values held convert to a changed type.
    If one can't, the load fails before it writes.
    """
    last, _ = store.last_run(table)
    pending = pending_batches(raw, last)
    runs = batch_times(pending)
    if runs:
        initial = held_high_water(store, table, date_col)
        staged = stage(pending)
        if last is not None:
            require_convertible(store.read(table), staged.schema)
        # One pass finds each batch's greatest date, and so all marks.
        maxima = batch_maxima(staged, LOADED, date_col).collect()
        dates = store.spark.createDataFrame(maxima, staged.select(LOADED, date_col).schema)
        rows = rows_after_marks(staged, batch_high_water(dates, LOADED, date_col, initial), LOADED, date_col)
        location, commit = store.append(rows, table, run_column=LOADED)
        # Every complete row of the batches is either kept or at or below the
        # mark, so the new mark is the greater of the two.
        new_hw = max([d for d in (initial, *(latest for _, latest in maxima)) if d is not None], default=None)
        store.log_runs(table, runs, location, layer="silver", description=description, schema=rows.schema,
                       high_water=new_hw, commit=commit)
    out = store.read(table)
    if out is None:
        out = stage(raw.limit(0))
    return out


def load_sales(store: TableStore, raw: DataFrame) -> DataFrame:
    """Apply pending order-line batches to ``stg_sales`` and return the table."""
    return load_high_water(store, "stg_sales", raw, stage_sales, "order_date",
                           "Complete order lines after the loaded high-water order date")


def load_returns(store: TableStore, raw: DataFrame) -> DataFrame:
    """Apply pending return batches to ``stg_returns`` and return the table."""
    return load_high_water(store, "stg_returns", raw, stage_returns, "return_date",
                           "Complete returns after the loaded high-water return date")


def rebuild_sales(store: TableStore, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Overwrite ``stg_sales_full`` with a full refresh at ``run_ts``."""
    table = "stg_sales_full"
    rows = stg_sales_full(raw, run_ts)
    location = store.write_version(rows, table, run_ts)
    store.log_runs(table, [run_ts], location, layer="silver",
                   description="Full refresh of sales staging", schema=rows.schema)
    return store.read(table)

"""The warehouse: every layer built and maintained in a :class:`TableStore`.

Build order: staging loads (lookups, order lines, returns), type-2 history
of the lookups, dimensions, the calendar, facts and the KPI marts.  Every
step applies only what is pending since its last logged run, so a build after
a stop resumes where it stopped and a second build over the same inputs
changes no table.  One clock (``as_of``, ``run_ts``) is fixed per warehouse
and used everywhere.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import Check, check_report
from starloom.plans import calendar, dimensions, facts, marts
from starloom.plans.history import snapshot, snapshot_table, write_quarantine
from starloom.plans.staging import (
    BATCH,
    CATEGORIES,
    CUSTOMERS,
    LOOKUPS,
    PRODUCTS,
    RETURNS_KEY,
    SALES_LINE_KEY,
    SUBCATEGORIES,
    TERRITORIES,
    LookupSpec,
    batch_times,
    held_high_water,
    load_lookup,
    load_returns,
    load_sales,
    pending_batches,
)
from starloom.sources.extracts import read_extract
from starloom.sources.store import TableStore

# The warehouse's reporting date: ages, the calendar's last year and report
# windows are taken at this instant unless a caller passes another clock.
DEFAULT_AS_OF = dt.date(2023, 1, 10)
DEFAULT_RUN_TS = dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)

DAY = "_valid_from_day"


@dataclass(frozen=True)
class Clock:
    """The instant a build runs at."""

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS

    @classmethod
    def of(cls, spark: SparkSession) -> "Clock":
        """Midnight UTC of the date in the setting ``spark.starloom.date``, or the default date."""
        date = spark.conf.get("spark.starloom.date", None)
        if not date:
            return cls()
        as_of = dt.date.fromisoformat(date)
        return cls(as_of, dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    lookup: LookupSpec
    key: str
    cluster_by: tuple[str, ...]
    description: str
    by_run: bool = False


DIMENSIONS = {
    "dim_customers": DimensionSpec(
        "dim_customers", CUSTOMERS, "customer_key", ("last_name", "income_tier_sort"),
        "One row per customer version with names, age, e-mail domain, income tier and segment",
        by_run=True,
    ),
    "dim_products": DimensionSpec(
        "dim_products", PRODUCTS, "product_key", ("product_brand", "product_color", "product_sku"),
        "One row per product version with brand, margins, size and style labels and price category",
        by_run=True,
    ),
    "dim_product_categories": DimensionSpec(
        "dim_product_categories", CATEGORIES, "product_category_key",
        ("product_category_key", "category_name", "_is_current"),
        "One row per product category version with group and classification",
    ),
    "dim_product_subcategories": DimensionSpec(
        "dim_product_subcategories", SUBCATEGORIES, "product_subcategory_key",
        ("subcategory_name", "product_category_key", "subcategory_type"),
        "One row per subcategory version with a type from its parent category",
    ),
    "dim_territory": DimensionSpec(
        "dim_territory", TERRITORIES, "territory_key", ("region", "country", "continent"),
        "One row per territory version with continent code, market type and region rank",
    ),
}

# Declared data tests: (kind, table, column).  The calendar is also compared
# with the bare day count of its range.
DECLARED_CHECKS = [
    Check("unique", "dim_products", "product_key"),
    Check("not_null", "dim_products", "product_key"),
    Check("unique", "dim_territory", "territory_key"),
    Check("not_null", "dim_territory", "territory_key"),
    Check("unique", "dim_dates", "calendar_date"),
    Check("not_null", "dim_dates", "calendar_date"),
    Check("equal_rowcount", "dim_dates", None, "calendar_days"),
    Check("unique", "fact_returns", "return_key"),
    Check("not_null", "fact_returns", "return_key"),
    Check("not_null", "fact_returns", "return_date"),
    Check("unique", "fact_sales", "sale_key"),
    Check("not_null", "fact_sales", "sale_key"),
]

FACT_RETURNS_COLUMNS = [
    "return_key", "return_date", "product_key", "territory_key", "return_quantity",
    "product_dim_key", "territory_dim_key", "_extracted_at",
]


class Warehouse:
    """A warehouse built from the extracts in ``source_dir``.

    With ``until``, it sees only what had been extracted up to then.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 clock: Clock | None = None, until: dt.datetime | None = None):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.source_dir = source_dir
        self.store = store or TableStore.for_source(spark, source_dir)
        self.clock = clock or Clock.of(spark)
        self.until = until

    # -- inputs ----------------------------------------------------------
    def extract(self, name: str) -> DataFrame:
        rows = read_extract(self.spark, self.source_dir, name)
        return rows if self.until is None else rows.filter(F.col(BATCH) <= F.lit(self.until))

    # -- silver ----------------------------------------------------------
    def staging(self, spec: LookupSpec) -> DataFrame:
        return load_lookup(self.store, spec, self.extract(spec.extract))

    def stg_sales(self) -> DataFrame:
        return load_sales(self.store, self.extract("sales_extract"))

    def stg_returns(self) -> DataFrame:
        return load_returns(self.store, self.extract("returns_extract"))

    def history(self, lookup: LookupSpec) -> DataFrame:
        """Type-2 history of a lookup.

        Dimensions that follow their extracts ``by_run`` are merged after each
        run of the history, the others when they are read.
        """
        raw = self.extract(lookup.extract)
        name = next(n for n, spec in DIMENSIONS.items() if spec.lookup is lookup)
        last, _ = self.store.last_run(snapshot_table(lookup))
        pending = pending_batches(raw, last)
        runs = batch_times(pending) if DIMENSIONS[name].by_run else []
        if runs:
            write_quarantine(self.store, lookup, pending)
        for run in runs:
            self._merge_dimension(name, snapshot(self.store, lookup, raw.filter(F.col(BATCH) <= F.lit(run)), quarantine=False))
        return snapshot(self.store, lookup, raw)

    # -- gold: dimensions --------------------------------------------------
    def _build_dimension(self, name: str, history: DataFrame) -> DataFrame:
        if name == "dim_customers":
            return dimensions.dim_customers(history, self.clock.as_of)
        builders = {
            "dim_products": dimensions.dim_products,
            "dim_product_categories": dimensions.dim_product_categories,
            "dim_product_subcategories": dimensions.dim_product_subcategories,
            "dim_territory": dimensions.dim_territory,
        }
        return builders[name](history)

    def _read_dimension(self, name: str) -> DataFrame | None:
        df = self.store.read(name)
        if df is None:
            return None
        if name == "dim_customers":
            df = df.withColumns(dimensions.age_columns(self.clock.as_of))
        return df.drop(DAY)

    def dimension(self, name: str) -> DataFrame:
        """The dimension, with all that its history has gained merged into it."""
        history = self.history(DIMENSIONS[name].lookup)
        self._merge_dimension(name, history)
        out = self._read_dimension(name)
        return self._build_dimension(name, history.limit(0)) if out is None else out

    def _merge_dimension(self, name: str, history: DataFrame) -> None:
        """Merge versions opened or closed since the last merge, if there was a run since.

        Only the day partitions that hold such versions are read and written.
        """
        spec = DIMENSIONS[name]
        run, _ = self.store.last_run(snapshot_table(spec.lookup))
        last, _ = self.store.last_run(name)
        if run is None or (last is not None and last >= run):
            return
        if last is not None:
            history = history.filter((F.col("valid_from") > F.lit(last)) | (F.col("valid_to") > F.lit(last)))
        merged = changed = self._build_dimension(name, history).withColumn(DAY, F.to_date("_valid_from"))
        existing = self.store.read(name)
        if existing is not None:
            # Versions start at runs, so these days are few.
            days = [row[0] for row in history.select(F.to_date("valid_from")).distinct().collect()]
            kept = existing.filter(F.col(DAY).isin(days)).join(changed.select(spec.key), spec.key, "left_anti")
            merged = kept.select(*changed.columns).unionByName(changed)
        location, partitions = self.store.replace_partitions(merged, name, DAY, list(spec.cluster_by))
        self.store.log_runs(name, [run], location, layer="gold", description=spec.description,
                            partitioned_by=["day(_valid_from)"], clustered_by=list(spec.cluster_by),
                            schema=changed.schema, partitions=partitions)

    def dim_dates(self) -> DataFrame:
        """The calendar through the end of the ``as_of`` year, extended when needed."""
        name = "dim_dates"
        held = self.store.read(name)
        end = calendar.calendar_end(self.clock.as_of)
        if held is None:
            cal = calendar.dim_dates(self.spark, self.clock.as_of)
            location, commit = self.store.append(cal, name, cluster_by=["calendar_date"])
            self.store.log_runs(name, [dt.datetime.combine(end, dt.time())], location, layer="gold",
                                description="One row per calendar day with fiscal calendar",
                                clustered_by=["calendar_date"], schema=cal.schema, commit=commit)
        else:
            last, _ = self.store.last_run(name)
            if last is None or last.date() < end:
                extra = calendar.dim_dates_extend(self.spark, held, self.clock.as_of)
                location, commit = self.store.append(extra, name, cluster_by=["calendar_date"])
                self.store.log_runs(name, [dt.datetime.combine(end, dt.time())], location, layer="gold",
                                    description="One row per calendar day with fiscal calendar",
                                    clustered_by=["calendar_date"], schema=extra.schema, commit=commit)
        return self.store.read(name).orderBy("calendar_date")

    # -- gold: facts -------------------------------------------------------
    def _fact_load(self, name: str, source_table: str, source: DataFrame, date_col: str,
                   columns: list[Column], names: list[str], cluster_by: list[str], description: str,
                   prepare=lambda rows: rows) -> DataFrame:
        """Append source rows after the fact's latest date, once per source run."""
        src_run, _ = self.store.last_run(source_table)
        fact_run, _ = self.store.last_run(name)
        if src_run is not None and (fact_run is None or fact_run < src_run):
            high_water = held_high_water(self.store, name, date_col)
            new = source if high_water is None else source.filter(F.col(date_col) > F.lit(high_water))
            rows = prepare(new)
            schema = rows.select(*columns).schema
            location, commit = self.store.append(rows, name, [date_col], cluster_by, run_column=schema.names[-1], columns=columns, ranges_of=new)
            # The source's own mark bounds every row just appended.
            self.store.log_runs(name, self.store.runs_after(source_table, fact_run), location, layer="gold", description=description,
                                partitioned_by=[f"day({date_col})"], clustered_by=cluster_by,
                                schema=schema, high_water=self.store.high_water(source_table),
                                commit=commit)
        out = self.store.read(name)
        if out is None:
            return prepare(source.limit(0)).select(*columns).select(*names)
        return out.select(*names)

    def fact_sales(self) -> DataFrame:
        stg = self.stg_sales()
        dim = self.dimension("dim_products")
        return self._fact_load(
            "fact_sales", "stg_sales", stg, "order_date", facts.priced_columns(),
            facts.FACT_SALES_COLUMNS, ["product_key", "customer_key", "territory_key"],
            "Order lines priced at the current product version",
            prepare=lambda lines: facts.with_current_price(lines, dim),
        )

    def fact_returns(self) -> DataFrame:
        stg = self.stg_returns()
        return self._fact_load(
            "fact_returns", "stg_returns", stg, "return_date", facts.returns_columns(),
            FACT_RETURNS_COLUMNS, ["product_key", "territory_key", "return_quantity"],
            "Returns with hash keys",
        )

    def fact_sales_incremental(self) -> DataFrame:
        """Order lines appended batch by batch, priced as of each batch's load."""
        name = "fact_sales_incremental"
        stg = self.stg_sales()
        dim = self.dimension("dim_products")
        fact_run, _ = self.store.last_run(name)
        pending = stg if fact_run is None else stg.filter(F.col("_extracted_at") > F.lit(fact_run))
        runs = [r[0] for r in pending.select("_extracted_at").distinct().orderBy("_extracted_at").collect()]
        if runs:
            rows, columns = facts.with_price_as_of_load(pending, dim), facts.priced_columns()
            cluster = ["product_key", "customer_key", "territory_key"]
            location, commit = self.store.append(rows, name, ["order_date"], cluster, run_column="_loaded_at", columns=columns, ranges_of=pending)
            self.store.log_runs(name, runs, location, layer="gold",
                                description="Order lines priced when their batch loaded",
                                partitioned_by=["day(order_date)"], clustered_by=cluster,
                                schema=rows.select(*columns).schema, commit=commit)
        out = self.store.read(name)
        if out is None:
            return facts.with_price_as_of_load(stg.limit(0), dim).select(*facts.priced_columns())
        return out.select(*facts.FACT_SALES_COLUMNS)

    # -- marts -------------------------------------------------------------
    def marts(self) -> dict[str, DataFrame]:
        """Publish the five KPI marts as views over the stored tables."""
        return {
            "agg_customers": marts.publish_view(marts.agg_customers(self.dimension("dim_customers")), "agg_customers"),
            "agg_products": marts.publish_view(marts.agg_products(self.dimension("dim_products")), "agg_products"),
            "agg_sales": marts.publish_view(marts.agg_sales(self.fact_sales()), "agg_sales"),
            "agg_returns": marts.publish_view(marts.agg_returns(self.fact_returns()), "agg_returns"),
            "agg_territories": marts.publish_view(marts.agg_territories(self.dimension("dim_territory")), "agg_territories"),
        }

    # -- entry points ----------------------------------------------------
    def build(self, max_parallel: int = 4) -> DataFrame:
        """Build or advance every layer; returns the sales fact.

        Tables that do not depend on each other are built at once, up to
        ``max_parallel`` Spark jobs in flight, so small lookups do not leave
        the cluster idle while they wait for each other.
        """
        def run_all(steps):
            with ThreadPoolExecutor(max_workers=max_parallel) as pool:
                for f in [pool.submit(step) for step in steps]:
                    f.result()

        # Stage 1 needs only the extracts; stage 2 needs staging; the sales
        # fact needs its staging and the product dimension.
        run_all([lambda s=s: self.staging(s) for s in LOOKUPS.values()]
                + [self.stg_sales, self.stg_returns, self.dim_dates])
        run_all([lambda n=n: self.dimension(n) for n in DIMENSIONS] + [self.fact_returns])
        fact = self.fact_sales()
        self.marts()
        return fact

    def written_tables(self) -> dict[str, tuple[DataFrame, list[str]]]:
        """Every table that a build maintains, by the job that defines it, with its key.

        Sales and returns may repeat a key, as their extracts do.
        """
        lookups = {spec.table.replace("territory", "territories"): spec for spec in LOOKUPS.values()}
        return (
            {f"load_{name}": (self.staging(spec), [spec.key]) for name, spec in lookups.items()}
            | {
                "load_stg_sales": (self.stg_sales(), list(SALES_LINE_KEY)),
                "load_stg_returns": (self.stg_returns(), list(RETURNS_KEY)),
            }
            | {name.replace("stg", "snapshot"): (self.history(spec), [spec.key, "valid_from"]) for name, spec in lookups.items()}
            | {name: (self.dimension(name), [spec.key]) for name, spec in DIMENSIONS.items()}
            | {
                "dim_dates": (self.dim_dates(), ["calendar_date"]),
                "fact_sales": (self.fact_sales(), ["sale_key"]),
                "fact_returns": (self.fact_returns(), ["return_key"]),
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        end = calendar.calendar_end(self.clock.as_of)
        return {
            "dim_products": self.dimension("dim_products"),
            "dim_territory": self.dimension("dim_territory"),
            "dim_dates": self.dim_dates(),
            "calendar_days": calendar.days_between(self.spark, calendar.CALENDAR_START, end),
            "fact_returns": self.fact_returns(),
            "fact_sales": self.fact_sales(),
        }

    def test(self, checks: list[Check] | None = None) -> DataFrame:
        """Run the declared data tests over the built tables."""
        return check_report(self.spark, checks or DECLARED_CHECKS, self.tables())

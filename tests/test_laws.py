"""Laws between jobs, approximation bounds and plan shape at a real scale."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs

FACT_SAME = ["sale_key", "order_date", "stock_date", "order_number", "order_line_item", "product_key",
             "customer_key", "territory_key", "order_quantity", "product_dim_key", "customer_dim_key",
             "territory_dim_key", "lead_time_days", "fulfillment_category", "fulfillment_category_sort"]


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reconciliation_adds_up(spark, sf001):
    rec = jobs.sales_load_reconciliation(spark, sf001)
    loaded = rec.agg(F.sum("rows_loaded")).first()[0]
    assert loaded == jobs.load_stg_sales(spark, sf001).count()
    rejected = rec.agg(F.sum("rows_rejected")).first()[0]
    assert rejected == jobs.sales_rejected_rows(spark, sf001).count()
    late = rec.agg(F.sum("rows_late")).first()[0]
    assert late == jobs.late_sales_rows(spark, sf001).count()


def test_profile_mix_sums_to_customers(spark, sf001):
    mix = jobs.customer_profile_mix(spark, sf001).agg(F.sum("customers")).first()[0]
    assert mix == jobs.agg_customers(spark, sf001).first()["total_customers"]


def test_refresh_equals_one_build(spark, sf001):
    assert _same_bag(jobs.dim_products_refresh(spark, sf001), jobs.dim_products(spark, sf001))
    current = jobs.dim_products(spark, sf001).filter("_is_current").groupBy("source_product_key").count()
    assert current.filter("count > 1").count() == 0


def test_incremental_fact_has_the_same_lines(spark, sf001):
    a = jobs.fact_sales_incremental(spark, sf001).select(*FACT_SAME)
    b = jobs.fact_sales(spark, sf001).select(*FACT_SAME)
    assert _same_bag(a, b)


def test_build_returns_the_fact_and_is_stable(spark, sf001):
    built = jobs.warehouse_build(spark, sf001)
    assert _same_bag(built, jobs.fact_sales(spark, sf001))
    assert _same_bag(jobs.warehouse_build(spark, sf001), built)


def test_as_of_last_extract_equals_open_versions(spark, sf001):
    from starloom.operators.scd2 import as_of

    hist = jobs.snapshot_customers(spark, sf001)
    last = hist.agg(F.max("valid_from")).first()[0]
    assert _same_bag(as_of(hist, last), hist.filter("valid_to IS NULL"))


def test_layers_respect_edges(spark, sf001):
    layers = jobs.model_build_layers(spark, sf001)
    edges = spark.read.parquet(f"{sf001}/lineage_edges.parquet").filter("model <> source_model")
    bad = (edges.join(layers.select("model", F.col("layer").alias("lm")), "model")
           .join(layers.select(F.col("model").alias("source_model"), F.col("layer").alias("ls")), "source_model")
           .filter("lm IS NOT NULL AND ls IS NOT NULL AND lm <= ls"))
    assert bad.count() == 0


def test_approx_orders_within_five_percent(spark, sf001):
    approx = jobs.approx_total_orders(spark, sf001).first()
    exact = jobs.agg_sales(spark, sf001).first()["total_orders"]
    assert abs(approx["approx_orders"] - exact) <= 0.05 * exact
    assert approx["lines"] == jobs.fact_sales(spark, sf001).count()


def test_approx_active_customers_within_five_percent(spark, sf001):
    approx = jobs.approx_monthly_active_customers(spark, sf001)
    exact = jobs.monthly_active_customers(spark, sf001)
    rows = approx.join(exact, "order_month", "full").collect()
    for r in rows:
        assert abs(r["approx_active_customers"] - r["active_customers"]) <= 0.05 * r["active_customers"]
        assert r["active_customers"] == 0 or r["approx_active_customers"] >= 1


def test_lead_time_quantile_ranks(spark, sf001):
    q = {r["order_year"]: r for r in jobs.approx_lead_time_quantiles(spark, sf001).collect()}
    fact = jobs.fact_sales(spark, sf001).filter("lead_time_days IS NOT NULL").select(
        F.year("order_date").alias("y"), "lead_time_days").collect()
    by_year = {}
    for r in fact:
        by_year.setdefault(r["y"], []).append(r["lead_time_days"])
    assert set(by_year) == set(q)
    for y, values in by_year.items():
        n = len(values)
        assert q[y]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = q[y][col]
            assert sum(x < v for x in values) <= (p + 0.01) * n
            assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_user_metrics_ordered(spark, sf001):
    hours = [r["total_slot_hours"] for r in jobs.user_metrics(spark, sf001).collect()]
    known = [h for h in hours if h is not None]
    assert known == sorted(known, reverse=True) and hours[: len(known)] == known


PLAN_JOBS = ["revenue_by_fiscal_month_category", "customer_segment_sales", "orphan_fact_keys",
             "return_rate_by_product", "top_products_by_category", "late_sales_rows",
             "sales_load_reconciliation", "upstream_profile", "table_or_view_advice"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_cross_joins(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_filters_reach_the_scan(spark, sf001):
    from starloom.sources.extracts import read_extract

    df = read_extract(spark, sf001, "sales_extract").filter(F.col("ExtractedAt") > F.lit("2022-06-01"))
    plan = df.select("OrderDate")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ExtractedAt), GreaterThan(ExtractedAt" in plan
    assert "ReadSchema: struct<OrderDate:date,ExtractedAt:timestamp>" in plan

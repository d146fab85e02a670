"""Multi-run scenarios: history transitions, incremental loads, merges,
reruns and resumption."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.incremental import (
    after_high_water,
    merge_upsert,
    new_keys_only,
    schema_sync,
    strict_high_water_replay,
)
from starloom.operators.scd2 import conflicting_rows, source_entries
from starloom.plans import staging
from starloom.plans.history import history_all_runs, snapshot
from starloom.plans.staging import PRODUCTS, load_sales, stg_sales
from starloom.plans.upsert import sync_and_store
from starloom.sources.extracts import EXTRACT_SCHEMAS
from starloom.sources.store import TableStore

T = [dt.datetime(2024, 1, d) for d in (29, 30, 31)]

RAW_PRODUCT = ("ProductKey long, ProductSubcategoryKey long, ProductSKU string, ProductName string, "
               "ModelName string, ProductDescription string, ProductColor string, ProductSize string, "
               "ProductStyle string, ProductCost double, ProductPrice double, ExtractedAt timestamp")


def _product(key, t, price=10.0, color="blue", sub=1):
    return (key, sub, f"SKU-{key}", f"P{key}", "Road", "d", color, "S", "U", 5.0, price, t)


def _scenario(spark):
    rows = []
    for t_i, t in enumerate(T):
        rows.append(_product(1, t))
        rows.append(_product(2, t, price=[10.0, 12.0, 10.0][t_i]))
        if t_i != 1:
            rows.append(_product(3, t))
        rows.append(_product(4, t, color=[None, None, "red"][t_i]))
        rows.append(_product(5, t, sub=[1, 2, 2][t_i]))
        if t_i == 1:
            rows.append(_product(6, t))
    return spark.createDataFrame(rows, RAW_PRODUCT)


def _versions(df):
    return sorted((r["product_key"], r["valid_from"], r["valid_to"]) for r in df.collect())


EXPECTED = sorted([
    (1, T[0], None),
    (2, T[0], T[1]), (2, T[1], T[2]), (2, T[2], None),
    (3, T[0], T[1]), (3, T[2], None),
    (4, T[0], T[2]), (4, T[2], None),
    (5, T[0], None),
    (6, T[1], T[2]),
])


def test_history_transitions_in_one_pass(spark):
    hist = history_all_runs(PRODUCTS, _scenario(spark))
    assert _versions(hist) == EXPECTED
    assert hist.filter("product_key = 5").first()["product_subcategory_key"] == 1


def test_history_run_by_run_rerun_and_resume(spark):
    raw = _scenario(spark)
    store = TableStore.scratch(spark, "history")
    # Apply the first extract only, as if the job stopped after it.
    snapshot(store, PRODUCTS, raw.filter(F.col("ExtractedAt") <= F.lit(T[0])))
    out = snapshot(store, PRODUCTS, raw)
    assert _versions(out) == EXPECTED
    again = snapshot(store, PRODUCTS, raw)
    assert _versions(again) == EXPECTED
    log = store.run_log().filter("table = 'snap_products'").count()
    assert log == 3


def test_conflicting_rows_skip_the_key(spark):
    rows = [_product(1, T[0]), _product(1, T[1], price=11.0), _product(1, T[1], price=12.0),
            _product(1, T[2], price=11.0)]
    hist = history_all_runs(PRODUCTS, spark.createDataFrame(rows, RAW_PRODUCT))
    # The conflicting run neither closes nor changes the open version.
    assert _versions(hist) == [(1, T[0], T[2]), (1, T[2], None)]


def test_strict_high_water(spark):
    held = dt.date(2024, 1, 10)
    src = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (9, 10, 11)], "d date")
    assert [r[0].day for r in after_high_water(src, "d", held).collect()] == [11]
    assert after_high_water(src, "d", None).count() == 3


def test_new_keys_only_ignores_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "k long, v string")
    src = spark.createDataFrame([(2, "edited"), (3, "c"), (None, "n")], "k long, v string")
    assert [tuple(r) for r in new_keys_only(src, target, "k").collect()] == [(3, "c")]


def test_merge_upsert_and_schema_sync(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, x string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "k long, x string")
    assert sorted(tuple(r) for r in merge_upsert(target, batch, ["k"]).collect()) == [(1, "a"), (2, "c"), (3, "d")]
    evolved = spark.createDataFrame([(3, 7)], "k int, y long")
    synced = schema_sync(target, evolved.schema)
    assert synced.columns == ["k", "y"] and dict(synced.dtypes)["k"] == "int"
    assert [r["y"] for r in synced.collect()] == [None, None]


def test_a_batch_that_matches_a_row_twice_changes_nothing(spark):
    store, columns = TableStore.scratch(spark, "twice"), "k long, part string, x string"
    held = spark.createDataFrame([(1, "a", "old"), (None, "a", "old")], columns)
    sync_and_store(store, "merged", held, ["k", "part"], T[0])
    # Made up for the test: new keys and NULL keys may repeat, held ones may not.
    repeats = spark.createDataFrame([(2, "a", "x"), (2, "a", "y"), (None, "a", "x"), (None, "a", "y"), (1, "b", "x")], columns)
    merged = sync_and_store(store, "merged", repeats, ["k", "part"], T[1])
    assert merged.count() == 7
    twice = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], columns)
    with pytest.raises(Exception, match="k, part = 1, a"):
        sync_and_store(store, "merged", twice, ["k", "part"], T[2])
    after = TableStore(spark, store.root)
    assert after.last_run("merged")[0] == T[1] and after.read("merged").exceptAll(merged).count() == 0


def test_batch_by_batch_equals_all_at_once(spark, sf0001):
    from starloom.sources.extracts import read_extract

    raw = read_extract(spark, sf0001, "sales_extract")
    runs = [r[0] for r in raw.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    store = TableStore.scratch(spark, "sales")
    for cut in (runs[3], runs[10], runs[-1]):
        load_sales(store, raw.filter(F.col("ExtractedAt") <= F.lit(cut)))
    stepwise = store.read("stg_sales")
    whole = stg_sales(raw)
    assert stepwise.exceptAll(whole).count() == 0 and whole.exceptAll(stepwise).count() == 0
    # Rerunning every batch adds nothing.
    load_sales(TableStore(spark, store.root), raw)
    assert TableStore(spark, store.root).read("stg_sales").count() == whole.count()


def test_replay_seeded_by_held_rows(spark):
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 5), T[0]), (dt.date(2024, 1, 12), T[0]), (dt.date(2024, 1, 11), T[1]),
         (dt.date(2024, 1, 13), T[1])],
        "d date, b timestamp",
    )
    kept = strict_high_water_replay(rows, "b", "d", initial=dt.date(2024, 1, 6))
    assert sorted(r["d"].day for r in kept.collect()) == [12, 13]


def test_stop_between_append_and_log_adds_nothing_twice(spark, sf0001):
    from starloom.plans.staging import LOADED, stage_sales
    from starloom.sources.extracts import read_extract

    raw = read_extract(spark, sf0001, "sales_extract")
    runs = [r[0] for r in raw.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    store = TableStore.scratch(spark, "stopped")
    load_sales(store, raw.filter(F.col("ExtractedAt") <= F.lit(runs[4])))
    # A load of the next batches writes its rows and stops before logging them.
    pending = raw.filter(F.col("ExtractedAt") > F.lit(runs[4]))
    hw = store.high_water("stg_sales")
    store.append(strict_high_water_replay(stage_sales(pending), LOADED, "order_date", hw), "stg_sales")
    # The unlogged rows are invisible, and the resumed load adds them once.
    assert TableStore(spark, store.root).read("stg_sales").count() == stg_sales(
        raw.filter(F.col("ExtractedAt") <= F.lit(runs[4]))).count()
    out = load_sales(TableStore(spark, store.root), raw)
    whole = stg_sales(raw)
    assert out.exceptAll(whole).count() == 0 and whole.exceptAll(out).count() == 0


def test_whole_rows_are_compared_for_repeated_keys_only(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (4, None), (None, "e"), (None, "f")]
    source = spark.createDataFrame([(*row, T[0]) for row in rows], "k long, v string, run_ts timestamp")
    entries = source_entries(source, "k", ["v"], "run_ts")
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("min(struct") < plan.index("LeftSemi")
    assert {(r.k, r._vals.v, r._conflict) for r in entries.collect()} == {(1, "a", False), (2, "b", False), (3, "c", True), (4, None, False)}
    assert sorted(r.v for r in conflicting_rows(source, "k", ["v"], "run_ts").collect()) == ["c", "d"]


def test_a_load_finds_its_marks_in_one_pass(spark, monkeypatch):
    def scan(*_):
        raise AssertionError("the greatest date is known from the marks")

    monkeypatch.setattr(staging, "_max_of", scan)
    later = T[0] + dt.timedelta(days=1)
    lines = [(dt.date(2022, 5, 2), "SO1", T[0]), (dt.date(2022, 5, 2), "SO2", later), (dt.date(2022, 5, 3), "SO3", later), (None, "SO4", later)]
    raw = spark.createDataFrame(
        [(day, day, order, 1, 1, 1, 1, 1, "f", run) for day, order, run in lines], EXTRACT_SCHEMAS["sales_extract"]
    )
    store = TableStore.scratch(spark, "marks")
    assert sorted(r.order_number for r in staging.load_sales(store, raw).collect()) == ["SO1", "SO3"]
    assert store.high_water("stg_sales") == dt.date(2022, 5, 3)

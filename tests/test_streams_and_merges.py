"""Streams across micro-batches and restarts; merges across run groupings."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from starloom.plans.staging import stg_sales
from starloom.plans.upsert import keyed_lines, load_upsert, upsert_lines
from starloom.sources.extracts import read_extract
from starloom.sources.store import TableStore
from starloom.streaming.loaders import stream_stg_sales
from starloom.streaming.usage import stream_job_usage_hourly


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_batches(spark, raw, folder, runs, but=None):
    """Write each batch of ``raw`` as its own file in ``folder``, as batches land."""
    for i, t in enumerate(runs):
        if i == but:
            continue
        (raw.filter(F.col("ExtractedAt") == F.lit(t)).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/sales_extract.parquet/batch={i:03d}"))


def test_stream_over_many_micro_batches_with_a_restart(spark):
    raw = read_extract(spark, data_dir("sf0.001"), "sales_extract")
    runs = [r[0] for r in raw.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore.scratch(spark, "stream")
    # First part of the batches lands; the stream runs and stops.
    _land_batches(spark, raw, landing, runs[:10])
    stream_stg_sales(spark, store, landing, max_files_per_trigger=3)
    # The rest lands, and older batches land again; the stream restarts from
    # its checkpoint. The newest batch isn't repeated: more files of it would
    # be taken for further parts.
    _land_batches(spark, raw, landing, runs, but=9)
    out = stream_stg_sales(spark, TableStore(spark, store.root), landing, max_files_per_trigger=4)
    cols = [c for c in out.columns if c != "batch"]
    assert _same_bag(out.select(*cols), stg_sales(raw).select(*cols))
    # Running again with nothing new changes nothing.
    again = stream_stg_sales(spark, TableStore(spark, store.root), landing)
    assert again.count() == out.count()


def test_usage_stream_counts_every_row_once(spark):
    folder = data_dir("sf0.01")
    store = TableStore.scratch(spark, "usage")
    first = stream_job_usage_hourly(spark, store, folder)
    second = stream_job_usage_hourly(spark, TableStore(spark, store.root), folder)
    assert _same_bag(first, second)
    jobs = read_extract(spark, folder, "job_history")
    assert first.agg(F.sum("job_count")).first()[0] == jobs.count()


def test_upsert_does_not_depend_on_run_grouping(spark):
    raw = read_extract(spark, data_dir("sf0.01"), "sales_extract")
    runs = [r[0] for r in raw.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    store = TableStore.scratch(spark, "upsert")
    for cut in (runs[5], runs[6], runs[20], runs[-1]):
        out = load_upsert(TableStore(spark, store.root), raw.filter(F.col("ExtractedAt") <= F.lit(cut)))
    whole = upsert_lines(keyed_lines(raw))
    assert _same_bag(out, whole)
    keys = ["order_date", "order_number", "order_line_item", "product_key"]
    assert out.groupBy(*keys).count().filter("count > 1").count() == 0


def test_refresh_rewrites_only_touched_partitions(spark):
    from starloom.plans.warehouse import Warehouse

    folder = data_dir("sf0.001")
    raw = read_extract(spark, folder, "product_lookup")
    runs = [r[0] for r in raw.select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("product_lookup",):
        raw.filter(F.col("ExtractedAt") <= F.lit(runs[1])).write.parquet(f"{landing}/{name}.parquet")
    wh = Warehouse(spark, landing, store=TableStore.scratch(spark, "refresh"))
    wh.dimension("dim_products")
    data = f"{wh.store.path('dim_products')}/data"

    def files():
        out = {}
        for root, _, names in os.walk(data):
            for n in names:
                if n.endswith(".parquet"):
                    out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
        return out

    before = files()
    dim_before = {r["product_key"]: r["_valid_to"] for r in wh.dimension("dim_products").collect()}
    # The third extract lands in a new file of the same extract folder.
    raw.filter(F.col("ExtractedAt") == F.lit(runs[2])).write.mode("append").parquet(
        f"{landing}/product_lookup.parquet")
    wh2 = Warehouse(spark, landing, store=TableStore(spark, wh.store.root))
    dim_after = wh2.dimension("dim_products").collect()
    after = files()
    touched = {
        r["_valid_from"].date().isoformat()
        for r in dim_after
        if r["product_key"] not in dim_before or dim_before[r["product_key"]] != r["_valid_to"]
    }
    assert runs[2].date().isoformat() in touched

    def day(f):
        return f.split("_valid_from_day=")[1].split("/")[0]

    for f, mtime in before.items():
        if day(f) not in touched:
            assert after.get(f) == mtime, f"{f} was rewritten"
    assert {day(f) for f in set(after) - set(before)} <= touched


def test_every_dimension_refresh_equals_one_build(spark):
    from starloom.plans import dimensions
    from starloom.plans.history import history_all_runs
    from starloom.plans.staging import CUSTOMERS, TERRITORIES
    from starloom.plans.warehouse import DEFAULT_AS_OF, Warehouse

    folder = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raws = {s.extract: read_extract(spark, folder, s.extract) for s in (CUSTOMERS, TERRITORIES)}
    runs = [r[0] for r in raws["customer_lookup"].select("ExtractedAt").distinct().orderBy("ExtractedAt").collect()]
    for name, raw in raws.items():
        raw.filter(F.col("ExtractedAt") <= F.lit(runs[1])).write.parquet(f"{landing}/{name}.parquet")
    store = TableStore.scratch(spark, "dims")
    Warehouse(spark, landing, store=store).dimension("dim_customers")
    Warehouse(spark, landing, store=store).dimension("dim_territory")
    for name, raw in raws.items():
        raw.filter(F.col("ExtractedAt") > F.lit(runs[1])).write.mode("append").parquet(f"{landing}/{name}.parquet")
    wh = Warehouse(spark, landing, store=TableStore(spark, store.root))
    once_c = dimensions.dim_customers(history_all_runs(CUSTOMERS, raws["customer_lookup"]), DEFAULT_AS_OF)
    once_t = dimensions.dim_territory(history_all_runs(TERRITORIES, raws["territory_lookup"]))
    assert _same_bag(wh.dimension("dim_customers"), once_c)
    assert _same_bag(wh.dimension("dim_territory"), once_t)

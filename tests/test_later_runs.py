"""Loads that come later, twice, at once or in parts."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.__main__ import main
from starloom.operators.graph import ancestors, build_layers
from starloom.plans.history import OPEN, snapshot
from starloom.plans.reports import daily_sales_calendar
from starloom.plans.staging import TERRITORIES, load_sales, rebuild_sales
from starloom.plans.upsert import load_upsert
from starloom.plans.warehouse import Clock, Warehouse
from starloom.sources.extracts import read_extract
from starloom.sources.store import TableStore
from starloom.streaming.loaders import stream_stg_sales


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_batch_may_come_over_several_micro_batches(spark, sf0001, tmp_path):
    raw = read_extract(spark, sf0001, "sales_extract")
    batches = sorted(r[0] for r in raw.select("ExtractedAt").distinct().collect())[-2:]
    folder = tmp_path / "sales_extract.parquet"
    for i, batch in enumerate(batches):
        raw.filter(F.col("ExtractedAt") == F.lit(batch)).orderBy(F.desc("OrderDate")).repartition(3).write.mode("append").parquet(str(folder))
    streamed = stream_stg_sales(spark, TableStore.scratch(spark, "stream"), str(tmp_path), max_files_per_trigger=1)
    loaded = load_sales(TableStore.scratch(spark, "batch"), spark.read.parquet(str(folder)))
    assert rows(streamed.select(sorted(streamed.columns))) == rows(loaded.select(sorted(loaded.columns)))


def test_two_jobs_that_start_together_load_each_row_once(spark, sf0001):
    raw = read_extract(spark, sf0001, "sales_extract")
    one = TableStore.scratch(spark, "together")
    other = TableStore(spark, one.root)
    assert one.last_run("stg_sales") == other.last_run("stg_sales") == (None, None)
    once = load_sales(one, raw).count()
    load_sales(other, raw)
    assert load_sales(TableStore(spark, one.root), raw).count() == once


def test_a_job_that_loads_more_runs_than_another_adds_only_these(spark, sf0001):
    raw = read_extract(spark, sf0001, "sales_extract")
    one = TableStore.scratch(spark, "more")
    other = TableStore(spark, one.root)
    assert one.last_run("stg_sales") == other.last_run("stg_sales") == (None, None)
    load_sales(one, raw.filter("ExtractedAt < '2022-06-01'"))
    whole = rows(load_sales(TableStore.scratch(spark, "whole"), raw))
    load_sales(other, raw)
    assert rows(load_sales(TableStore(spark, one.root), raw)) == whole


def test_hash_keys_are_made_after_the_lines_are_in_place(spark, sf0001, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    Warehouse(spark, sf0001, TableStore.scratch(spark, "keys")).fact_sales()
    made, moved = next(plan for path, plan in plans.items() if "/fact_sales/data" in path).split("RebalancePartitions")
    assert "md5" in made and "md5" not in moved


def test_the_newest_full_write_counts(spark, sf0001):
    raw = read_extract(spark, sf0001, "sales_extract")
    store, at = TableStore.scratch(spark, "rebuild"), dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)
    first = rebuild_sales(store, raw.limit(50), at).count()
    again = rebuild_sales(TableStore(spark, store.root), raw, at).count()
    assert first <= 50 < again == rebuild_sales(TableStore(spark, store.root), raw, at).count()


def test_rejected_lines_can_be_read(spark, sf0001):
    store = TableStore.scratch(spark, "upsert")
    raw = read_extract(spark, sf0001, "sales_extract")
    load_upsert(store, raw)
    missing = raw.filter("OrderDate is null or OrderNumber is null or OrderLineItem is null or ProductKey is null")
    assert store.read("stg_sales_lines_quarantine").count() >= missing.filter("OrderNumber is null").count() > 0


def test_sales_after_the_stored_calendar(spark):
    sales = [(dt.date(2023, 12, 30), 1.0), (dt.date(2024, 1, 2), 2.0)]
    found = daily_sales_calendar(spark.createDataFrame(sales, "order_date date, revenue double")).collect()
    assert [(r.calendar_date.day, r.lines, r.revenue) for r in sorted(found)] == [(30, 1, 1.0), (31, 0, 0.0), (1, 0, 0.0), (2, 1, 2.0)]
    assert daily_sales_calendar(spark.createDataFrame([], "order_date date, revenue double")).count() == 0


def test_lineage_of_a_chain(spark):
    edges = spark.createDataFrame([(f"m{i}", f"m{i + 1}") for i in range(6)], "model string, source_model string")
    assert ancestors(edges).count() == 21
    assert {r.model: r.layer for r in build_layers(edges).collect()} == {f"m{i}": 6 - i for i in range(7)}


def test_a_stopped_merge_loses_nothing_and_open_readers_go_on(spark, sf0001, monkeypatch):
    raw = read_extract(spark, sf0001, "sales_extract")
    batches = sorted(r[0] for r in raw.select("ExtractedAt").distinct().collect())
    store = TableStore.scratch(spark, "stop")
    opened = load_upsert(store, raw.filter(F.col("ExtractedAt") <= F.lit(batches[-3])))
    before = rows(opened)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "log_runs", stop)
        with pytest.raises(RuntimeError):
            load_upsert(TableStore(spark, store.root), raw)
    held = TableStore(spark, store.root).read("stg_sales_lines")
    assert rows(held.select(opened.columns)) == before
    assert rows(load_upsert(TableStore(spark, store.root), raw)) == rows(load_upsert(TableStore.scratch(spark, "once"), raw))
    assert rows(opened) == before


def test_ages_follow_the_date(spark, sf0001):
    store = TableStore.scratch(spark, "ages")
    ages = []
    for year in (2023, 2033):
        clock = Clock(dt.date(year, 1, 10), dt.datetime(year, 1, 10, tzinfo=dt.timezone.utc))
        dim = Warehouse(spark, sf0001, TableStore(spark, store.root), clock).dimension("dim_customers")
        ages.append(dim.agg(F.sum("age"), F.count("age")).first())
    assert ages[1][0] == ages[0][0] + 10 * ages[0][1] > 0


def test_command_line_lands_a_csv_file_once_and_takes_a_date(spark, tmp_path):
    (tmp_path / "edges.csv").write_text("model,source_model\na,b\n")
    command = ["--date", "2024-02-29", "land", "lineage_edges", str(tmp_path / "edges.csv"), str(tmp_path)]
    try:
        assert main(command) == 0 and Clock.of(spark).as_of == dt.date(2024, 2, 29)
        with pytest.raises(AnalysisException):
            main(command)
    finally:
        spark.conf.unset("spark.starloom.date")
    assert rows(read_extract(spark, str(tmp_path), "lineage_edges")) == ["Row(model='a', source_model='b')"]


def test_a_run_writes_only_the_buckets_it_changes(spark):
    at = [dt.datetime(2023, month, 1) for month in (1, 2, 3, 4, 5)]
    regions = [[(key, "North") for key in range(60)] for _ in at]
    regions[1][7] = (7, "South")
    del regions[2][9]  # one key leaves, for good
    del regions[3][9], regions[4][9]
    regions[2][7] = regions[3][7] = (7, "South")
    regions[4] = []
    raw = spark.createDataFrame([(key, region, "A", "B", time) for time, own in zip(at, regions) for key, region in own] + [(None, "", "", "", at[4])],
                                "SalesTerritoryKey long, Region string, Country string, Continent string, ExtractedAt timestamp")
    store, held = TableStore.scratch(spark, "history"), []
    for time in at:
        history = snapshot(store, TERRITORIES, raw.filter(F.col("ExtractedAt") <= F.lit(time)))
        held.append(store.partitions("snap_territory"))
    written = [{name for name in after if before.get(name) != after[name]} for before, after in zip([{}, *held], held)]
    assert all(name.startswith(OPEN) for name in written[0]) and len(written[0]) > 20
    # One key changes: its bucket is written again, and the version it closes.
    assert [len([name for name in names if name.startswith(OPEN)]) for names in written[1:]] == [1, 1, 0, 0]
    assert [len([name for name in names if not name.startswith(OPEN)]) for names in written] == [0, 1, 1, 0, 1]
    assert not [name for name in held[-1] if name.startswith(OPEN)]
    found = {(r.sales_territory_key, r.region, r.valid_from, r.valid_to) for r in history.collect()}
    want = {(key, "North", at[0], {7: at[1], 9: at[2]}.get(key, at[4])) for key in range(60)} | {(7, "South", at[1], at[4])}
    assert found == want

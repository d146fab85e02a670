"""Readers, writers and table labels."""

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starloom.plans.bronze import column_profile, load_bronze
from starloom.sources import extracts
from starloom.sources.extracts import read_seed_csv, union_extracts, write_csv
from starloom.sources.store import TableStore, partitioned_write, write_table


def test_seed_csv_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = f"{folder}/returns.csv"
    with open(good, "w") as f:
        f.write("ReturnDate,TerritoryKey,ProductKey,ReturnQuantity,ExtractedAt\n")
        f.write("2022-01-05,1,214,2,2022-02-03 02:00:00\n")
        f.write(",,,1,2022-02-03 02:00:00\n")
    rows = read_seed_csv(spark, good, "returns_extract").collect()
    assert rows[0]["ProductKey"] == 214 and rows[0]["ReturnDate"] == dt.date(2022, 1, 5)
    assert rows[1]["ReturnDate"] is None
    bad = f"{folder}/bad.csv"
    with open(bad, "w") as f:
        f.write("ReturnDate,TerritoryKey,ProductKey,ReturnQuantity,ExtractedAt\n")
        f.write("2022-01-05,one,214,2,2022-02-03 02:00:00\n")
    with pytest.raises(Exception):
        read_seed_csv(spark, bad, "returns_extract").collect()


def test_csv_keeps_every_text(spark):
    # Made up for the test: texts that CSV readers and writers tend to change.
    texts = [None, "", " ", "a,b", 'say "hi"', '"', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\n", " pad\t", "é漢\U0001f600", "#x", "null", '""', "\ufeff"]
    rows = [(texts[i * 5 % len(texts)], text) for i, text in enumerate(texts)]
    edges = spark.createDataFrame(rows, "model string, source_model string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(edges.filter("model is not null"), f"{folder}/whole")
    write_csv(edges.filter("model is null").fillna("x", "model"), f"{folder}/parts", by="model")
    store, paths = TableStore.scratch(spark, "csv"), [f"{folder}/whole", f"{folder}/parts/_file=x"]
    loaded = load_bronze(store, "lineage_edges", paths, dt.datetime(2023, 1, 1))
    want = [(model if model is not None else "x", source) for model, source in rows]
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, want))
    profile = {r.column_name: tuple(r)[1:] for r in column_profile(loaded).collect()}
    for i, name in enumerate(("model", "source_model")):
        held = [row[i] for row in want if row[i] is not None]
        assert profile[name] == (len(want), len(want) - len(held), len(set(held)), sum(map(len, held)))
    assert tuple(column_profile(spark.createDataFrame([(None,)], "n long")).first()) == ("n", 1, 1, 0, None)


def test_no_csv_file_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(extracts, "CSV_FILE_ROWS", 40, raising=False)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    extracts.write_csv(spark.range(0, 300, 1, 2).selectExpr("id", "id % 2 AS part"), folder, by="part")
    sizes = spark.read.csv(folder, header=True).groupBy(F.input_file_name()).count().collect()
    assert sum(r[1] for r in sizes) == 300 and max(r[1] for r in sizes) <= 40


def test_union_matches_columns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k long")
    assert sorted(tuple(r) for r in union_extracts(a, b, a).collect()) == [(1, "x"), (1, "x"), (2, "y")]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_each_cluster_column_skips_row_groups(spark, partition_by):
    number, text = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)), F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1000))
    rows = spark.range(0, 120_000, 1, 4).select(
        number.alias("number"), F.date_add(F.lit(dt.date(2020, 1, 1)), F.pmod(F.hash("id"), F.lit(1000))).alias("day"),
        F.when(text > 0, F.format_string("name-%03d", text.cast("int"))).alias("name"), F.lit(1).alias("part"),
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.setInt("parquet.block.size", 20_000)
    try:
        write_table(rows, folder, "overwrite", partition_by, ["number", "day", "name"])
    finally:
        settings.unset("parquet.block.size")
    assert spark.read.parquet(folder).select(rows.columns).exceptAll(rows).count() == 0
    wanted = {"number": 500, "day": dt.date(2021, 6, 1), "name": "name-500"}
    read = dict.fromkeys(wanted, 0)
    groups = [group for file in glob.glob(f"{folder}/**/*.parquet", recursive=True) for group in _row_groups(file)]
    for name, value in wanted.items():
        read[name] = sum(group[name].min <= value <= group[name].max for group in groups)
    assert len(groups) > 30 and max(read.values()) < len(groups) / 2, (len(groups), read)


def _row_groups(file):
    """Statistics by column of each row group."""
    about = pq.ParquetFile(file).metadata
    for i in range(about.num_row_groups):
        columns = [about.row_group(i).column(k) for k in range(about.num_columns)]
        yield {column.path_in_schema: column.statistics for column in columns}


@pytest.mark.parametrize("granularity,column", [("day", "d"), ("month", "d_month"), ("year", "d_year")])
def test_partitioned_write(spark, granularity, column):
    df = spark.createDataFrame([(dt.date(2022, 1, 5), 1), (dt.date(2022, 3, 9), 2)], "d date, n long")
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    assert partitioned_write(df, loc, "d", granularity) == column
    back = spark.read.parquet(loc)
    assert column in back.columns and back.count() == 2


def test_tables_carry_layer_and_description(spark):
    from starloom.plans.warehouse import Warehouse

    wh = Warehouse(spark, data_dir("sf0.001"), store=TableStore.scratch(spark, "labels"))
    wh.stg_returns()
    wh.fact_returns()
    labels = {r["table"]: r for r in wh.store.catalog().collect()}
    assert labels["stg_returns"]["data_layer"] == "silver"
    assert labels["fact_returns"]["data_layer"] == "gold"
    assert labels["fact_returns"]["partitioned_by"] == "day(return_date)"
    assert labels["fact_returns"]["description"]

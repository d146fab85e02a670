"""Staging that follows the columns of its deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.deliveries import TABLE, load_deliveries
from starloom.sources.store import TableStore

DAYS = [dt.datetime(2024, 1, day) for day in range(1, 7)]


def delivery(spark, columns, *rows):
    """Made-up order lines: one for each (day, quantity and further values)."""
    data = [(DAYS[day].date(), f" SO{day} ", 7, *values, DAYS[day]) for day, *values in rows]
    return spark.createDataFrame(data, f"OrderDate date, OrderNumber string, ProductKey long, {columns}, ExtractedAt timestamp")


def held(df):
    return [tuple(row)[1:-1] for row in df.orderBy("order_date").collect()]


def test_columns_come_go_and_change_type_without_rewriting(spark):
    store = TableStore.scratch(spark, "deliveries")
    text = delivery(spark, "OrderQuantity string, Note string", (0, "3", "a"), (1, None, "b"))
    load_deliveries(store, [text])

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(store.path(TABLE).removeprefix("file:")) for f in names if f.endswith(".parquet")}

    before = files()
    number = delivery(spark, "OrderQuantity long, Channel string", (2, 5, "web"))
    again = delivery(spark, "Note string, OrderQuantity long", (3, "d", 6), (4, None, 7))
    out = load_deliveries(store, [again, text, number])
    assert out.columns == ["order_date", "order_number", "product_key", "note", "order_quantity", "_extracted_at"]
    # A column that went took its values with it, also after it comes back.
    assert held(out) == [("SO0", 7, None, 3), ("SO1", 7, None, None), ("SO2", 7, None, 5), ("SO3", 7, "d", 6), ("SO4", 7, None, 7)]
    assert before < files()
    assert held(load_deliveries(TableStore(spark, store.root), [text, number, again])) == held(out)


def test_a_value_that_cannot_convert_stops_the_load(spark):
    store = TableStore.scratch(spark, "deliveries")
    text = delivery(spark, "OrderQuantity string", (0, "3"), (1, "three"))
    load_deliveries(store, [text])
    number = delivery(spark, "OrderQuantity long", (2, 5))
    with pytest.raises(ValueError, match=r"order_quantity \(1 values\)"):
        load_deliveries(store, [text, number])
    assert held(TableStore(spark, store.root).read(TABLE)) == [("SO0", 7, "3"), ("SO1", 7, "three")]


def test_batches_alternate_between_deliveries(spark):
    one = delivery(spark, "A long", (0, 1), (2, 3), (3, 4))
    other = delivery(spark, "B long", (1, 2), (4, 5))
    out = load_deliveries(TableStore.scratch(spark, "deliveries"), [one, other])
    assert out.columns[3] == "b" and held(out) == [(f"SO{i}", 7, 5 if i == 4 else None) for i in range(5)]
    with pytest.raises(ValueError, match="two deliveries"):
        load_deliveries(TableStore.scratch(spark, "deliveries"), [one, one])
    assert load_deliveries(TableStore.scratch(spark, "deliveries"), [one.filter(F.lit(False))]).count() == 0

"""Usage reports, advice and marts on small made-up tables, against values worked out by hand."""

import datetime as dt

from starloom.plans import marts, monitoring
from starloom.plans.quality import check_not_null_territory, check_unique_sale_key

PROD, TEST = monitoring.PRODUCTION_PROJECT, "scratch"
T = [dt.datetime(2023, 1, day) for day in range(1, 11)]
GIB, TIB = 2**30, 2**40


def rows(df):
    return [tuple(r) for r in df.collect()]


def storage(spark):
    return spark.createDataFrame([
        (PROD, "s", "small", T[0], 99_999, GIB), (TEST, "s", "small", T[1], 5, GIB // 2), (PROD, "s", "big", T[2], 100_000, 4 * GIB),
        (PROD, "s", "view", T[3], None, None), (PROD, "t", "wide", T[4], 10, 0), (PROD, "t", "texts", T[4], 10, 0),
    ], "project_id string, table_schema string, table_name string, creation_time timestamp, total_rows long, total_logical_bytes long")


def columns(spark):
    data = [("small", "a", "INT64", None), ("small", "b", "STRING", 1000), ("texts", "a", "STRING", None), ("texts", "b", "STRING", 1001),
            ("texts", "c", "JSON", None), ("texts", "d", "string", None), ("gone", "a", "INT64", None)]
    data += [("wide", f"c{i}", "INT64", None) for i in range(21)] + [("big", "a", "INT64", None)]
    return spark.createDataFrame([(t, c, i, k, n) for i, (t, c, k, n) in enumerate(data)],
                                 "table_name string, column_name string, ordinal_position long, data_type string, character_maximum_length long")


def test_table_metrics(spark):
    assert rows(monitoring.table_metrics(storage(spark)))[:2] == [("s.big", 4.0, T[2]), ("s.small", 1.5, T[1])]
    assert rows(monitoring.table_metrics(storage(spark)))[-1] == ("s.view", None, T[3])


def test_user_metrics_cover_seven_days(spark):
    jobs = [("a", T[9], TIB, 3_600_000), ("a", T[3], TIB // 2, None), ("a", T[2], TIB, 1), ("b", T[8], None, 7_200_000), ("c", T[8], None, None)]
    log = spark.createDataFrame(jobs, "user_email string, creation_time timestamp, total_bytes_processed long, total_slot_ms long")
    # A job exactly seven days old no longer counts.
    assert rows(monitoring.user_metrics(log, T[9])) == [("b", 1, None, 2.0), ("a", 2, 1.5, 1.0), ("c", 1, None, None)]


def test_table_profile(spark):
    assert sorted(rows(monitoring.table_profile(storage(spark), columns(spark)))) == [
        ("big", 100_000, 1, 0), ("small", 99_999, 2, 0), ("texts", 10, 4, 3), ("view", 0, 0, 0), ("wide", 10, 21, 0)]


def history(spark):
    return spark.createDataFrame([
        ("a", 5, 2, "table", T[1]), ("a", 900, 2, "view", T[0]), ("b", 7, 1, "view", T[1]), ("b", 8, 1, "table", T[1]), ("b", 9, 1, "table", T[1]),
        ("none", 1, 1, None, None), ("none", 2, 1, "view", None), ("wide", 50, 21, None, T[1]), ("mid", 100_000, 3, None, T[1]),
        ("large", 10_000_000, 3, "incremental", T[1]),
    ], "table_name string, row_count long, column_count long, recommended_materialization string, last_updated timestamp")


def test_latest_recommendation(spark):
    found = {r[0]: r[1:] for r in rows(monitoring.latest_recommendation(history(spark)))}
    assert found["a"] == ("table", T[1], 5, 2) and found["b"] == ("table", T[1], 9, 1) and found["none"] == ("view", None, 2, 1)


def edges(spark):
    pairs = [("one", "a"), ("one", "a"), ("one", "one"), ("one", "unknown"), ("from_wide", "wide"), ("from_mid", "mid"), ("from_large", "large"),
             ("two_small", "a"), ("two_small", "b"), ("two", "a"), ("two", "mid"), ("a", "mid"), ("alone", "unknown")]
    return spark.createDataFrame(pairs, "model string, source_model string")


def test_upstream_profile_and_materialization_advice(spark):
    latest = monitoring.latest_recommendation(history(spark))
    found = {r[0]: r[1:] for r in rows(monitoring.upstream_profile(edges(spark), latest))}
    assert found["one"] == (5.0, 5, 2.0, 1) and found["two"] == (50_002.5, 100_000, 2.5, 2) and "alone" not in found
    advice = {r[0]: r[1:] for r in rows(monitoring.materialization_advice(edges(spark), history(spark)))}
    assert advice == {
        "a": ("table", "recorded"), "b": ("table", "recorded"), "none": ("view", "recorded"), "wide": (None, "recorded"), "mid": (None, "recorded"),
        "large": ("incremental", "recorded"), "one": ("view", "single_source"), "from_wide": ("table", "single_source"),
        "from_mid": ("table", "single_source"), "from_large": ("incremental", "single_source"), "two_small": ("table", "joined_sources"),
        "two": ("incremental", "joined_sources"), "alone": ("table", "default"), "unknown": ("table", "default"),
    }


def test_table_or_view_advice(spark):
    pairs = [("x", "small"), ("y", "small"), ("y", "big"), ("z", "wide"), ("half", "wide"), ("half", "texts"), ("alone", "gone")]
    lineage = spark.createDataFrame(pairs, "model string, source_model string")
    advice = {r[0]: r[1:] for r in rows(monitoring.table_or_view_advice(lineage, storage(spark), columns(spark)))}
    assert advice == {
        "small": ("view", "table_exists"), "big": ("table", "table_exists"), "view": ("view", "table_exists"), "wide": ("table", "table_exists"),
        "texts": ("table", "table_exists"), "x": ("view", "sources"), "y": ("table", "sources"), "z": ("table", "sources"),
        "half": ("view", "sources"), "alone": ("table", "default"), "gone": ("table", "default"),
    }


def test_product_and_territory_marts(spark):
    products = spark.createDataFrame([
        ("1", "Road", "red", 10.0, 4.0, 40.0, True), ("2", "road", None, 0.0, None, None, True), ("3", None, "red", None, 1.0, 19.5, True),
        ("4", "Old", "blue", 99.0, 9.0, 1.0, False),
    ], "product_key string, product_brand string, product_color string, product_price double, product_margin double, product_margin_pct double, _is_current boolean")
    assert rows(marts.agg_products(products)) == [(3, 2, 1, 5.0, 0.0, 10.0, 2.5, 29.75, 1)]
    assert rows(marts.agg_products(products.limit(0))) == [(0, 0, 0, None, None, None, None, None, 0)]
    places = spark.createDataFrame([("North", "A", "X", True), ("north", "A", None, True), ("Gone", "B", "Y", False)],
                                   "region string, country string, continent string, _is_current boolean")
    assert rows(marts.agg_territories(places)) == [(2, 1, 1)]


def test_checks_return_the_violating_rows(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3), (None, 3)], "sale_key string, territory_key long")
    assert [r[:2] for r in rows(check_unique_sale_key(fact))] == [("a", 2)]
    lines = fact.selectExpr("null order_date", "sale_key order_number", "1L order_line_item", "1L product_key", "territory_key", "current_timestamp() _extracted_at",
                            "null stock_date", "1L customer_key", "1L order_quantity")
    assert check_not_null_territory(lines).count() == 1

"""Data tests on tables with known faults, and the command that reports them."""

import datetime as dt
import re

import pytest

from starloom.__main__ import main
from starloom.operators.checks import Check, DataTestFailure, check_report, raise_on_failure
from starloom.plans import warehouse

# Made up for the test: 1 and "x" repeat, NULLs repeat too but don't count as values.
FAULTY = [(1, "x", 1.0), (1, "y", None), (1, "x", 2.0), (2, "z", None), (None, None, 1.0), (None, None, 1.0)]
CHECKS = [
    Check("unique", "faulty", "k"), Check("not_null", "faulty", "k"), Check("not_null", "faulty", "v"),
    Check("equal_rowcount", "faulty", None, "clean"), Check("unique", "clean", "k"), Check("not_null", "clean", "k"),
    Check("equal_rowcount", "clean", None, "clean"), Check("unique", "empty", "k"), Check("not_null", "empty", "k"),
]


@pytest.fixture
def tables(spark):
    columns = "k long, t string, v double"
    clean = spark.createDataFrame([(i, str(i), 0.0) for i in range(5)], columns)
    return {"faulty": spark.createDataFrame(FAULTY, columns), "clean": clean, "empty": clean.limit(0)}


def test_failures_of_each_check_in_one_scan_of_each_table(spark, tables):
    report = check_report(spark, CHECKS, tables)
    assert [tuple(r) for r in report.collect()] == [
        ("unique", "faulty", "k", 1, "fail"), ("not_null", "faulty", "k", 2, "fail"), ("not_null", "faulty", "v", 2, "fail"),
        ("equal_rowcount", "faulty", None, 1, "fail"), ("unique", "clean", "k", 0, "pass"), ("not_null", "clean", "k", 0, "pass"),
        ("equal_rowcount", "clean", None, 0, "pass"), ("unique", "empty", "k", 0, "pass"), ("not_null", "empty", "k", 0, "pass"),
    ]
    plan = check_report(spark, CHECKS[:7], tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("LogicalRDD|LocalRelation", plan)) == 2
    with pytest.raises(DataTestFailure, match=r"4 data test\(s\) failed: unique\(faulty.k\)"):
        raise_on_failure(report)


def test_several_unique_columns(spark, tables):
    checks = [Check("unique", "faulty", "t"), Check("unique", "faulty", "k"), Check("unique", "faulty", "v"), Check("not_null", "faulty", "v"),
              Check("equal_rowcount", "faulty", None, "faulty")]
    assert [r.failures for r in check_report(spark, checks, tables).collect()] == [1, 1, 1, 2, 0]
    assert check_report(spark, [], tables).count() == 0
    with pytest.raises(ValueError, match="unknown check kind 'odd'"):
        check_report(spark, [Check("odd", "faulty", "k")], tables)


def test_the_command_exits_with_1_when_a_check_fails(spark, sf0001, tables, monkeypatch, capsys):
    monkeypatch.setattr(warehouse.Warehouse, "tables", lambda self: tables)
    for checks, code in ((CHECKS, 1), (CHECKS[4:], 0)):
        monkeypatch.setattr(warehouse, "DECLARED_CHECKS", checks)
        try:
            assert main(["--date", dt.date(2023, 1, 10).isoformat(), "test", sf0001]) == code
        finally:
            spark.conf.unset("spark.starloom.date")
    assert "unique(faulty.k)" in capsys.readouterr().err

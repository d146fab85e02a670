"""Data tests.

``check_*`` functions return the violating rows; a test passes when there are
none. A report needs only their numbers, and gets all of a table in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts (``n``)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with both counts and their difference when they differ, else none.

    Each side is a one-row global aggregate; they are joined on a constant key
    so that no cross join is planned.
    """
    ca = a.agg(F.count(F.lit(1)).alias("a_rows")).withColumn("_k", F.lit(1))
    cb = b.agg(F.count(F.lit(1)).alias("b_rows")).withColumn("_k", F.lit(1))
    both = ca.join(cb, "_k").drop("_k")
    return both.filter(F.col("a_rows") != F.col("b_rows")).select(
        "a_rows", "b_rows", (F.col("b_rows") - F.col("a_rows")).alias("difference")
    )


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is unique, not_null or equal_rowcount."""

    kind: str
    table: str
    column: str | None = None
    compare_to: str | None = None


REPORT_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), True),
        StructField("failures", LongType(), False),
        StructField("status", StringType(), False),
    ]
)


def table_figures(name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """(figure, n): the failures of each column check of one table, and its row count, from one scan.

    Rows are grouped by the column that has to be unique, which also adds up
    NULLs and rows. Further unique columns are grouped along with the first, as
    text under their own names.
    """
    unique = sorted({c.column for c in checks if c.kind == "unique"})
    filled = sorted({c.column for c in checks if c.kind == "not_null"})
    nulls = [F.col(c).isNull().cast("int").alias(f"_null_{i}") for i, c in enumerate(filled)]
    if len(unique) > 1:
        # Only the first of a row's values brings its NULLs and the row itself along.
        values = F.posexplode(F.array(*[F.col(c).cast("string") for c in unique])).alias("_column", "_value")
        rows = df.select(*nulls, values)
        first = F.col("_column") == 0
    else:
        rows = df.select(*nulls, F.lit(0).alias("_column"), (F.col(unique[0]) if unique else F.lit(None)).alias("_value"))
        first = F.lit(True)
    sums = [F.sum(F.when(first, F.col(f"_null_{i}"))).alias(f"_null_{i}") for i in range(len(filled))]
    groups = rows.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n"), F.count_if(first).alias("_rows"), *sums)
    repeated = F.col("_value").isNotNull() & (F.col("_n") > 1)
    figures = {f"unique {c}": F.count_if(repeated & (F.col("_column") == i)) for i, c in enumerate(unique)}
    figures |= {f"not_null {c}": F.sum(f"_null_{i}") for i, c in enumerate(filled)} | {"rows": F.sum("_rows")}
    entries = [F.struct(F.lit(f"{name} {k}").alias("figure"), F.coalesce(v, F.lit(0)).cast("bigint").alias("n")) for k, v in figures.items()]
    return groups.agg(F.array(*entries).alias("_figures")).select(F.inline("_figures"))


def check_report(spark: SparkSession, checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check; one row each with its failure count and status.

    Failures are repeated values for unique, rows for not_null, and 1 for
    tables of unequal row counts. Every check is reported even when an earlier
    one fails.
    """
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    names = dict.fromkeys(name for c in checks for name in (c.table, c.compare_to) if name)
    figures = reduce(DataFrame.union, [table_figures(name, tables[name], [c for c in checks if c.table == name]) for name in names])
    found = figures.agg(F.map_from_entries(F.collect_list(F.struct("figure", "n"))).alias("found"))

    def failures(c: Check) -> Column:
        if c.kind == "equal_rowcount":
            return (F.col("found")[f"{c.table} rows"] != F.col("found")[f"{c.compare_to} rows"]).cast("bigint")
        if c.kind not in ("unique", "not_null"):
            raise ValueError(f"unknown check kind {c.kind!r}")
        return F.col("found")[f"{c.table} {c.kind} {c.column}"]

    rows = [
        F.struct(
            F.lit(c.kind).alias("check_name"),
            F.lit(c.table).alias("table_name"),
            F.lit(c.column).cast("string").alias("column_name"),
            failures(c).alias("failures"),
        )
        for c in checks
    ]
    out = found.select(F.inline(F.array(*rows)))
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


class DataTestFailure(AssertionError):
    """Raised when a data test report holds a failing check."""


def raise_on_failure(report: DataFrame) -> None:
    """Signal overall failure when any check failed."""
    failed = report.filter(F.col("status") == "fail").select("check_name", "table_name", "column_name")
    rows = failed.collect()
    if rows:
        names = ", ".join(f"{r.check_name}({r.table_name}.{r.column_name})" for r in rows)
        raise DataTestFailure(f"{len(rows)} data test(s) failed: {names}")

"""The calendar dimension: one row per day with names, period bounds, flags
and the April-to-March fiscal calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import fiscal_month, fiscal_quarter, fiscal_year, week_of_year_sunday

CALENDAR_START = dt.date(2000, 1, 1)

# Fixed-date holidays as (month, day): New Year's Day, Independence Day, Christmas Day.
HOLIDAYS = [(1, 1), (7, 4), (12, 25)]


def days_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, none if start > end.

    Built from ``spark.range`` so the days are generated in parallel tasks
    rather than exploded from one array.
    """
    n = (end - start).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("calendar_date"))
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))


def calendar_columns(d: Column) -> list[Column]:
    dow = F.dayofweek(d)
    holiday = F.lit(False)
    for month, day in HOLIDAYS:
        holiday = holiday | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    q_start = F.trunc(d, "quarter")
    return [
        d.alias("calendar_date"),
        F.year(d).cast("bigint").alias("calendar_year"),
        F.month(d).cast("bigint").alias("calendar_month"),
        F.dayofmonth(d).cast("bigint").alias("calendar_day"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).cast("bigint").alias("calendar_quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        week_of_year_sunday(d).alias("calendar_week"),
        dow.cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.when(dow == 1, 7).otherwise(dow - 1).cast("bigint").alias("day_of_week_iso"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        (F.datediff(F.last_day(d), F.trunc(d, "month")) + 1).cast("bigint").alias("days_in_month"),
        q_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q_start, 2)).alias("last_day_of_quarter"),
        F.make_date(F.year(d), F.lit(1), F.lit(1)).alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        dow.isin(1, 7).alias("is_weekend"),
        holiday.alias("is_holiday"),
        (F.last_day(d) == d).alias("is_last_day_of_month"),
        F.when(dow == 1, 7).otherwise(dow - 1).cast("bigint").alias("day_name_sort"),
        F.month(d).cast("bigint").alias("month_sort"),
        F.quarter(d).cast("bigint").alias("quarter_sort"),
        fiscal_year(d).alias("fiscal_year"),
        fiscal_month(d).alias("fiscal_month"),
        fiscal_quarter(d).alias("fiscal_quarter"),
    ]


def calendar_end(as_of: dt.date) -> dt.date:
    """31 December of the ``as_of`` year."""
    return dt.date(as_of.year, 12, 31)


def dim_dates(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar from ``start`` to the end of the ``as_of`` year, sorted by date."""
    days = days_between(spark, start, calendar_end(as_of))
    return days.select(*calendar_columns(F.col("calendar_date"))).orderBy("calendar_date")


def dim_dates_extend(spark: SparkSession, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Days after the latest one held, up to the end of the ``as_of`` year."""
    latest = calendar.agg(F.max("calendar_date")).first()[0]
    start = CALENDAR_START if latest is None else latest + dt.timedelta(days=1)
    days = days_between(spark, start, calendar_end(as_of))
    return days.select(*calendar_columns(F.col("calendar_date")))

"""Raw extracts as landed before staging, read with declared schemas.

Column names keep the source system's PascalCase.  Reading with a declared
schema makes a changed or mistyped file fail at the scan instead of producing
silently different columns downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, T, DT = StringType(), LongType(), DoubleType(), TimestampType(), DateType()

EXTRACT_SCHEMAS: dict[str, StructType] = {
    "customer_lookup": _schema(
        ("CustomerKey", L), ("Prefix", S), ("FirstName", S), ("LastName", S),
        ("BirthDate", DT), ("MaritalStatus", S), ("Gender", S), ("EmailAddress", S),
        ("AnnualIncome", D), ("TotalChildren", L), ("EducationLevel", S),
        ("Occupation", S), ("HomeOwner", S), ("ExtractedAt", T),
    ),
    "product_lookup": _schema(
        ("ProductKey", L), ("ProductSubcategoryKey", L), ("ProductSKU", S),
        ("ProductName", S), ("ModelName", S), ("ProductDescription", S),
        ("ProductColor", S), ("ProductSize", S), ("ProductStyle", S),
        ("ProductCost", D), ("ProductPrice", D), ("ExtractedAt", T),
    ),
    "product_category_lookup": _schema(
        ("ProductCategoryKey", L), ("CategoryName", S), ("ExtractedAt", T),
    ),
    "product_subcategory_lookup": _schema(
        ("ProductSubcategoryKey", L), ("SubcategoryName", S),
        ("ProductCategoryKey", L), ("ExtractedAt", T),
    ),
    "territory_lookup": _schema(
        ("SalesTerritoryKey", L), ("Region", S), ("Country", S), ("Continent", S),
        ("ExtractedAt", T),
    ),
    "sales_extract": _schema(
        ("OrderDate", DT), ("StockDate", DT), ("OrderNumber", S), ("ProductKey", L),
        ("CustomerKey", L), ("TerritoryKey", L), ("OrderLineItem", L),
        ("OrderQuantity", L), ("SourceFile", S), ("ExtractedAt", T),
    ),
    "returns_extract": _schema(
        ("ReturnDate", DT), ("TerritoryKey", L), ("ProductKey", L),
        ("ReturnQuantity", L), ("ExtractedAt", T),
    ),
    "return_lines_extract": _schema(
        ("ReturnKey", L), ("ReturnDate", DT), ("OrderNumber", S), ("OrderLineItem", L),
        ("ProductKey", L), ("ReturnQuantity", L), ("ExtractedAt", T),
    ),
    "job_history": _schema(
        ("job_id", S), ("user_email", S), ("creation_time", T), ("statement_type", S),
        ("state", S), ("total_bytes_processed", L), ("total_slot_ms", L),
        ("error_reason", S),
    ),
    "table_storage": _schema(
        ("project_id", S), ("table_schema", S), ("table_name", S), ("creation_time", T),
        ("total_rows", L), ("total_logical_bytes", L),
    ),
    "catalog_columns": _schema(
        ("table_name", S), ("column_name", S), ("ordinal_position", L), ("data_type", S),
        ("character_maximum_length", L),
    ),
    "metrics_history": _schema(
        ("table_name", S), ("row_count", L), ("column_count", L),
        ("recommended_materialization", S), ("last_updated", T),
    ),
    "lineage_edges": _schema(("model", S), ("source_model", S)),
}


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed extract (Parquet) with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(source_dir, name))


#: How CSV files hold text without loss: quotes are doubled, backslashes and
#: line breaks stand for themselves, and white space at both ends counts.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Stands for NULL while a file is parsed, so that "" stays an empty text. No text in a file may equal it.
_NULL = "\ue000NULL\ue000"


def read_seed_csv(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Load a raw CSV extract with a header, failing on malformed rows.

    A field without anything is NULL, a quoted one without anything is empty
    text. Timestamps may take any ISO form. One task reads a file whole, as line
    breaks may lie in texts, so large extracts should come as several files.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue=_NULL, emptyValue="", mode="FAILFAST", enforceSchema="false")
    # Folders named after a column's values would add that column.
    return reader.schema(EXTRACT_SCHEMAS[name]).csv(path).select(*EXTRACT_SCHEMAS[name].names)


#: A file of so many rows is small enough for the one task that reads it.
CSV_FILE_ROWS = 500_000


def write_csv(rows: DataFrame, path: str, by: str | None = None) -> None:
    """Write rows as CSV files that :func:`read_seed_csv` reads without loss.

    With ``by``, the rows of each value of that column get files of their own.
    No file grows with the table, since one task reads a file whole.
    """
    if by:
        rows = rows.withColumn("_file", F.col(by))
    writer = rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", nullValue="", emptyValue='""')
    (writer.partitionBy("_file") if by else writer).csv(path)


def union_extracts(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of same-shaped extracts, matched by column name; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)

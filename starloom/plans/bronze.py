"""Bronze tables: raw extracts delivered as CSV files, loaded unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.extracts import read_seed_csv
from starloom.sources.store import TableStore


def load_bronze(store: TableStore, extract: str, path: str | list[str], run_ts: dt.datetime) -> DataFrame:
    """Replace the bronze table of ``extract`` with the rows of all files at ``path``.

    Names and types are those declared for the extract. A malformed row fails
    the load, and the table stays as it was.
    """
    rows, table = read_seed_csv(store.spark, path, extract), f"bronze_{extract}"
    location = store.write_version(rows, table, run_ts)
    store.log_runs(table, [run_ts], location, layer="bronze", description=f"{extract} as delivered", schema=rows.schema)
    return store.read(table)


def column_profile(table: DataFrame) -> DataFrame:
    """One row for each column: its rows, NULLs, distinct values and characters of text.

    ``text_length`` is NULL for columns of other types than text. All columns
    are profiled in one scan; distinct values are counted exactly.
    """
    figures = []
    for name, kind in table.dtypes:
        length = F.coalesce(F.sum(F.char_length(name)), F.lit(0)) if kind == "string" else F.lit(None)
        figures.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
                F.count_distinct(name).alias("distinct_count"),
                length.cast("bigint").alias("text_length"),
            )
        )
    return table.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))

"""Every job that has DuckDB SQL returns the same rows as that SQL."""

import pytest

from conftest import data_dir
from starloom import jobs
from starloom.plans import duckdb_sql
from tablecmp import diff, duckdb_columns, duckdb_rows

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(duckdb_sql)
    if n.endswith("_SQL") and hasattr(jobs, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, name):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    columns = df.columns
    assert columns == duckdb_columns(d, getattr(duckdb_sql, name.upper() + "_SQL"))
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(d, getattr(duckdb_sql, name.upper() + "_SQL"), columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got)} vs {len(want)} rows\nonly in job: {only_spark}\nonly in SQL: {only_sql}"
    )

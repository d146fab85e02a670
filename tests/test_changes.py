"""Changes between two states of a table, and a warehouse that a later run goes on with."""

import datetime as dt
from hypothesis import strategies as st
from starloom.plans.calendar import dim_dates
from starloom.plans.warehouse import Warehouse
from starloom.sources.store import TableStore

ROWS = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "a"]), st.sampled_from([None, 0.5, 2.0])), max_size=8)


def test_a_warehouse_sees_what_had_been_extracted(spark, sf0001):
    until = dt.datetime(2022, 11, 1, 1, tzinfo=dt.timezone.utc)
    extract = Warehouse(spark, sf0001, TableStore.scratch(spark, "until"), until=until).extract("territory_lookup")
    assert sorted(r[0].month for r in extract.select("ExtractedAt").distinct().collect()) == [10, 11]

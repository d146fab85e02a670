"""Property tests: random extract sequences against the run-by-run simulation."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import replay
from starloom.operators.incremental import first_seen_replay
from starloom.operators.scd2 import scd2_apply

RUNS = [dt.datetime(2022, 10, 1, 1), dt.datetime(2022, 11, 1, 1), dt.datetime(2022, 12, 1, 1),
        dt.datetime(2023, 1, 1, 1)]

# One extract row: key (NULL allowed), a checked value and an unchecked value.
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B"])),
    st.integers(0, 1),
)
extracts = st.lists(st.lists(row, max_size=7), min_size=1, max_size=4)


def _rows(seq):
    out = []
    for i, extract in enumerate(seq):
        for k, v, u in extract:
            out.append({"k": k, "v": v, "u": u, "ExtractedAt": RUNS[i]})
    return out


def _stage(r, t):
    return {"k": r["k"], "v": r["v"], "u": r["u"]}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=extracts)
def test_history_matches_simulation(spark, seq):
    rows = _rows(seq)
    # Every run exists even when its extract is empty: all keys are absent.
    runs = spark.createDataFrame([(RUNS[i],) for i in range(len(seq))], "run_ts timestamp")
    src = spark.createDataFrame([(r["k"], r["v"], r["u"], r["ExtractedAt"]) for r in rows],
                                "k long, v string, u long, run_ts timestamp")
    got = scd2_apply(src, runs, "k", ["v", "u"], ["v"], run_col="run_ts").collect()
    expected = replay.scd2(
        [dict(r) for r in rows] + [{"k": None, "v": None, "u": None, "ExtractedAt": RUNS[i]}
                                   for i in range(len(seq))],
        "k", ["v", "u"], ["v"], _stage,
    )
    cols = ["k", "v", "u", "valid_from", "valid_to"]
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(
        tuple(e[c] for c in cols) for e in expected)
    for k in {r["k"] for r in got}:
        spans = sorted((r["valid_from"], r["valid_to"]) for r in got if r["k"] == k)
        assert sum(1 for _, to in spans if to is None) <= 1
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to <= b_from


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=extracts)
def test_new_keys_staging_matches_simulation(spark, seq):
    rows = _rows(seq)
    src = spark.createDataFrame([(r["k"], r["v"], r["u"], r["ExtractedAt"]) for r in rows],
                                "k long, v string, u long, ExtractedAt timestamp")
    got = first_seen_replay(src, "k", "ExtractedAt").collect()
    expected = replay.new_keys_load(rows, "k", lambda r, t: {**r, "ExtractedAt": t})
    cols = ["k", "v", "u", "ExtractedAt"]
    assert Counter(tuple(r[c] for c in cols) for r in got) == Counter(
        tuple(e[c] for c in cols) for e in expected)


def test_rows_of_a_run_are_not_gathered_to_find_its_place(spark):
    # Runs are few, but Spark may reckon them too large to be sent to every task.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    held = spark.conf.get(threshold)
    source = spark.createDataFrame([(1, "a", RUNS[0]), (1, "b", RUNS[1]), (2, "a", RUNS[0])], "k long, v string, ts timestamp")
    try:
        spark.conf.set(threshold, "-1")
        history = scd2_apply(source, source.select("ts"), "k", ["v"], ["v"], run_col="ts")
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and ("_run#" in line or "_close_idx#" in line)]
        versions = {(r.k, r.v, r.valid_from, r.valid_to) for r in history.collect()}
    finally:
        spark.conf.set(threshold, held)
    assert versions == {(1, "a", RUNS[0], RUNS[1]), (1, "b", RUNS[1], None), (2, "a", RUNS[0], RUNS[1])}

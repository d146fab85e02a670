"""Fill-in-the-middle texts against a version that splits texts into units."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.fill_in_middle import cut_points, fill_in_middle, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.lists(st.tuples(st.text(st.sampled_from(" \t\n\x0b\r\x0e\x08!ab<é\x85\xa0漢　\U0001f600")),
                          st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)), min_size=1), st.integers(0, 3))
def test_cuts_of_any_texts(rows, skipped):
    texts, first, second = zip(*rows)
    column = pa.array(["é " * skipped, *texts], pa.string())[1:]
    units, before, between = cut_points(column, np.array(first), np.array(second))
    for i, text in enumerate(texts):
        parts = UNITS.findall(text)
        low, high = sorted((first[i] % (len(parts) + 1), second[i] % (len(parts) + 1)))
        assert (units[i], before[i], between[i]) == (len(parts), len("".join(parts[:low])), len("".join(parts[low:high])))


def test_rows_and_restored_texts(spark):
    # Made up for the test: markers, white space of several kinds and a very long text.
    texts = [None, "", " ", "  \n", "a", " é x", "漢字 \U0001f600\t\x0b b  ", "a<P>b c", "<S", "x\xa0y　z \x85", "a b c d e f g h " * 9,
             "<" * 9 + " S> M>", "word  " * 200_000]
    rows = [(None if k == 39 else i * 40 + k, text, "n", "form") for i, text in enumerate(texts) for k in range(40 if len(text or "") < 1e6 else 4)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, n string, form string")
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    want = sorted((repr((doc_id, *plainly(doc_id, text), text or "")) for doc_id, text, *_ in rows + rows[:5]))
    assert sorted(repr(tuple(row)) for row in made) == want
    assert {row.form for row in made} == {"plain", "psm", "spm"}


def test_shares_and_empty_table(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    assert {row.form for row in fill_in_middle(docs, percent=100, suffix_first_percent=0).collect()} == {"psm"}
    assert {row.form for row in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle(docs.limit(0)).count() == 0

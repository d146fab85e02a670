"""Encoding, decoding and counting against the sentencepiece library itself."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.piece_encoding import PieceEncoder, decode_texts, encode_texts
from starloom.llm.pieces import load_model
from starloom.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")

# Made up for the test: spaces, marks and control strings that encoders trip over.
ODD = [
    None, "", " ", "  ", "\n", " \n ", "a", " a", "a ", "a  b   c                 d", "▁", "a▁b", "▁▁ a",
    "<s> </s> <unk> <0x0A>", "tab\tand\r\nline", "é ü ß ñ 漢字 \U0001f600\U0001f469‍\U0001f680", "﻿ 　x",
    "A" * 5000, "aaaaaaaaabaaaaaaaa" * 50, "0123456789" * 30, "=" * 333 + "-" * 77, "\x00\x01\x7f", "ﬁ ① Å é",
    "the " * 3000, " " * 700,
]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL)


def check(encoder, text):
    model = load_model(MODEL)
    ids = model.encode(text or "")
    assert encoder.encode(text).tolist() == ids
    assert encoder.decode(ids) == model.decode(ids)


@pytest.mark.parametrize("text", ODD, ids=range(len(ODD)))
def test_odd_texts(encoder, text):
    check(encoder, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁\nabehinorst.,"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_any_text(encoder, text):
    check(encoder, text)


def test_pieces_in_random_order(encoder):
    chance = random.Random(5)
    pieces = [p for p in encoder.ids if len(p) < 8]
    for _ in range(2000):
        check(encoder, "".join(chance.choices(pieces, k=6)).replace("▁", chance.choice([" ", ""])))


def test_long_pre_tokens_are_not_remembered(spark):
    # Made up for the test: lines without spaces, each a pre-token of its own.
    lines = ["".join(chr(0x4E00 + (i * 7 + k) % 3000) for k in range(400)) for i in range(300)]
    own = PieceEncoder(MODEL)
    for line in lines:
        check(own, line)
    assert sum(map(len, own.recent)) + sum(map(len, own.older)) < 100
    counted = count_tokens(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"), MODEL)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(load_model(MODEL).encode(line)) for i, line in enumerate(lines)}
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_tables(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(ODD)] + [(1, "twice", "x", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, n_tokens int")
    model = load_model(MODEL)
    want = sorted((i, model.encode(t or "")) for i, t, *_ in rows)
    decoded = decode_texts(encode_texts(docs, MODEL), MODEL).collect()
    assert sorted((r.doc_id, r.ids) for r in decoded) == want
    assert all(r.text == model.decode(r.ids) for r in decoded)
    together = encode_texts(docs, MODEL, decode=True).collect()
    assert sorted((r.doc_id, r.ids, r.text) for r in together) == sorted((r.doc_id, r.ids, r.text) for r in decoded)
    counted = count_tokens(docs, MODEL, limit=2000, entries=5).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == sorted((i, len(ids)) for i, ids in want)
    assert sorted((r.doc_id, r.n_bytes, r.over_limit) for r in counted) == sorted(
        (i, len((t or "").encode()), len(model.encode(t or "")) > 2000) for i, t, *_ in rows
    )
    empty = docs.limit(0)
    assert encode_texts(empty, MODEL).count() == 0 and count_tokens(empty, MODEL).count() == 0

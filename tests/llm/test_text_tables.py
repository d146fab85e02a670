"""Text operators on small made-up tables, odd rows included."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from starloom.llm.chat_format import chat_segments, conversation_digests, read_turn
from starloom.llm.components import connected_components
from starloom.llm.decontamination import leaked_items, tiled_words
from starloom.llm.fingerprints import fingerprint, likeness
from starloom.llm.near_duplicates import band_hashes, near_duplicates, rows_in_band, signature
from starloom.llm.page_text import main_text, page_texts
from starloom.llm.resampling import BUCKETS, NO_WORDS, largest, log_ratios, log_weight, n_gram_buckets, resample
from starloom.llm.scratch import Scratch
from starloom.llm.secret_scan import redact_secrets, scan_secrets
from starloom.llm.toxicity import score_toxicity
from starloom.llm.words import letter_word_hashes, word_hashes, words

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, score double"


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, len(t or ""), None, None) for i, t in texts], DOCS)


def made_up_text(chance, n):
    return " ".join(chance.choice(["stone", "river", "cloud", "Lamp", "été"]) + str(chance.randrange(400)) for _ in range(n))


def test_words_split_and_hash_alike():
    text = "One two\tONE\r\n two\x0b é É " + "x" * 70_000 + " one"
    assert words(text)[:4] == [b"one", b"two", b"one", b"two"]
    hashes = word_hashes(text)
    assert len(hashes) == len(words(text)) and len(set(hashes.tolist())) == len(set(words(text)))
    assert len(word_hashes(None)) == len(word_hashes(" \n ")) == 0
    assert np.array_equal(letter_word_hashes("Be, quiet!!", 3)[0], letter_word_hashes("be quiet", 3)[0])


def near_copies(chance):
    texts = [(0, None), (1, ""), (2, " \n"), (3, "Two words"), (4, "two  WORDS"), (5, "three other words")]
    for start in (100, 200, 300):
        base = made_up_text(chance, 120).split()
        for i in range(25):
            copy = list(base)
            for _ in range(chance.randrange(7)):
                copy[chance.randrange(len(copy))] = f"edit{chance.randrange(9999)}"
            texts.append((start + i, " ".join(copy)))
    return texts + [(i, made_up_text(chance, 60)) for i in range(400, 420)] + [(100, texts[6][1])]


@pytest.mark.parametrize("block_shingles", [4_000_000, 900])
def test_near_duplicates_equal_all_pairs(spark, block_shingles):
    texts = near_copies(random.Random(3))
    sets, group = {}, {i: i for i, _ in texts}
    for i, text in texts:
        own = [w.lower() for w in (text or "").split()]
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(documents(spark, texts), block_shingles=block_shingles).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (i, len(sets[i]), group[i], group[i] == i) for i, _ in texts
    )
    assert near_duplicates(documents(spark, [])).count() == 0


def test_corpus_keeps_no_copies_from_80_percent_up(spark):
    base = [f"word{i}" for i in range(104)]
    # Each text has 100 shingles. A new end of n words leaves 100 - n of them shared.
    texts = [(i, " ".join(base[: 104 - n] + [f"end{i}x{k}" for k in range(n)])) for i, n in ((1, 0), (2, 11), (3, 12))]
    docs = documents(spark, texts)
    assert [r.doc_id for r in keep_one_of_each_group(spark, docs, "").orderBy("doc_id").collect()] == [1, 3]
    assert near_duplicates(docs).filter("kept").count() == 3


def test_corpus_keeps_one_of_repeated_rows_and_null_ids(spark):
    one, two, three = (made_up_text(random.Random(i), 40) for i in range(3))
    texts = [(None, one), (7, one), (7, one), (5, one), (None, two), (None, two), (7, three), (8, ""), (8, ""), (None, None), (None, None)]
    kept = keep_one_of_each_group(spark, documents(spark, texts), "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(5, one), (None, two), (7, three), (8, ""), (None, None)], key=str)


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_threshold_share_a_band(percent):
    chance, missed = np.random.default_rng(5), 0
    rows = rows_in_band(percent, 1e-4)
    for _ in range(5000):
        values = chance.integers(0, 2**63, 100, dtype=np.uint64)
        one, other = (band_hashes(signature(v), rows) for v in (values, values[:percent]))
        missed += not (one == other).any()
    assert missed <= 3


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    links = spark.createDataFrame(pairs, "node bigint, other bigint")
    found = {r.node: r.component for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_leaks_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    halves = " ".join(item[5:]) + " filler words between " + " ".join(item[:5])
    texts = [(1, "so: " + " ".join(item).upper() + "!"), (2, halves), (3, " ".join(item[:5])), (4, None), (5, ""), (6, "short one")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "Short one")], "item_id int, text string")
    for slice_words in (1, 1000):
        found = leaked_items(documents(spark, texts), benchmark, slice_words=slice_words).collect()
        assert sorted((r.doc_id, r.item_id, r.tiled_words) for r in found) == [(1, 7, 10), (2, 7, 10), (6, 10, 2)]
    assert leaked_items(documents(spark, []), benchmark).count() == leaked_items(documents(spark, texts), benchmark.limit(0)).count() == 0
    repeated = np.array([1] * 40, dtype=np.uint64)
    assert tiled_words(repeated, repeated[:12]) == 12 and tiled_words(repeated[:0], repeated) == 0


def test_toxicity_on_texts_it_never_saw(spark):
    chance = random.Random(1)
    rude = ["vilewordone", "vilewordtwo", "vilewordthree"]  # made up for the test
    texts = [(i, made_up_text(chance, 40) + (" " + " ".join(chance.choices(rude, k=4)) if i % 3 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in texts], "doc_id bigint, quality int, toxic int")
    docs = documents(spark, [*texts, (1000, None), (1001, "")])
    found = score_toxicity(docs, labels).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(found) == 602 and held_out
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(r.predicted == 0 for r in found if r.doc_id >= 1000)
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_secrets_are_found_and_masked(spark):
    chance = random.Random(2)
    keys = ["".join(chance.choices("0123456789abcdef", k=40)) for _ in range(60)]  # made up, no real credentials
    texts = [(i, f'set token = "{key}" here') for i, key in enumerate(keys)]
    texts += [(100 + i, f"card {chance.randrange(10**15, 10**16)} and commit sha1 {key}") for i, key in enumerate(keys)]
    texts += [(300, None), (301, ""), (302, "averyveryverylongword"), (303, f"token={keys[0]} token={keys[0]}")]
    docs = documents(spark, texts)
    found = scan_secrets(docs)
    assert {r.doc_id for r in found.filter("is_secret").collect()} == {*range(60), 303}
    clean = {r.doc_id: r for r in redact_secrets(docs, found).collect()}
    assert len(clean) == len(texts) and clean[0].text == 'set token = "[secret]" here' and clean[0].n_chars == 27
    assert clean[303].text == "token=[secret] token=[secret]" or keys[0] not in clean[303].text
    assert clean[300].text is None and clean[100].text == texts[60][1] and redact_secrets(docs, found).columns == docs.columns
    assert scan_secrets(docs.limit(0)).count() == 0


def test_secrets_are_found_among_many_copies(spark):
    chance = random.Random(6)
    keys = ["".join(chance.choices("0123456789abcdef", k=40)) for _ in range(30)]  # made up, no real credentials
    texts = [f'set token = "{key}" here' for key in keys[:10]] + [f"commit sha1 {key}" for key in keys[10:]]
    found = scan_secrets(documents(spark, enumerate(texts * 50)), rows=40)
    assert {r.candidate for r in found.filter("is_secret").collect()} == set(keys[:10])
    assert found.count() == 50 * len(keys)


def test_fingerprints_add_up(spark):
    one = "\n".join(f"paragraph {i} has its own words, number {i * i}" for i in range(40))
    rows = [(1, one), (2, "\n".join(reversed(one.split("\n")))), (3, one[: len(one) * 3 // 4] + "other " * 60), (4, None), (5, "")]
    rows += [(6, line) for line in one.split("\n")] + [(7, "something else entirely, with no word run in common " * 20)]
    found = fingerprint(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"])
    prints = {r.doc_id: (r.exact, r.counts, r.runs) for r in found.collect()}
    assert prints[1] == prints[2] == prints[6] != prints[3] and prints[4] == prints[5] != prints[1]
    table = found.select("doc_id", F.struct("exact", "counts", "runs").alias("own"))
    pairs = table.crossJoin(table.select(F.col("doc_id").alias("to"), F.col("own").alias("other")))
    near = {(r.doc_id, r.to): r.near for r in pairs.select("doc_id", "to", likeness("own", "other").alias("near")).collect()}
    assert near[1, 2] == near[4, 5] == 1.0 and near[1, 3] > 0.5 > 0.35 > near[1, 7] and near[1, 4] == 0.0


def test_chat_is_read_back(spark):
    marks = r"\### Assistant: </turn> ok \\ ### </turn>"  # made up to test escaping
    rows = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", None), (2, None, None, "x"), (3, 0, "USER", "a\nb"), (3, 1, "Assistant", "ok")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    segments = chat_segments(turns)
    formatted = {}
    for r in sorted(segments.collect()):
        formatted[r.conv_id, r.turn_number] = formatted.get((r.conv_id, r.turn_number), "") + r.text
    assert read_turn(formatted[1, 2]) == ("assistant", marks) and read_turn(formatted[2, 1]) == ("", "x")
    assert read_turn(formatted[3, 1]) == ("USER", "a\nb") and read_turn(formatted[3, 2]) == ("Assistant", "ok")
    found = {r.conv_id: r for r in conversation_digests(segments).collect()}
    assert [(found[i].n_turns, found[i].loss_chars, found[i].in_order) for i in (1, 2, 3)] == [(2, len(marks), True), (2, 0, False), (2, 2, True)]
    assert conversation_digests(chat_segments(turns.limit(0))).count() == 0


PAGE = """<html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body>
<div class="cookie-notice">We use cookies, and more cookies, and so on.</div><nav><ul><li>Home<li>News</ul></nav>
<div id=main><h1>A  title</h1><p>First &amp; longest, with <b>bold</b> text; it goes on, and on, for a while.<p>Short.
<aside>Read also, this, and that, and more of it.</aside><ul><li>one<li>two</ul><p>Last line,<br>broken.</div>
<section class="comments"><p>I, as a reader, think that this is a very long comment, really.</p></section>
<footer>&copy; 2020, all rights.</footer></body></html>"""


def test_pages(spark):
    want = "A title\nFirst & longest, with bold text; it goes on, and on, for a while.\nShort.\none\ntwo\nLast line, broken."
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "plain &lt;text&gt;"), (5, "u", "<nav>menu</nav>")]
    found = page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in found) == [(1, len(want)), (2, 0), (3, 0), (4, 2), (5, 0), (5, 12)]


def test_page_with_its_article_in_sibling_divs():
    first, second = ("This sentence, as made up, fills the page. " * n for n in (21, 7))
    page = f"<body><nav>Home</nav><div><div><p>{first}</p></div><div><p>{second}</p><p>Short.</p></div></div></body>"
    assert main_text(page) == f"{first.strip()}\n{second.strip()}\nShort."


def test_resampling_prefers_good_documents(spark):
    chance = random.Random(4)
    good = [(i, made_up_text(chance, 50)) for i in range(300)]
    junk = [(i, " ".join(f"junk{chance.randrange(50)}" for _ in range(50))) for i in range(300, 600)]
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 600, 3)], "doc_id bigint, quality int, toxic int")
    docs = documents(spark, [*good, *junk, (600, None), (601, "")])
    drawn = [r.doc_id for r in resample(docs, labels).collect()]
    assert len(drawn) == len(set(drawn)) == 301 and sum(i < 300 for i in drawn) > 285
    assert resample(docs.limit(1), labels).count() == 0 and resample(docs.limit(1), labels, share=1.0).count() == 1
    assert resample(docs, labels.limit(0)).count() == 301 and resample(docs.limit(0), labels).count() == 0


def test_weights_are_the_ratio_of_both_models(spark):
    # Made up for the test: two texts, of which the first is the target.
    texts = ["good words are good", "bad words are bad and many"]
    counts = [np.bincount(n_gram_buckets(text), minlength=BUCKETS) for text in texts]
    ratios = log_ratios(counts[0], counts[0] + counts[1])
    likelihood = lambda text, own: sum(np.log((own[b] + 1) / (own.sum() + BUCKETS)) for b in n_gram_buckets(text))
    weights = log_weight(ratios).func(pd.Series([*texts, "", None]))
    assert np.allclose(weights[:2], [likelihood(text, counts[0]) - likelihood(text, sum(counts)) for text in texts])
    assert list(weights[2:]) == [NO_WORDS] * 2


def test_largest_rows_with_ties(spark):
    table = spark.range(50_000).select("id", (F.col("id") % 1000).cast("double").alias("v"))
    found = largest(table, "v", "id", 20_025).collect()
    assert len(found) == 20_025 and min(r.v for r in found) == 599.0 and sum(r.v == 599.0 for r in found) == 25

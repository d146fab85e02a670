"""Dropping shared lines against a version that compares all lines of all texts."""

from collections import defaultdict

from starloom.llm.line_dedup import drop_shared_lines

WHITE_SPACE = " \t\n\x0b\x0c\r"
TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plainly(docs, min_chars, min_documents):
    keys = [[line.strip(WHITE_SPACE).translate(TO_LOWER) for line in (text or "").split("\n")] for _, text in docs]
    holders = defaultdict(list)
    for (doc_id, _), own in zip(docs, keys):
        for key in set(own):
            holders[key].append(doc_id)
    out = []
    for (doc_id, text), own in zip(docs, keys):
        lines = (text or "").split("\n")
        left = []
        for line, key in zip(lines, own):
            ids = [i for i in holders[key] if i is not None]
            if len(key) < min_chars or len(holders[key]) < min_documents or not ids or doc_id == max(ids):
                left.append(line)
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out, key=repr)


def test_lines_of_small_texts(spark):
    # Made up for the test: lines that differ in case and white space, and letters that only Unicode lower-cases.
    menu, notice, accents = "Home | News | Contact | About us", "all rights reserved, ÉCOLE", "École " * 5
    docs = [(i, f"{i} first\n  {menu}\t\n{notice if i % 2 else notice.upper()}\n\n{menu.upper()}") for i in range(12)]
    docs += [(20 + i, "\n".join([accents, "é" * 19, "short", menu][i % 4 :])) for i in range(9)]
    docs += [(40, None), (41, ""), (42, menu), (42, menu), (42, f"other\n{menu}"), (None, menu), (None, "only\nhere" * 3), (43, "\n" * 50)]
    docs += [(None, f"no id holds this line {k % 2}") for k in range(8)]
    docs += [(50, "\n".join([menu, "some other long line of text"] * 30_000))]
    table = spark.createDataFrame([(*doc, "x", "y") for doc in docs], "doc_id long, text string, n_lines string, dropped string")
    got = drop_shared_lines(table.repartition(7), min_chars=20, min_documents=4).collect()
    assert sorted((tuple(row) for row in got), key=repr) == plainly(docs, 20, 4)
    assert drop_shared_lines(table.limit(0)).count() == 0

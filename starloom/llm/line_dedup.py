"""Lines that many documents share, such as menus and licence notes, kept once.

Each document's longer lines become rows of a hash and a position. Counting
documents by hash finds the lines to drop, their positions go back to their
documents, and what is left of these is put together again. Texts are moved
once, at the end; until then only hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import Scratch

_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(text: str, min_chars: int) -> tuple[list[int], list[bytes]]:
    """Positions and 128-bit hashes of the lines with at least ``min_chars`` characters.

    White space around a line and the case of A to Z don't count.
    """
    places, hashes = [], []
    for place, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
        key = line.strip(_WHITE_SPACE)
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            places.append(place)
            hashes.append(xxhash.xxh3_128_digest(key))
    return places, hashes


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts less the lines at some positions; null where there are none."""
    kept = []
    for text, places in zip(texts, dropped.to_pylist()):
        gone = set(places or ())
        kept.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
    return pa.array(kept, pa.string())


def _shared_lines(texts: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """(doc_id, text_hash, dropped): positions of the lines that go from each document."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes, news = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                own_places, own_hashes = line_hashes(text.as_py(), min_chars)
                seen: set[bytes] = set()
                news += [not (h in seen or seen.add(h)) for h in own_hashes]
                rows += [row] * len(own_hashes)
                places += own_places
                hashes += own_hashes
            ids = [batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)]
            columns = [*ids, pa.array(places, pa.int32()), pa.array(hashes, pa.binary()), pa.array(news, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "place", "line", "is_first"])

    lines = texts.select("doc_id", "text_hash", "text").mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, place int, line binary, is_first boolean"
    )
    # Sums and maxima are worked out within tasks first, so a line of a third of all documents is no burden.
    shared = lines.groupBy("line").agg(F.count_if("is_first").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = shared.filter((F.col("documents") >= min_documents) & F.col("keeper").isNotNull()).select("line", "keeper")
    # As a table of its own it is broadcast if small; else Spark splits the join where one line has many rows.
    shared = Scratch(texts.sparkSession, "shared-lines").keep(shared, "lines")
    dropped = lines.join(shared, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("dropped"))


def drop_shared_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 40,
    min_documents: int = 5,
) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) for every row, its text without shared lines.

    A line is shared if at least ``min_documents`` rows hold it, white space
    around it and the case of A to Z aside; it stays in the row with the
    largest id, every time it occurs there, and goes from all others. Lines
    with fewer than ``min_chars`` characters always stay. A null or empty text
    is one empty line. Rows with the same id keep the same lines; rows with a
    null id keep none of the shared ones, unless no row with an id holds them.
    Repeated rows come back repeated, other columns are not read, an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    found = _shared_lines(texts, min_chars, min_documents)
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_hash"] == found["text_hash"])
    joined = texts.join(found, same, "left").select(texts["doc_id"], "text", "dropped")
    without = F.arrow_udf(_without, "string")
    return joined.select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce(without(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped"), "text").alias("text"),
    )

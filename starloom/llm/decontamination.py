"""Documents that hold benchmark items, found by greedy string tiling.

A document and an item that share a run of ``SEED_WORDS`` words are compared.
Their longest common run is marked as a tile, then the longest among the words
not yet marked, and so on until no common run of that length is left. An item
counts as leaked when tiles cover enough of its words, in whatever order its
passages come. Words are compared by hash, without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import letter_word_hashes, window_hashes

SEED_WORDS = 5
COVERAGE = 0.8
#: Words of benchmark items that are broadcast at once, 16 bytes each.
SLICE_WORDS = 2_000_000


def _free_windows(hashes: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the word runs that have no marked word."""
    taken = np.concatenate(([0], np.cumsum(marked)))
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return window_hashes(hashes, length)[starts], starts


def tiled_words(doc: np.ndarray, item: np.ndarray, length: int = SEED_WORDS) -> int:
    """Words of the item that greedy string tiling finds in the document.

    Items shorter than ``length`` words have to occur whole.
    """
    length = min(length, len(item))
    if not length or len(doc) < length:
        return 0
    in_doc, in_item = np.zeros(len(doc), dtype=bool), np.zeros(len(item), dtype=bool)
    while True:
        doc_windows, doc_starts = _free_windows(doc, in_doc, length)
        item_windows, item_starts = _free_windows(item, in_item, length)
        order = np.argsort(item_windows, kind="stable")
        low = np.searchsorted(item_windows[order], doc_windows, "left")
        counts = np.searchsorted(item_windows[order], doc_windows, "right") - low
        if not counts.any():
            return int(in_item.sum())
        at_doc = np.repeat(doc_starts, counts)
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at_item = item_starts[order][np.repeat(low, counts) + offsets]
        # Matches that follow each other on one diagonal are one longer match.
        by_diagonal = np.lexsort((at_item, at_doc - at_item))
        at_doc, at_item = at_doc[by_diagonal], at_item[by_diagonal]
        breaks = np.flatnonzero((np.diff(at_doc) != 1) | (np.diff(at_item) != 1)) + 1
        firsts = np.concatenate(([0], breaks))
        lengths = np.diff(np.append(firsts, len(at_doc))) + length - 1
        longest = lengths.max()
        for first in firsts[lengths == longest]:
            d, i = slice(at_doc[first], at_doc[first] + longest), slice(at_item[first], at_item[first] + longest)
            if not in_doc[d].any() and not in_item[i].any():
                in_doc[d] = in_item[i] = True


def _slices(benchmark: DataFrame, slice_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their word hashes, in slices of bounded size."""
    part, size = [], 0
    for row in benchmark.toLocalIterator():
        hashes = letter_word_hashes(row.text, 1)[0]
        if len(hashes):
            part.append((row.item_id, hashes))
            size += len(hashes)
        if size >= slice_words:
            yield part
            part, size = [], 0
    if part:
        yield part


def _search(items, coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = items.value
        lengths = sorted({min(SEED_WORDS, len(hashes)) for _, hashes in known})
        seeds = {}
        for length in lengths:
            own = [i for i, (_, hashes) in enumerate(known) if min(SEED_WORDS, len(hashes)) == length]
            windows = [window_hashes(known[i][1], length) for i in own]
            owners = np.repeat(own, [len(w) for w in windows])
            values = np.concatenate(windows)
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << 20, dtype=bool)
            seen[values >> np.uint64(44)] = True
            seeds[length] = (values[order], owners[order], seen)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc = letter_word_hashes(text, 1)[0]
                met: set[int] = set()
                for length, (values, owners, seen) in seeds.items():
                    windows = window_hashes(doc, length)
                    windows = np.unique(windows[seen[windows >> np.uint64(44)]])
                    low, high = np.searchsorted(values, windows, "left"), np.searchsorted(values, windows, "right")
                    for a, b in zip(low[low < high], high[low < high]):
                        met.update(owners[a:b].tolist())
                for i in sorted(met):
                    item_id, hashes = known[i]
                    found = tiled_words(doc, hashes)
                    if found >= coverage * len(hashes):
                        rows.append((doc_id, item_id, found, len(hashes), found / len(hashes)))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "tiled_words", "item_words", "coverage"])

    return run


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, slice_words: int = SLICE_WORDS
) -> DataFrame:
    """(doc_id, item_id, tiled_words, item_words, coverage) where a document holds an item.

    Documents are read in place, once for each slice of the benchmark; a slice
    is what fits into one broadcast. Null and empty texts hold nothing and are
    held by nothing. Repeated documents or items give repeated rows. Other
    columns are not read, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, tiled_words int, item_words int, coverage double"
    found = spark.createDataFrame([], schema)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    for part in _slices(benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text"), slice_words):
        found = found.union(texts.mapInPandas(_search(spark.sparkContext.broadcast(part), coverage), schema))
    return found

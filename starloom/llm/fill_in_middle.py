"""Fill-in-the-middle texts for training: a text's middle moved to its end.

A unit is a word with the white space before it, or the white space at a
text's end, so cuts never fall inside words. To find the end of the k-th unit
without splitting anything, a batch's UTF-8 bytes are read as 64-bit words.
Arithmetic on whole words marks the last byte of every unit; counting the
marks of each word and searching their running sum leads to the right word,
where the mark itself is picked out.

The drawn cuts depend on a text's id and the seed alone, so a run gives the
same texts however it is split over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _in_bytes(value: int) -> np.uint64:
    """A 64-bit word with the same value in all of its eight bytes."""
    return np.uint64(value * 0x0101010101010101)


_HIGH, _LOW7 = _in_bytes(0x80), _in_bytes(0x7F)
_UP, _LAST = np.uint64(8), np.uint64(56)


def _white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that holds a space or 0x09 to 0x0D."""
    low = words & _LOW7
    other = (low ^ _in_bytes(0x20)) + _LOW7
    control = (low + _in_bytes(0x80 - 0x09)) & ~(low + _in_bytes(0x80 - 0x0E))
    return (~other | control) & ~words & _HIGH


def _unit_ends(words: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    """The high bit of each unit's last byte: before white space, and at each text's end."""
    space = _white_space(words)
    after = space >> _UP
    after[:-1] |= space[1:] << _LAST
    ends = ~space & after & _HIGH
    np.bitwise_or.at(ends, last_bytes >> 3, np.uint64(0x80) << ((last_bytes & 7) << 3).astype(np.uint64))
    return ends


def _running(marks: np.ndarray) -> np.ndarray:
    """Marks before each word, and all of them at the end."""
    return np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])


def _marks_before(marks: np.ndarray, running: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks on bytes before each of ``places``."""
    word, bits = places >> 3, ((places & 7) << 3).astype(np.uint64)
    within = np.append(marks, np.uint64(0))[word] & ((np.uint64(1) << bits) - np.uint64(1))
    return running[word] + np.bitwise_count(within)


def _select(marks: np.ndarray, running: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The byte that holds the mark of each rank, counted from 1."""
    word = np.searchsorted(running, ranks, side="left") - 1
    left, found = marks[word], ranks - running[word]
    for step in range(1, 8):  # clears the lowest marks, up to the one looked for
        left = np.where(found > step, left & (left - np.uint64(1)), left)
    lowest = left & (~left + np.uint64(1))
    return (word << 3) + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def cut_points(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before and between two cuts.

    ``first`` and ``second`` are draws; modulo the number of units plus one,
    they say how many units come before each cut.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base = borders[0]
    borders = borders - base
    size = int(borders[-1])
    words = np.zeros((size >> 3) + 1, dtype=np.uint64)
    if size:
        words.view(np.uint8)[:size] = np.frombuffer(data, dtype=np.uint8)[base : base + size]
    start, end = borders[:-1], borders[1:]
    ends = _unit_ends(words, end[end > start] - 1)
    units_before = _running(ends)
    before = _marks_before(ends, units_before, start)
    units = _marks_before(ends, units_before, end) - before
    cuts = np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0)
    places = np.stack([start, start])
    inner = cuts > 0
    places[inner] = _select(ends, units_before, (before + cuts)[inner]) + 1
    characters = (~words | (words << np.uint64(1))) & _HIGH  # all bytes but 10xxxxxx
    characters_before = _running(characters)
    at = [_marks_before(characters, characters_before, p) for p in (start, *places)]
    return units, at[1] - at[0], at[2] - at[1]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_points(texts, first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays([pa.array(values) for values in found], ["n", "prefix_chars", "middle_chars"])


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, _MARKERS)
    order = F.when(form == "psm", F.array(parts[1], parts[3], parts[2])).otherwise(F.array(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(F.array_join(order, ""))


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row.

    ``n`` is the number of units. Of the texts, ``percent`` in a hundred are
    cut: ``suffix_first_percent`` in a hundred of these take the form "spm",
    the others "psm". Null and empty texts and those that hold a marker
    themselves stay "plain", with no cuts; a null text gives an empty output.
    Null ids share one draw. Repeated rows come back repeated, other columns
    are not read, an empty table gives an empty result.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    first, second, formed, ordered = (F.conv(F.substring(F.sha2(key, 256), at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25))
    text = F.coalesce(text_column, F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (formed % 100 >= percent), "plain")
    cuts = F.arrow_udf(_cuts, "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>")
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        form.when(ordered % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        cuts(text, first, second).alias("cuts"),
    )
    prefix, middle = F.col("cuts.prefix_chars"), F.col("cuts.middle_chars")
    head = F.substring("text", F.lit(1), prefix.cast("int"))
    body = F.substring("text", (prefix + 1).cast("int"), middle.cast("int"))
    tail = F.substring("text", (prefix + middle + 1).cast("int"), F.lit(2**31 - 1))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "cuts.n",
        "form",
        F.when(cut, prefix).alias("prefix_chars"),
        F.when(cut, middle).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), head, F.lit(SUFFIX), tail, F.lit(MIDDLE), body))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), tail, F.lit(PREFIX), head, F.lit(MIDDLE), body))
        .otherwise(F.col("text"))
        .alias("output"),
    )

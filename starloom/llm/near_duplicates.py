"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least ``percent`` hundredths. The work goes in steps
whose cost follows the number of documents, not of pairs:

1. Every text becomes a MinHash signature. Texts with the same shingle set
   form a class, and only one of each class goes on.
2. Classes that agree on all rows of a band share a bucket. A bucket is named
   after its smallest member, and what falls into buckets of the same name is
   compared together. A group beyond ``block_shingles`` is dealt out in blocks
   so that each pair of blocks meets in one task of bounded memory.
3. In a group, signatures are compared a batch at a time. A pair leaves as
   soon as the probability that it reaches the threshold, given the matches so
   far and an even prior, is below ``miss``. The full sets of all survivors
   are then compared. Pairs already connected need no comparison, and a group
   returns one link per document that it connects, never its pairs.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.scratch import Scratch
from starloom.llm.words import mix, shingles

#: Hash functions of a signature; bands share them out.
SIGNATURE_VALUES = 120
PERCENT = 85
MISS = 1e-4
#: Signature values compared between two looks at the posterior.
BATCH = 24
#: Shingles that one block of a group may hold; 8 bytes each, in one task.
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, SIGNATURE_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """For each of the hash functions, its smallest value over the shingles."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 512):
        np.minimum(low, (found[start : start + 512] * _SEEDS[:, None]).min(axis=1), out=low)
    return low


def rows_in_band(percent: int, miss: float) -> int:
    """The longest bands that a pair at the threshold shares none of with a chance of at most ``miss``.

    Long bands bring fewer unlike documents together: 85 percent allows 20
    bands of 6 rows, 80 percent 24 bands of 5.
    """
    for rows in range(SIGNATURE_VALUES, 1, -1):
        if (1 - (percent / 100) ** rows) ** (SIGNATURE_VALUES // rows) <= miss:
            return rows
    return 1


def band_hashes(values: np.ndarray, band_rows: int) -> np.ndarray:
    """One hash for each band of a signature; bands differ in their hashes."""
    bands = len(values) // band_rows
    rows = (values[: bands * band_rows].reshape(bands, band_rows) * _SEEDS[:band_rows]).sum(axis=1, dtype=np.uint64)
    return mix(rows + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _sketch(band_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text)
                if len(found):
                    # Two sums of differently mixed shingles name the set by 128 bits.
                    name = (mix(found).sum(dtype=np.uint64), mix(found ^ _SEEDS[0]).sum(dtype=np.uint64))
                    rows.append((doc_id, len(found), *np.array(name).view(np.int64), band_hashes(signature(found), band_rows)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            table = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
            yield table.astype({"doc_id": "Int64", "set_a": "Int64", "set_b": "Int64"})

    return run


@lru_cache(maxsize=None)
def fewest_matches(compared: int, percent: int, miss: float) -> int:
    """Matches that a pair needs among ``compared`` signature values to stay.

    With an even prior and m matches in n the similarity follows a Beta(m + 1,
    n - m + 1) distribution, and reaches the threshold t with the probability
    that n + 1 trials of chance t succeed at most m times.
    """
    t, below = percent / 100, 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def link_group(ids: list[int], sets: list[np.ndarray], percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links of the group do.

    Returns (document, smallest document of its part) pairs.
    """
    order = np.argsort(np.array(ids), kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    signatures = np.stack([signature(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(flat.max() + 1, dtype=bool)
    part = np.arange(len(ids))
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[part[rest] != part[i]]
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[100 * small >= percent * large]
        matches = np.zeros(len(rest), dtype=int)
        for start in range(0, signatures.shape[1], BATCH):
            if not len(rest):
                break
            end = min(start + BATCH, signatures.shape[1])
            matches = matches + (signatures[rest, start:end] == signatures[i, start:end]).sum(axis=1)
            stay = matches >= fewest_matches(end, percent, miss)
            rest, matches = rest[stay], matches[stay]
        if not len(rest):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        present[own] = True
        # Shared shingles of document i with each survivor, over the full sets.
        lengths = sizes[rest]
        offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        places = np.repeat(starts[rest] - offsets, lengths) + np.arange(lengths.sum())
        shared = np.add.reduceat(present[flat[places]].astype(np.int64), offsets)
        present[own] = False
        linked = rest[100 * shared >= percent * (sizes[i] + lengths - shared)]
        if len(linked):
            joined = np.unique(np.append(part[linked], part[i]))
            part[np.isin(part, joined)] = joined[0]
    return [(ids[i], ids[p]) for i, p in enumerate(part) if p != i]


def _link_groups(percent: int, miss: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda row: row[:3]):
            sets = {row[3]: shingles(row[4]) for row in group}
            if len(sets) > 1:
                found += link_group(list(sets), list(sets.values()), percent, miss)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["node", "other"])
                found = []
        yield pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return run


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = PERCENT,
    miss: float = MISS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that links lead to, the document's own
    included, and ``kept`` marks the document that has that id. Texts without
    words (null, empty, blank) have no shingles and are linked with nothing.
    Repeated rows come back repeated. Ids are expected to name one text each.
    Other columns are not read. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = scratch.keep(
        texts.mapInPandas(
            _sketch(rows_in_band(percent, miss)),
            "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>",
        ),
        "sketches",
    )
    classes = scratch.keep(
        sketches.filter("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")),
        "classes",
    )
    entries = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = scratch.keep(
        entries.join(shared, "bucket").groupBy("leader", "node").agg(F.first("n_shingles").alias("n_shingles")), "members"
    )
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # The merge join moves the texts in the same way at every size.
    dealt = (
        members.join(blocks, "leader")
        .withColumn("own", own)
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("leader", F.least("own", "meets").alias("low"), F.greatest("own", "meets").alias("high"), "node")
    )
    groups = (
        dealt.hint("merge").join(texts.withColumnRenamed("doc_id", "node"), "node")
        .select("leader", "low", "high", "node", "text")
        .repartition("leader", "low", "high")
        .sortWithinPartitions("leader", "low", "high")
    )
    components = connected_components(groups.mapInPandas(_link_groups(percent, miss), "node bigint, other bigint"), scratch)
    labels = classes.select("set_a", "set_b", "node").join(components, "node", "left")
    labels = labels.select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )

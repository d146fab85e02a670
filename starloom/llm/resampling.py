"""Selection of training documents by importance resampling.

Two generative models of hashed words and word pairs are counted: one over all
documents, one over labelled good ones. A document's weight is the ratio of the
two models: its log is the sum of the log ratios of all its n-grams. Adding
Gumbel noise and taking the k largest sums draws k documents without
replacement, each with a chance in proportion to its weight among those left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import Scratch
from starloom.llm.toxicity import labelled_texts
from starloom.llm.words import word_hashes

BUCKETS = 16_384
#: Log weight of a text without words, which both models leave open: it comes last.
NO_WORDS = -1e12
SHARE = 0.5
#: Labelled good documents that the target model is counted on, at most.
TARGET_ROWS = 20_000
#: Rows that may be sorted in one task to find the last document taken.
SORTED_ROWS = 10_000


def n_gram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words."""
    words = word_hashes(text)
    odd = np.uint64(0x9E3779B97F4A7C15)
    return (np.concatenate((words, (words[:-1] * odd) ^ words[1:])) * odd % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts. A task returns one row for each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(n_gram_buckets(text), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    summed = texts.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in summed.toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models for each bucket, every bucket counted once more."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def log_weight(ratios: np.ndarray):
    """A function from a text column to its log weight."""

    def weigh(texts: pd.Series) -> pd.Series:
        found = (n_gram_buckets(text) for text in texts)
        return pd.Series([ratios[own].sum() if len(own) else NO_WORDS for own in found], dtype="float64")

    return F.pandas_udf(weigh, "double")


def largest(table: DataFrame, column: str, tie: str, k: int) -> DataFrame:
    """The k rows with the largest values, found without sorting the table.

    The value of the k-th row is closed in on between quantiles, each time over
    only the rows still in question, until these fit into one sorted task.
    """
    between, left = table, k
    low, high = float("-inf"), float("inf")
    size = between.count()
    if k >= size:
        return table
    if k <= 0:
        return table.limit(0)
    while size > SORTED_ROWS:
        share = 1 - left / size
        a, b = between.agg(F.percentile_approx(column, [max(0.0, share - 0.01), min(1.0, share + 0.01)], 10_000)).first()[0]
        above, inside = between.agg(F.count_if(F.col(column) > b), F.count_if(F.col(column).between(a, b))).first()
        if not above < left <= above + inside or inside == size:
            break
        low, high, left, size = a, b, left - above, inside
        between = table.filter(F.col(column).between(low, high))
    last = between.orderBy(F.desc(column), tie).limit(left).select(F.struct(F.negative(column).alias("v"), tie).alias("at")).agg(F.max("at")).first()[0]
    return table.filter((F.col(column) > -last.v) | ((F.col(column) == -last.v) & (F.col(tie) <= last[tie])))


def resample(docs: DataFrame, labels: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, priority) of the documents drawn: ``share`` of all, rounded.

    Noise comes from a hash of the id, so a repeated run draws the same
    documents. Without labelled good documents both models are equal and the
    draw is even. Null and empty texts are drawn last. Repeated rows are drawn
    together. Other columns are not read; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    raw = bucket_counts(docs)
    good = labelled_texts(docs, labels.filter("quality = 1"), "quality", TARGET_ROWS)
    target = bucket_counts(good)
    ratios = log_ratios(target if target.any() else raw, raw)
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = docs.select("doc_id", log_weight(ratios)("text").alias("log_weight"), even.alias("even"))
    weighed = scratch.keep(
        weighed.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("even"))).alias("priority")), "weighed"
    )
    return largest(weighed, "priority", "doc_id", round(share * weighed.count()))

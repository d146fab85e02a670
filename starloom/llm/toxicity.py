"""Toxicity scores by logistic regression on hashed words, trained by FTRL-proximal.

A text's features are the sets of its words, word stems, word pairs and pairs
with one word skipped, each hashed to one of 2 ** ``BITS`` places. Words are
taken without case and punctuation. Stems, the first bytes of a word, carry
over to inflected forms that no labelled text has. FTRL-proximal gives every
weight a learning rate of its own, and its L1 term leaves all weights at zero
that the labels don't call for, so the model is a short table to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import distinct, letter_word_hashes

BITS = 22
STEM_BYTES = 6
#: Labelled texts that a model is trained on, at most.
TRAINING_ROWS = 16_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
#: Toxic texts are rare, so each counts as several.
TOXIC_WEIGHT = 4.0


def places(text: str | None) -> np.ndarray:
    """Places of a text's features, with repeats; place 0 is the constant term."""
    words, stems = letter_word_hashes(text, STEM_BYTES)
    odd = np.uint64(0x9E3779B97F4A7C15)
    pairs = (words[:-1] * odd) ^ words[1:]
    skips = (words[:-2] * odd + np.uint64(1)) ^ words[2:]
    found = np.concatenate((words, stems + np.uint64(7), pairs, skips)) * odd >> np.uint64(64 - BITS)
    return np.append(found.astype(np.int32), np.int32(0))


def train(rows: list[np.ndarray], labels: list[int], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights other than zero."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(epochs):
        for row, label in zip(rows, labels, strict=True):
            own_z, own_n = z[row], n[row]
            w = weights(own_z, own_n)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            error *= TOXIC_WEIGHT if label else 1.0
            new_n = own_n + error * error
            z[row] = own_z + error - (np.sqrt(new_n) - np.sqrt(own_n)) / ALPHA * w
            n[row] = new_n
    w = weights(z, n)
    places = np.flatnonzero(w)
    return places.astype(np.int32), w[places]


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 0) -> DataFrame:
    """(place, text, label) of up to ``rows`` labelled documents, picked by the hash of their id.

    Only the labels are sorted and shuffled; texts are found by a broadcast of
    the picked ids, whose number ``rows`` bounds.
    """
    picked = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("place", "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("place", "text", "label")


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Weights learnt from at most ``rows`` of the labelled documents.

    Tasks turn texts into features, and one task goes through them in the order
    of their hashed ids. Without labelled texts of both kinds there are no
    weights, and every score is 0.
    """

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [distinct(places(text)) for text in batch["text"]]
            yield pd.DataFrame({"place": batch["place"], "label": batch["label"], "features": found})

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, kinds = [], []
        for batch in batches:
            rows += list(batch["features"])
            kinds += list(batch["label"])
        at, values = train(rows, kinds) if len(set(kinds)) == 2 else ([], [])
        yield pd.DataFrame({"at": np.array(at, dtype=np.int32), "weight": np.array(values, dtype=np.float64)})

    table = labelled_texts(docs, labels, "toxic", rows).mapInPandas(featured, "place bigint, label int, features array<int>")
    model = table.repartition(1).sortWithinPartitions("place").mapInPandas(trained, "at int, weight double").toPandas()
    return model["at"].to_numpy(np.int32), model["weight"].to_numpy(np.float64)


def toxicity_score(model: tuple[np.ndarray, np.ndarray]):
    """A function from a text column to its score between 0 and 1.

    Null and empty texts get the score of the constant term alone.
    """

    def score(texts: pd.Series) -> pd.Series:
        at, values = model
        if not len(at):
            return pd.Series(np.zeros(len(texts)))
        weights = np.zeros(1 << BITS, dtype=np.float64)
        weights[at] = values
        totals = []
        for text in texts:
            found = places(text)
            totals.append(weights[distinct(found[weights[found] != 0])].sum())
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -500, 500))))

    return F.pandas_udf(score, "double")


def in_test_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept out of training: one in ``folds`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    The model never sees a label of a held-out document. Repeated rows come
    back repeated; other columns are not read; empty tables give an empty result.
    """
    model = train_toxicity(docs, labels.filter(~in_test_fold()), rows)
    return docs.select(
        "doc_id", in_test_fold().alias("held_out"), toxicity_score(model)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

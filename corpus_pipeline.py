"""Cleaning of a text corpus in stages, from raw documents to token ids.

Each stage takes (spark, docs, folder): the documents that the stage before it
kept, and the folder with the other tables. ``run`` writes each stage's result
as Parquet to the shared folder that the session names in
``spark.checkpoint.dir`` and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import leaked_items
from starloom.llm.jobs import encoding_digests, piece_model, table
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.scratch import Scratch
from starloom.llm.secret_scan import redact_secrets, scan_secrets
from starloom.llm.toxicity import toxicity_score, train_toxicity

#: Hundredths of shared shingles from which on two documents count as near duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, doesn't reject."""
    model = train_toxicity(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity_score(model)("text") < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows get numbers of their own, so a group leaves one document even if its
    rows are repeated, share an id or have none. Texts without words are near
    no other; of these, one row stays for each id and text.
    """
    rows = Scratch(spark, "numbered-documents").keep(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, "_row", percent=NEAR_PERCENT).select(F.col("doc_id").alias("_row"), "component_id")
    has_words = F.coalesce(F.col("text").rlike("\\S"), F.lit(False))
    first = (
        rows.select("_row", "doc_id", F.when(~has_words, F.struct("doc_id", "text")).alias("wordless"))
        .join(groups, "_row")
        .groupBy("wordless", F.when(F.col("wordless").isNull(), F.col("component_id")).alias("component_id"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
        .select("first._row")
    )
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    leaks = leaked_items(docs, table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return redact_secrets(docs, scan_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with the digests that a loader checks them by."""
    return encoding_digests(docs, piece_model(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

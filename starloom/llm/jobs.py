"""Text jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import leaked_items
from starloom.llm.fill_in_middle import fill_in_middle, restored_text
from starloom.llm.line_dedup import drop_shared_lines
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.page_text import page_texts
from starloom.llm.piece_encoding import encode_texts
from starloom.llm.resampling import resample
from starloom.llm.secret_scan import scan_secrets
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import score_toxicity
from starloom.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The merge-type SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoding_digests(docs: DataFrame, model_file: str, keep_ids: bool = False) -> DataFrame:
    """Token count and digests of every text's ids and of the text decoded from them."""
    decoded = encode_texts(docs, model_file, decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as digests."""
    return encoding_digests(table(spark, folder, "documents"), piece_model())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a 4,096-token context."""
    return count_tokens(table(spark, folder, "documents"), piece_model())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score by a model of the labelled documents."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they hold."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string that may be a secret, by its digest, with the forest's verdict."""
    found = scan_secrets(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "place", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"),
        "probability", "is_secret",
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents, drawn for their likeness to labelled good ones."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(table(spark, folder, "pages"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates on the eight leading components."""
    return whiten(table(spark, folder, "embeddings"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents with their middle moved to the end, as digests of the output and of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the lines that it shares with others, as a digest."""
    left = drop_shared_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

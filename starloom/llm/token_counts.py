"""Token counts of texts by a two-tier lookup of pre-token lengths.

The pre-tokens that are frequent in a bounded sample of texts form a table of at
most ``entries`` lengths, which every worker gets by broadcast. One pass over all
texts adds up lengths, and nothing is shuffled. What the table lacks is encoded by
a worker and, if short, remembered there. The table only saves time: counts don't
depend on what is in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.pieces import LONGEST_CACHED, load_model, pre_tokens

#: Rows of the broadcast table, at most about 2 MB.
ENTRIES = 16_384
#: Texts that the table is made from, and the characters that one of them may have.
SAMPLED_TEXTS = 1_000
SAMPLED_CHARS = 20_000
_REMEMBERED = 300_000


def token_length(model, pre_token: str) -> int:
    """Tokens of one pre-token, without the space and line end put before it here.

    The library puts a space before a text; nothing merges across the line end.
    """
    return len(model.encode("\n" + pre_token)) - 2


def frequent_pre_tokens(texts: DataFrame, entries: int = ENTRIES) -> list[str]:
    """The short pre-tokens most frequent in a sample of texts, ``entries`` at most."""
    sample = texts.filter(F.length("text") <= SAMPLED_CHARS).sample(0.05, seed=0).take(SAMPLED_TEXTS)
    counts = Counter(found for row in sample for found in pre_tokens(row.text) if len(found) <= LONGEST_CACHED)
    return [found for found, _ in counts.most_common(entries)]


def count_tokens(
    docs: DataFrame,
    model_file: str,
    limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    entries: int = ENTRIES,
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row.

    Null and empty texts have no bytes and no tokens. Repeated rows come back
    repeated, other columns are not read, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    model = load_model(model_file)
    frequent = frequent_pre_tokens(texts.select("text"), entries)
    table = docs.sparkSession.sparkContext.broadcast({p: token_length(model, p) for p in frequent})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = _Lengths(table.value, model_file)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": [sum(map(lengths.__getitem__, pre_tokens(text))) for text in batch["text"]],
                }
            )

    kind = docs.schema[id_column].dataType.simpleString()
    counted = texts.select("doc_id", "text", F.octet_length("text").cast("bigint").alias("n_bytes")).mapInPandas(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class _Lengths(dict):
    """The broadcast table, with pre-tokens that this task had to encode added to it."""

    def __init__(self, table: dict[str, int], model_file: str):
        super().__init__(table)
        self.table, self.model = table, load_model(model_file)

    def __missing__(self, pre_token: str) -> int:
        if len(pre_token) > LONGEST_CACHED:
            return token_length(self.model, pre_token)
        if len(self) >= len(self.table) + _REMEMBERED:
            self.clear()
            self.update(self.table)
        length = self[pre_token] = token_length(self.model, pre_token)
        return length

"""Secrets in texts: long random-looking strings, sifted by a random forest.

Every run of 16 or more key characters is a candidate. A forest over the
candidate's length, changes between kinds of characters, share of dictionary
words, path signs and neighbouring words removes the false positives. It
learns from labelled findings: reviewed ones if there are any, else those
whose form leaves no doubt. All of it is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import Scratch

CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
#: Names that a secret is usually assigned to, and names of harmless identifiers.
SECRET_NAMES = "(?i)(token|secret|passw|api_?key|access_?key|private_?key|bearer|credential|auth)"
HARMLESS_NAMES = "(?i)(sha\\d*|md5|commit|checksum|digest|uuid|guid|etag|version|revision|hash)"
#: Words in the dictionary, and labelled findings to learn from, at most.
DICTIONARY_WORDS = 500
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 20, 6
FEATURES = ["length", "changes", "digits", "variety", "dictionary", "path", "secret_name", "harmless_name", "assigned"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, place, candidate, word, before) for each candidate in a text.

    ``place`` numbers the text's words, ``word`` is the whole word around the
    candidate and ``before`` the two words before it.
    """
    return (
        docs.select("doc_id", "text")
        .filter(F.col("text").rlike(CANDIDATE))
        .select("doc_id", F.split("text", "\\s+").alias("words"))
        .select(
            "doc_id",
            F.inline(
                F.expr(
                    f"""filter(transform(words, (w, i) -> struct(i as place, w as word,
                        concat_ws(' ', get(words, i - 2), get(words, i - 1)) as before)), x -> x.word rlike '{CANDIDATE}')"""
                )
            ),
        )
        .select("*", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
    )


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent plain words of four to twelve letters in all texts.

    Every task keeps a sketch of bounded size, so no word is shuffled.
    """
    every = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\b[a-z]{4,12}\\b"), F.lit(0))).alias("word"))
    top = every.agg(F.expr(f"approx_top_k(word, {words}, {20 * words})").alias("top")).first().top
    return sorted((row.item for row in top or []), key=lambda word: (-len(word), word))


def with_features(findings: DataFrame, known: list[str]) -> DataFrame:
    """Findings with the columns of ``FEATURES``."""
    length = F.length("candidate").cast("double")
    changes = "(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"
    plain = F.regexp_replace(F.lower("candidate"), "|".join(known) or "$^", "")
    return findings.withColumns(
        {
            "length": length,
            "changes": F.regexp_count("candidate", F.lit(changes)) / length,
            "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length,
            "variety": F.size(F.array_distinct(F.split("candidate", ""))).cast("double"),
            "dictionary": 1 - F.length(plain) / length,
            "path": F.regexp_count("word", F.lit("[/\\\\.]")).cast("double"),
            "secret_name": F.concat_ws(" ", "before", "word").rlike(SECRET_NAMES).cast("double"),
            "harmless_name": F.concat_ws(" ", "before", "word").rlike(HARMLESS_NAMES).cast("double"),
            "assigned": F.concat_ws(" ", "before", "word").rlike("[=:]\\s*[\"']?[A-Za-z0-9+/_=-]{16,}").cast("double"),
        }
    )


def certain_label(findings: DataFrame) -> DataFrame:
    """The findings whose form leaves no doubt, with their ``label``.

    Secrets are mixed strings assigned to a secret's name. Numbers, strings of
    letters alone, rows of one sign and named checksums aren't.
    """
    mixed = (F.col("digits") > 0.1) & (F.col("digits") < 0.9) & (F.col("variety") >= 10)
    secret = mixed & (F.col("assigned") == 1) & (F.col("secret_name") == 1) & (F.col("harmless_name") == 0)
    harmless = (F.col("digits") == 0) | (F.col("digits") == 1) | (F.col("variety") < 6) | (
        (F.col("harmless_name") == 1) & (F.col("secret_name") == 0)
    )
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label is not null")


def scan_secrets(docs: DataFrame, reviewed: DataFrame | None = None, rows: int = TRAINING_FINDINGS) -> DataFrame:
    """(doc_id, place, candidate, probability, is_secret) for every candidate.

    ``reviewed`` may hold labelled findings: candidate, word, before and label
    (0 or 1). Copies of a finding count once, and at most ``rows`` findings are
    learnt from, half of them of each kind; where a kind has more, those taken
    weigh as much as all. If all labelled findings are of one kind, every
    candidate gets that kind; with none, nothing is a secret. Null
    and empty texts have no candidates, repeated rows give repeated findings,
    other columns are not read, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "secret-scan")
    known = dictionary(docs)
    findings = scratch.keep(with_features(candidates(docs), known), "findings")
    labelled = certain_label(findings) if reviewed is None else with_features(reviewed, known)
    distinct = scratch.keep(
        labelled.groupBy(F.xxhash64("candidate", "before").alias("at"), F.col("label").cast("double").alias("label"))
        .agg(F.min(F.struct(*FEATURES)).alias("features"))
        .select("at", "label", "features.*"),
        "labelled",
    )
    kinds = {row.label: row["count"] for row in distinct.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return _result(findings.withColumn("chance", F.lit(next(iter(kinds), 0.0))))
    share = max(1, rows // 2)
    harmless, secret = (
        distinct.filter(F.col("label") == kind).orderBy("at").limit(share).withColumn("weight", F.lit(max(1.0, kinds[kind] / share)))
        for kind in (0.0, 1.0)
    )
    sample = scratch.keep(harmless.union(secret), "sample")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(assemble.transform(sample))
    scored = forest.transform(assemble.transform(findings))
    return _result(scored.withColumn("chance", vector_to_array("probability")[1]))


def _result(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", "place", "candidate", F.col("chance").alias("probability"), (F.col("chance") >= 0.5).alias("is_secret")
    )


def redact_secrets(docs: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each of their secrets replaced by ``mark``, in unchanged columns.

    ``n_chars`` follows the text where there is such a column. Each document's
    distinct secrets are gathered, longest first; documents without any stay as
    they are, and so do null texts.
    """
    own = (
        findings.filter("is_secret")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")), asc=False).alias("found"))
        .select(F.col("doc_id").alias("_found_in"), F.col("found.candidate").alias("_secrets"))
    )
    # The merge join moves the texts in the same way at every size.
    joined = docs.join(own.hint("merge"), docs["doc_id"] == own["_found_in"], "left")
    clean = F.when(F.col("_secrets").isNull(), docs["text"]).otherwise(
        F.aggregate("_secrets", docs["text"], lambda text, secret: F.replace(text, secret, F.lit(mark)))
    )
    changed = {"text": clean, "n_chars": F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.char_length(clean))}
    types = dict(docs.dtypes)
    return joined.select(*(changed[c].cast(types[c]).alias(c) if c in changed else docs[c] for c in docs.columns))

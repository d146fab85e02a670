"""Reachability over dependency edges (model depends on source model).

Transitive closure is computed semi-naively: each round extends only the
pairs found in the previous round by one edge and keeps pairs not seen
before, so the number of rounds is the longest shortest path, not the number
of models.  Every round is written to a scratch folder under the shared checkpoint
folder, so the plan does not grow with the rounds and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.store import TableStore, materialize, remove_staged


def clean_edges(edges: DataFrame, child: str = "model", parent: str = "source_model") -> DataFrame:
    """Distinct (child, parent) pairs without self-edges."""
    return (
        edges.select(F.col(child).alias("model"), F.col(parent).alias("source_model"))
        .filter(F.col("model").isNotNull() & F.col("source_model").isNotNull())
        .filter(F.col("model") != F.col("source_model"))
        .distinct()
    )


def all_models(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("model"))
        .union(edges.select(F.col("source_model").alias("model")))
        .distinct()
    )


def ancestors(edges: DataFrame) -> DataFrame:
    """(model, ancestor, depth) for every ancestor reachable by one or more edges.

    ``depth`` is the fewest edges on a path.  Cycles are followed, but a model
    is never its own ancestor.
    """
    spark = edges.sparkSession
    scratch = TableStore.scratch(spark, "ancestors")
    e = materialize(clean_edges(edges), scratch.path("edges"))
    found = e.select("model", F.col("source_model").alias("ancestor"), F.lit(1).cast("bigint").alias("depth"))
    found = materialize(found, scratch.path("found-0"))
    frontier = found
    for i in count(1):
        step = (
            frontier.alias("f")
            .join(e.alias("e"), F.col("f.ancestor") == F.col("e.model"))
            .select(
                F.col("f.model").alias("model"),
                F.col("e.source_model").alias("ancestor"),
                (F.col("f.depth") + 1).alias("depth"),
            )
            .filter(F.col("model") != F.col("ancestor"))
            .groupBy("model", "ancestor")
            .agg(F.min("depth").alias("depth"))
        )
        new = step.join(found.select("model", "ancestor"), ["model", "ancestor"], "left_anti")
        new = materialize(new, scratch.path(f"new-{i}"))
        if new.isEmpty():
            break
        found = materialize(found.unionByName(new), scratch.path(f"found-{i}"))
        frontier = new
        # Rounds before the last one are no longer read by any plan.
        remove_staged(spark, scratch.path(f"found-{i - 1}"))
        remove_staged(spark, scratch.path(f"new-{i - 1}"))
    for leftover in (f"new-{i}", f"new-{i - 1}", "edges"):
        remove_staged(spark, scratch.path(leftover))
    return found


def build_layers(edges: DataFrame) -> DataFrame:
    """(model, layer, input_count): layer 0 without inputs, else 1 + max input layer.

    Models on a cycle, or depending on one, never get all inputs layered and
    keep a NULL layer.
    """
    spark = edges.sparkSession
    scratch = TableStore.scratch(spark, "layers")
    e = materialize(clean_edges(edges), scratch.path("edges"))
    models = all_models(e)
    inputs = e.groupBy("model").agg(F.count(F.lit(1)).alias("input_count"))
    base = models.join(inputs, "model", "left").select(
        "model", F.coalesce("input_count", F.lit(0)).cast("bigint").alias("input_count")
    )
    base = materialize(base, scratch.path("base"))
    layered = base.filter(F.col("input_count") == 0).select("model", F.lit(0).cast("bigint").alias("layer"))
    layered = materialize(layered, scratch.path("layered-0"))
    for i in count(1):
        ready = (
            e.join(layered.select(F.col("model").alias("source_model"), F.col("layer").alias("in_layer")),
                   "source_model")
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("done"), F.max("in_layer").alias("top"))
            .join(base, "model")
            .filter(F.col("done") == F.col("input_count"))
            .select("model", (F.col("top") + 1).alias("layer"))
        )
        new = materialize(ready.join(layered, "model", "left_anti"), scratch.path(f"new-{i}"))
        if new.isEmpty():
            remove_staged(spark, scratch.path(f"new-{i}"))
            break
        layered = materialize(layered.unionByName(new), scratch.path(f"layered-{i}"))
        remove_staged(spark, scratch.path(f"layered-{i - 1}"))
        remove_staged(spark, scratch.path(f"new-{i}"))
    remove_staged(spark, scratch.path("edges"))
    return base.join(layered, "model", "left").select("model", "layer", "input_count")

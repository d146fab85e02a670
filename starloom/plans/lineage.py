"""Lineage analytics over model dependency edges: ancestors, build layers and
downstream impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.graph import all_models, ancestors, build_layers, clean_edges


def lineage_ancestors(lineage_edges: DataFrame) -> DataFrame:
    """Every (model, ancestor) with the fewest edges between them."""
    return ancestors(lineage_edges).select("model", "ancestor", F.col("depth").cast("bigint"))


def model_build_layers(lineage_edges: DataFrame) -> DataFrame:
    """Build layer per model (NULL on or behind a cycle) and its input count."""
    return build_layers(lineage_edges)


def downstream_impact(lineage_edges: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Direct and transitive dependents per model, and the farthest one's distance."""
    edges = clean_edges(lineage_edges)
    closure = closure if closure is not None else ancestors(lineage_edges)
    direct = edges.groupBy(F.col("source_model").alias("model")).agg(
        F.count_distinct("model").alias("direct_dependents")
    )
    total = closure.groupBy(F.col("ancestor").alias("model")).agg(
        F.count_distinct("model").alias("total_dependents"),
        F.max("depth").alias("max_distance"),
    )
    return (
        all_models(edges)
        .join(direct, "model", "left")
        .join(total, "model", "left")
        .select(
            "model",
            F.coalesce("direct_dependents", F.lit(0)).cast("bigint").alias("direct_dependents"),
            F.coalesce("total_dependents", F.lit(0)).cast("bigint").alias("total_dependents"),
            F.col("max_distance").cast("bigint").alias("max_distance"),
        )
    )

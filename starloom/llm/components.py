"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import Scratch


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among its neighbours and itself."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("node", "other").union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has the integer columns ``node`` and ``other``. Rows with a null
    end and links of a node with itself are left out, so an empty or such a
    table gives no rows. Each round hangs every node's larger neighbours, then
    its smaller ones, below the smallest node in reach, until all components
    are stars. Minima are combined before the shuffle and attached by joins,
    so a node with very many links is spread over tasks.
    """
    current = scratch.keep(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .filter("node is not null and other is not null and node <> other and node > other")
        .distinct(),
        "links-0",
    )
    state, turn = _state(current), 0
    while True:
        turn += 1
        around = _both_ways(current)
        larger = (
            around.join(_nearest(around), "node")
            .filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "other")).alias("node"), "low")
        following = scratch.keep(
            smaller.filter("node <> low").select("node", F.col("low").alias("other")).distinct(), f"links-{turn}"
        )
        scratch.drop(f"links-{turn - 1}")
        before, state = state, _state(following)
        current = following
        if state == before:
            return current.select("node", F.col("other").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see when they stop changing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

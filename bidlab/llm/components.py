"""Connected components of an undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlab.llm.stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``. Each pass first ties a node's
    larger neighbours to its smallest one, then its smaller neighbours, which
    keeps components intact and shortens every path; the passes end when each
    component is a star around its smallest node (a number of passes that
    grows with the logarithm of the longest path). No links reach the driver.
    Returns ``node`` and ``component``; edges with a null end are ignored.
    """
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    links, before = written(links, "links"), None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        upward = (
            both.where("other > node").join(nearest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        lowest = upward.groupBy("high").agg(F.min("low").alias("root"))
        tied = upward.join(lowest, "high")
        links = written(
            tied.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(lowest.select("high", "root"))
            .distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return roots.union(roots.select("component", "component").distinct())

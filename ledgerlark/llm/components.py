"""Connected components of a link table, for any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored


def connected_components(links: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """Label every linked node: columns ``node`` and ``component``.

    ``component`` is one node of the component, the same for all its nodes.
    Links have no direction; links to null, links of a node to itself and
    repeated links add nothing, and nodes without a link to another node are
    not returned.

    In each round every node follows the neighbour with the smallest random
    rank (or itself), and links are redrawn between the leaders.  The graph
    shrinks by a constant factor per round, also for long chains, so the number
    of rounds grows with the logarithm of its size.  Leaders are found with a
    minimum, which Spark combines before the shuffle, so a node that holds most
    links is no burden.
    """
    pairs = links.select(F.col(source).alias("a"), F.col(target).alias("b"))
    edges = _redrawn(pairs.union(pairs.select(F.col("b"), F.col("a"))))
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        rank = F.lit(len(steps))
        nearest = F.min(F.struct(F.xxhash64("b", rank).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", rank).alias("rank"), F.col("a").alias("node"))
        leaders = stored(
            edges.groupBy("a").agg(nearest.alias("nearest"))
            .select(F.col("a").alias("node"), F.least(own, F.col("nearest"))["node"].alias("leader")),
            "component-leaders")
        steps.append(leaders)
        edges = _redrawn(
            edges.join(leaders.toDF("a", "leader_a"), "a").join(leaders.toDF("b", "leader_b"), "b")
            .select("leader_a", "leader_b").toDF("a", "b"))
    labels = steps.pop().toDF("node", "component")
    while steps:
        labels = (steps.pop().join(labels.toDF("leader", "component"), "leader", "left")
                  .select("node", F.coalesce("component", "leader").alias("component")))
    return labels


def _redrawn(edges: DataFrame) -> DataFrame:
    return stored(edges.filter(F.col("a") != F.col("b")).distinct(), "component-links")

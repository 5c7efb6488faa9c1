"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by one node.

    Each pass maps every node to its smallest neighbour and redraws the links between what is
    left, which shrinks the graph by a constant factor when node numbers are hashes. Only
    minima are aggregated, so a node with very many links costs one partial minimum per task.
    A link with a null end or equal ends connects nothing.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "component-links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")),
                       "component-moves")
        left, right = (moves.select(F.col("a").alias(end), F.col("to").alias(f"{end}_to"))
                       for end in ("a", "b"))
        links = stored(links.join(left, "a").join(right, "b").where("a_to <> b_to")
                       .select(F.least("a_to", "b_to").alias("a"),
                               F.greatest("a_to", "b_to").alias("b")).distinct(),
                       "component-links")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            step = moves.select(F.col("a").alias("component"), "to")
            labels = stored(labels.join(step, "component", "left")
                            .select("node", F.coalesce("to", "component").alias("component")),
                            "component-labels")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels

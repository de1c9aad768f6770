"""Connected components of a graph of links, as repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblake.session import cut


def _roots(parent: DataFrame) -> DataFrame:
    """``a, to`` with every ``to`` moved to the end of its chain of parents, in steps of doubling length."""
    while True:
        above = parent.select(F.col("a").alias("to"), F.col("to").alias("next"))
        further = cut(parent.join(above, "to").select("a", F.col("next").alias("to"), (F.col("to") != F.col("next")).alias("moved")))
        parent = further.select("a", "to")
        if further.filter("moved").isEmpty():
            return parent


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``); label is the smallest node it can reach.

    Each round points every node at its smallest neighbour, if that is smaller
    than itself, follows these pointers to their ends and keeps the links between
    different ends.  At most half of the nodes are ends, so the rounds are few
    even for long chains.  A component's smallest node always is its own end and
    is the last one left.  A hub with many links is summed before it is shuffled.
    """
    edges = cut(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = _roots(cut(both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("to"))))
        if labels is None:
            labels = parent.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            labels = cut(
                labels.join(parent, F.col("label") == F.col("a"), "left").select(
                    "node", F.coalesce("to", "label").alias("label")
                )
            )
        ends = parent.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = cut(
            edges.join(parent, "a").join(ends, "b").filter("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct()
        )
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("label"))

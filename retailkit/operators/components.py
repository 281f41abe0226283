"""Connected components of a graph whose nodes are any comparable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.sources.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node connected with it, for every node that has an edge.

    ``edges`` has the columns a and b. In each round every node first hangs its larger neighbours
    under the smallest node that it knows, then does the same with its smaller neighbours. A long
    chain so shrinks to a star in a number of rounds that grows with the logarithm of its length.
    A node with very many neighbours is no bottleneck: only its smallest neighbour is looked up,
    and that is found before the shuffle. Each round is written to the shared folder, so a lost
    executor repeats one round at most. Loops and repeated edges change nothing.
    """
    links = staged(_downwards(edges.select("a", "b")), "links")
    while not _all_stars(links):
        around = links.union(links.select("b", "a"))
        smallest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        hung = around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = staged(_downwards(hung), "links")
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(smallest, "a").select("b", "root").union(smallest)
        links = staged(_downwards(hung.toDF("a", "b")), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _downwards(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Every node hangs under one other, and nothing hangs under it."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 1 or (up = 1 and down = 1)").isEmpty()

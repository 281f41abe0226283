"""Intermediate results written to the cluster's shared folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.sources.storage import new_run_folder, write_new_table


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written as a table in a new shared folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs no
    recomputation of what came before, and Spark knows the size of the table when it plans joins.
    """
    path = new_run_folder(df.sparkSession, name)
    write_new_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """node and root of every node with an edge: the smallest node of its connected component.

    edges: columns u and v (long). Every round links each node to the smallest node that it or its
    neighbours know, first upwards and then downwards, until no edge changes. Hubs are safe: the
    minimum per node is aggregated before the shuffle, and the joins read stored tables, so that
    Spark can split a node with many edges.
    """
    now = staged(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v")).distinct()
        before = state
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = staged(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        upper = staged(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")
        least = staged(upper.groupBy("u").agg(F.min("v").alias("m")), "least")
        lower = upper.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = staged(lower.union(least.select("u", "m")).distinct(), "edges")

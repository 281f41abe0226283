"""Exact order statistics of a column without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.sources.storage import staged


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """The values at the given ranks (1 is the smallest) of a column without NULLs, in order.

    Equal values are counted before the shuffle, so a value that most rows share costs one row.
    The distinct values are dealt out by range, one total per range gives how many rows lie below
    it, and a running sum inside each range finds the ranks. The ranges are written first, as a
    repeated task could draw their borders anew.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    dealt = staged(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-ranges")
    totals = dealt.groupBy("range").agg(F.min("value").alias("first"), F.sum("n").alias("rows"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("below"))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = dealt.join(F.broadcast(offsets), "range").select(
        "value", "n", (F.col("below") + F.sum("n").over(inside)).alias("through"))
    wanted = through.join(F.broadcast(df.sparkSession.createDataFrame([(r,) for r in set(ranks)], "rank long")),
                          (F.col("rank") <= F.col("through")) & (F.col("rank") > F.col("through") - F.col("n")))
    found = {r["rank"]: r["value"] for r in wanted.select("rank", "value").collect()}
    return [found[r] for r in ranks]

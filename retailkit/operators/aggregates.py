"""Aggregation helpers: top-k overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_column``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w))
    return ranked.where(F.col(rank_column) <= k)

"""Joins in which a few keys may own most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], rows_per_key: str, total: int, parts: int = 1000) -> DataFrame:
    """Inner join of rows with a table that has one row per key.

    rows_per_key names the table's column that says how many of the rows have the key, and total is
    the number of rows. Keys with more than total / parts rows are fewer than parts, so that this
    part of the table is small at any size of the data: it is sent to the rows, which stay in place.
    The other keys have few rows each and are joined by a shuffle.
    """
    heavy = F.col(rows_per_key) * parts > total
    few = F.broadcast(table.filter(heavy))
    rest = rows.join(F.broadcast(table.filter(heavy).select(*keys)), keys, "left_anti").join(table.filter(~heavy), keys)
    return rows.join(few, keys).unionByName(rest)

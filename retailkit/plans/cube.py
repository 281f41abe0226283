"""Completed sales with every subtotal, as one table for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.functions.numeric import exact_sum
from retailkit.plans import kpis
from retailkit.sources.storage import staged

DIMENSIONS = ("month", "country", "category")


def sales_cube(orders_as_of: DataFrame) -> DataFrame:
    """Orders, customers and revenue for each combination of values of each subset of the dimensions.

    ``orders_as_of`` are orders with country and category as they stood at the time. level names the
    dimensions of a row; the others are NULL there, and NULL is also a value of its own. The grand
    total always has its row. Distinct orders and customers are reduced before the shuffle and
    spread by their ids, so the large totals are not counted by one task.
    """
    sales = staged(kpis.completed(orders_as_of).select(
        F.trunc("order_timestamp", "month").alias("month"), "country", "category", "order_id", "customer_id", "order_amount"), "sales")
    measures = [F.countDistinct("order_id").alias("orders"), F.countDistinct("customer_id").alias("customers"),
                exact_sum("order_amount").alias("revenue")]
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("level")
    subsets = [[F.col(d) for d in subset] for n in (1, 2, 3) for subset in combinations(DIMENSIONS, n)]
    subtotals = sales.groupingSets(subsets, *DIMENSIONS).agg(level, *measures)
    total = sales.agg(*measures).withColumn("level", F.lit(""))
    columns = ["level", *DIMENSIONS, "orders", "customers", "revenue"]
    return subtotals.unionByName(total, allowMissingColumns=True).select(*columns)

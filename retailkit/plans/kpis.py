"""The headline KPIs over the order fact and its dimensions.

"Completed" means status exactly COMPLETED. Money is summed order-independently (as
decimals) and an empty sum is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.numeric import exact_avg, exact_sum, percent
from retailkit.functions.timestamps import days_between
from retailkit.operators.aggregates import top_k


def completed(fact: DataFrame, status: str = S.COMPLETED) -> DataFrame:
    """Fact rows with exactly this status."""
    return fact.where(F.col("status") == F.lit(status))


def completed_totals(fact: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: completed rows ``n`` and their exact ``amount`` (decimal).

    Joins with a dimension run on these totals, so a key owning a large share of the
    orders reaches the join as one row; the partial aggregate runs before any shuffle.
    """
    return (
        completed(fact).where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("order_amount").cast(S.MONEY_SUM_TYPE)).alias("amount"))
    )


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: sum of completed amounts, currencies mixed as stored; NULL if none."""
    return completed(fact).agg(exact_sum("order_amount").alias("total_revenue"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Completed spend per customer (NULL ids form one group), highest first."""
    return (
        completed(fact).groupBy("customer_id")
        .agg(exact_sum("order_amount").alias("customer_lifetime_value"))
        .orderBy(F.col("customer_lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest completed revenue, ties by name.

    Joined to the product dimension on product_id: unknown ids drop out, and an id on
    several product rows counts once per row. Grouping is by name, so ids sharing a name
    merge.
    """
    joined = completed_totals(fact, "product_id").join(
        products.select("product_id", "product_name"), "product_id")
    by_name = joined.groupBy("product_name").agg(
        F.sum("n").alias("total_orders"),
        F.sum("amount").cast("double").alias("revenue"),
    )
    return top_k(by_name, [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], k)


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue per order date, oldest first; days without sales are absent."""
    return (
        completed(fact).groupBy("date_id")
        .agg(exact_sum("order_amount").alias("daily_revenue"))
        .orderBy("date_id")
    )


def status_share(fact: DataFrame, status: str, name: str) -> DataFrame:
    """One row: rows with this status as a percentage of all rows; NULL over no rows."""
    hits = F.count(F.when(F.col("status") == F.lit(status), F.lit(1)))
    return fact.agg(percent(hits, F.count(F.lit(1))).alias(name))


def conversion_rate(fact: DataFrame) -> DataFrame:
    """Completed fact rows as a percentage of all fact rows."""
    return status_share(fact, S.COMPLETED, "conversion_rate")


def cart_abandonment_rate(fact: DataFrame) -> DataFrame:
    """Cancelled fact rows as a percentage of all fact rows."""
    return status_share(fact, S.CANCELLED, "cart_abandonment_rate")


def revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue per customer country, highest first; unknown customers drop out."""
    joined = completed_totals(fact, "customer_id").join(
        customers.select("customer_id", "country"), "customer_id")
    return (
        joined.groupBy("country").agg(F.sum("amount").cast("double").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Row count and amount per payment method over all statuses, by amount."""
    return (
        fact.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("total_orders"), exact_sum("order_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("payment_method").asc_nulls_first())
    )


def avg_delivery_days(fact: DataFrame) -> DataFrame:
    """Mean signed calendar days from order date to delivery date, any status."""
    spans = fact.where(F.col("delivery_date").isNotNull()) \
        .select(days_between("order_timestamp", "delivery_date").alias("days"))
    return spans.agg(exact_avg("days").alias("avg_delivery_days"))

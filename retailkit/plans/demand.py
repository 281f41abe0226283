"""What is likely to be ordered next: orders per product, with what to restock, and customers who return.

Both forecasts only count, so repeated runs give the same figures.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.functions.numeric import clamp_non_negative
from retailkit.functions.timestamps import utc_date
from retailkit.sources.storage import staged

#: Days of past orders that a product's forecast rests on.
PAST_DAYS = 364

#: How many days of average demand are mixed in, so that a few orders of a new product don't mislead.
MIXED_DAYS = 15


def _dated(start: datetime, days: int) -> Column:
    """The order is dated in the given number of days from start on, or before it if negative."""
    first, last = sorted((start.date(), start.date() + timedelta(days=days)))
    return (F.col("date_id") >= F.lit(first)) & (F.col("date_id") < F.lit(last))


def stock_at(raw_products: DataFrame, start: datetime) -> DataFrame:
    """product_id, stock_quantity as of the latest file before start, and listed, the date of the first.

    Of several files with one arrival time the last by name counts, and of several rows in it the lowest stock.
    """
    stock = clamp_non_negative("stock_quantity").cast("int")
    newest = F.struct("received_at", "file_name", -stock)
    return raw_products.where(F.col("product_id").isNotNull() & (F.col("received_at") < F.lit(start))).groupBy("product_id").agg(
        F.max_by(stock, newest).alias("stock_quantity"), utc_date(F.min("received_at")).alias("listed"))


def plan_restocking(raw_products: DataFrame, orders: DataFrame, start: datetime, days: int = 31) -> DataFrame:
    """Expected and actual orders of each product in the days from start on, and how many units to reorder.

    ``orders`` are fact rows with the received_at of their file. A product's forecast is its mean
    demand per day over the year before start, or since it was first listed or ordered. Only files
    received before start are learned from. Orders are reduced to distinct ids before the shuffle,
    so a product that owns a large share of them is no burden for one task.
    """
    known = F.col("received_at") < F.lit(start)
    sold = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.countDistinct(F.when(known & _dated(start, -PAST_DAYS), F.col("order_id"))).alias("past"),
        F.countDistinct(F.when(_dated(start, days), F.col("order_id"))).alias("actual_orders"),
        F.min(F.when(known, F.col("date_id"))).alias("ordered"))
    since = F.datediff(F.lit(start.date()), F.least("listed", "ordered"))
    products = staged(stock_at(raw_products, start).join(sold, "product_id", "left").select(
        "product_id", "stock_quantity", F.coalesce("past", F.lit(0)).alias("past"), F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
        F.greatest(F.lit(1), F.least(F.lit(PAST_DAYS), since)).alias("days")), "products")
    past, exposed = products.agg(F.sum("past"), F.sum("days")).first()
    mixed = MIXED_DAYS * (past or 0) / (exposed or 1)
    expected = (F.col("past") + F.lit(mixed)) * days / (F.col("days") + MIXED_DAYS)
    return products.select(
        "product_id", "stock_quantity", expected.alias("expected_orders"), "actual_orders",
        F.greatest(F.lit(0), F.ceil(expected - F.col("stock_quantity"))).cast("long").alias("reorder"))


#: Days with orders beyond this count alike.
MOST_DAYS = 8

#: A group of customers counts as far as it outweighs this many average ones.
MIXED_CUSTOMERS = 20


def _habits(orders: DataFrame, start: datetime) -> DataFrame:
    """customer_id, days (with orders, up to MOST_DAYS) and recency (0 to 2), from files received before start."""
    since = F.datediff(F.lit(start.date()), F.max("date_id"))
    return orders.where(F.col("received_at") < F.lit(start)).groupBy("customer_id").agg(
        F.least(F.countDistinct("date_id"), F.lit(MOST_DAYS)).alias("days"),
        F.when(since < 45, 0).when(since < 180, 1).otherwise(2).alias("recency"))


def predict_repeat_orders(orders: DataFrame, start: datetime, horizon: int = 90) -> DataFrame:
    """Per customer: the probability of an order within the horizon from start on, and whether one came.

    ``orders`` are fact rows with the received_at of their file. Customers are grouped by the number
    of days they ordered on and the time since the last. A group's probability is the share of its
    members who ordered again one horizon earlier, as known before start. There are at most 24 groups.
    """
    orders = staged(orders.where(F.col("customer_id").isNotNull()).select("customer_id", "date_id", "received_at"), "customer-orders")
    before = start - timedelta(days=horizon)

    def returned(rows: DataFrame, since: datetime) -> DataFrame:
        return rows.where(_dated(since, horizon)).select("customer_id", F.lit(1).alias("again")).distinct()

    again = F.coalesce("again", F.lit(0))
    learned = _habits(orders, before).join(returned(orders.where(F.col("received_at") < F.lit(start)), before), "customer_id", "left") \
        .groupBy("days", "recency").agg(F.sum(again).alias("again"), F.count("*").alias("n")).collect()
    share = sum(r.again for r in learned) / max(1, sum(r.n for r in learned))
    rates = [(r.days, r.recency, (r.again + MIXED_CUSTOMERS * share) / (r.n + MIXED_CUSTOMERS)) for r in learned]
    groups = orders.sparkSession.createDataFrame(rates, "days long, recency int, rate double")
    return _habits(orders, start).join(F.broadcast(groups), ["days", "recency"], "left").join(returned(orders, start), "customer_id", "left").select(
        "customer_id", F.coalesce("rate", F.lit(share)).alias("probability"), (again == 1).alias("ordered"))

"""Tables that keep what held when: customer versions with periods, and orders as of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.functions.timestamps import ntz_micros
from retailkit.operators.as_of import as_of_join
from retailkit.operators.latest import latest_per_key
from retailkit.plans import validate

TRACKED = ["name", "email", "gender", "age", "country"]


def dim_customers_history(raw_customers: DataFrame) -> DataFrame:
    """Every version of each customer with the period in which it held.

    ``raw_customers`` is the loaded raw table with its ``line`` column. created_at is when a record
    took effect, so a record that lands late takes its place in time. Records of one customer and
    moment reduce to one, before the shuffle, by the rule that picks the newest record. A record
    that changes no tracked attribute extends the version before it. Periods leave no gaps.
    Records without an id or a created_at have no place in time and are left out.
    """
    placed = raw_customers.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    moments = latest_per_key(validate.clean_customers(placed), ["customer_id", "created_at"],
                             validate.customer_recency())
    in_time = Window.partitionBy("customer_id").orderBy("created_at")
    attributes = F.struct(*TRACKED)
    changes = moments.select(
        "customer_id", *TRACKED, "created_at", F.lag(attributes).over(in_time).alias("before")
    ).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(attributes))
    next_from = F.lead("created_at").over(in_time)
    return changes.select(
        "customer_id", F.row_number().over(in_time).alias("version"), *TRACKED,
        F.col("created_at").alias("valid_from"), next_from.alias("valid_to"), next_from.isNull().alias("is_current"))


def product_versions(raw_products: DataFrame) -> DataFrame:
    """category and list_price of each product from each file that held it, at the file's arrival.

    Of several files with one arrival time the last by name counts; of several rows of a product in
    a file, the one with the highest price, then the smallest category.
    """
    cleaned = validate.clean_products(raw_products).where(F.col("product_id").isNotNull())
    latest = latest_per_key(cleaned, ["product_id", "received_at"], [
        F.col("file_name").desc(), F.col("price").desc(), F.col("category").asc()])
    return latest.select("product_id", F.unix_micros("received_at").alias("_at"), "category",
                         F.col("price").alias("list_price"))


def fact_orders_as_of(fact: DataFrame, history: DataFrame, raw_products: DataFrame) -> DataFrame:
    """The order fact with the customer's country and age and the product's category and list price
    as they stood at order_timestamp (read as UTC); NULL where nothing was in force yet.

    Later records never change an order's row, and there are as many rows as in the fact.
    """
    orders = fact.select("order_id", "customer_id", "product_id", "order_timestamp", "order_amount", "status",
                         ntz_micros("order_timestamp").alias("_at"))
    customers = history.select("customer_id", ntz_micros("valid_from").alias("_at"), "country", "age")
    with_customers = as_of_join(orders, customers, "customer_id", "_at", ["country", "age"])
    return as_of_join(with_customers, product_versions(raw_products), "product_id", "_at",
                      ["category", "list_price"]).drop("_at")

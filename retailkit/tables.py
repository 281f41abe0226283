"""Landing tables of one folder and the layers derived from them.

A folder holds the three landing tables as Parquet: ``customer_csv.parquet``,
``product_csv.parquet`` and ``order_docs.parquet``. Every function here builds its layer
from those tables with Spark, so the work grows with the data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.plans import load, star, validate
from retailkit.sources.landing import read_landing

CUSTOMER_LANDING = "customer_csv.parquet"
PRODUCT_LANDING = "product_csv.parquet"
ORDER_LANDING = "order_docs.parquet"


def path_in(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, path_in(folder, CUSTOMER_LANDING))


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, path_in(folder, PRODUCT_LANDING))


def order_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, path_in(folder, ORDER_LANDING))


def raw_customers(spark: SparkSession, folder: str, keep_line: bool = False) -> DataFrame:
    return load.load_customer_files(customer_lines(spark, folder), keep_line)


def raw_products(spark: SparkSession, folder: str, keep_line: bool = False) -> DataFrame:
    return load.load_product_files(product_lines(spark, folder), keep_line)


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_order_documents(order_docs(spark, folder))


def order_elements(spark: SparkSession, folder: str) -> DataFrame:
    return validate.order_elements(raw_orders(spark, folder))


def valid_customers(spark: SparkSession, folder: str, at: datetime | None = None) -> DataFrame:
    return validate.build_valid_customers(raw_customers(spark, folder, keep_line=True), at)


def valid_products(spark: SparkSession, folder: str) -> DataFrame:
    return validate.build_valid_products(raw_products(spark, folder))


def valid_orders(spark: SparkSession, folder: str, at: datetime | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    return validate.build_valid_orders(raw_orders(spark, folder), at, keep)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_orders(valid_orders(spark, folder))


def received_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the order fact with the time their file was received: what was known when."""
    orders = valid_orders(spark, folder, keep=("received_at",)).where(F.col("order_timestamp").isNotNull())
    return orders.select("order_id", "customer_id", "product_id", F.to_date("order_timestamp").alias("date_id"), "received_at")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customers(valid_customers(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_products(valid_products(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(valid_orders(spark, folder))

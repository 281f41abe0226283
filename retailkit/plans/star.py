"""Curated layer: the star schema (one fact, three dimensions) over validated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "gender", "age", "country", "created_at"]
DIM_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "price", "currency", "stock_quantity",
    "availability_status",
]
FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "date_id", "order_amount", "currency",
    "payment_method", "status", "order_timestamp", "delivery_date",
]


def dim_customers(valid_customers: DataFrame) -> DataFrame:
    """Validated customers without phone, birth date and load time."""
    return valid_customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_products(valid_products: DataFrame) -> DataFrame:
    """A snapshot of every validated product row; product ids may repeat."""
    return valid_products.select(*DIM_PRODUCT_COLUMNS)


def calendar_parts(dates: DataFrame, date_col: str = "date_id") -> DataFrame:
    """Adds year, month, day of month and the English three-letter weekday name."""
    d = F.col(date_col)
    return dates.select(
        d.alias("date_id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEE").alias("day_name"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Each distinct date with an order timestamp, whatever the status; gaps stay unfilled.

    Distinct dates are found first (one small column, combined map-side), then the
    calendar parts are derived per date.
    """
    dates = orders.where(F.col("order_timestamp").isNotNull()) \
        .select(F.to_date("order_timestamp").alias("date_id")).distinct()
    return calendar_parts(dates)


def fact_orders(orders: DataFrame) -> DataFrame:
    """Orders that have an order timestamp, with their order date; no key checks.

    ``orders`` is valid_orders or orders_clean (same columns apart from city and load_ts).
    """
    return orders.where(F.col("order_timestamp").isNotNull()).select(
        "order_id", "customer_id", "product_id",
        F.to_date("order_timestamp").alias("date_id"),
        "order_amount", "currency", "payment_method", "status", "order_timestamp",
        "delivery_date",
    )

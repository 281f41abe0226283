"""Validated layer: cleaning rules, shared by the batch build and the incremental merges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.numeric import clamp_non_negative, convert_currency
from retailkit.functions.text import (
    default_if_blank,
    default_if_null,
    normalize_text,
    sentinel_to_null,
    title_case,
)
from retailkit.functions.timestamps import iso_date, iso_timestamp
from retailkit.operators.documents import (
    flatten_documents,
    has_key,
    number,
    require_json_keys,
    subdocument,
    text,
)
from retailkit.operators.latest import latest_per_key

VALID_CUSTOMER_COLUMNS = [
    "customer_id", "name", "email", "phone", "gender", "date_of_birth", "age", "country",
    "created_at", "load_ts",
]
VALID_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "price", "currency", "stock_quantity",
    "availability_status",
]
VALID_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_amount", "currency", "payment_method",
    "shipping_address", "city", "order_timestamp", "delivery_date", "created_at",
    "updated_at", "status", "load_ts",
]
ORDERS_CLEAN_COLUMNS = [c for c in VALID_ORDER_COLUMNS if c not in ("city", "load_ts")]



def customer_recency() -> list[Column]:
    """Newest customer record first: latest created_at (NULL counts as latest), then the
    later file, then the smallest line text."""
    return [
        F.col("created_at").desc_nulls_first(),
        F.col("received_at").desc(),
        F.col("file_name").desc(),
        F.col("line").asc(),
    ]


def load_time(at: datetime | None = None) -> Column:
    """The run's instant, equal on all rows; a fixed instant makes runs repeatable."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def age_in_range(age: Column, lo: int = S.MIN_AGE, hi: int = S.MAX_AGE) -> Column:
    """The age if within the inclusive bounds, else NULL."""
    return F.when(age.between(lo, hi), age)


def age_label(age: Column, lo: int = S.MIN_AGE, hi: int = S.MAX_AGE,
              label: str = S.NOT_ELIGIBLE) -> Column:
    """Text form of the batch age rule: NULL stays NULL, out of range becomes ``label``."""
    return F.when(age.isNull(), F.lit(None).cast("string")) \
        .when(~age.between(lo, hi), F.lit(label)) \
        .otherwise(age.cast("string"))


def clean_customers(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Apply the customer cleaning rules to every row; other columns are kept after them."""
    extra = [c for c in raw.columns if c not in VALID_CUSTOMER_COLUMNS]
    return raw.select(
        "customer_id",
        normalize_text("name").alias("name"),
        default_if_blank(normalize_text("email", "lower"), S.UNKNOWN_EMAIL).alias("email"),
        default_if_blank(normalize_text("phone"), S.UNKNOWN_PHONE).alias("phone"),
        default_if_blank(normalize_text("gender", "upper"), S.UNKNOWN).alias("gender"),
        "date_of_birth",
        age_in_range(F.col("age")).alias("age"),
        default_if_blank(normalize_text("country", "upper"), S.UNKNOWN).alias("country"),
        "created_at",
        load_time(at).alias("load_ts"),
        *extra,
    )


def build_valid_customers(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Cleaned customers, newest record per customer id (all NULL ids form one group).

    ``raw`` is the loaded raw table with its ``line`` column.
    """
    latest = latest_per_key(clean_customers(raw, at), ["customer_id"], customer_recency())
    return latest.select(*VALID_CUSTOMER_COLUMNS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Apply the product cleaning rules; other columns are kept after them."""
    extra = [c for c in raw.columns if c not in VALID_PRODUCT_COLUMNS]
    return raw.select(
        "product_id",
        title_case("product_name").alias("product_name"),
        default_if_null(F.col("category"), S.UNKNOWN).alias("category"),
        clamp_non_negative(F.col("price")).cast("double").alias("price"),
        "currency",
        clamp_non_negative(F.col("stock_quantity")).cast("int").alias("stock_quantity"),
        default_if_null(F.col("availability_status"), S.UNKNOWN).alias("availability_status"),
        *extra,
    )


def build_valid_products(raw: DataFrame) -> DataFrame:
    """Distinct cleaned product rows; the same product id may remain on several rows."""
    return clean_products(raw.select(*[c for c in raw.columns if c in VALID_PRODUCT_COLUMNS])) \
        .select(*VALID_PRODUCT_COLUMNS).distinct()


def order_elements(raw_orders: DataFrame) -> DataFrame:
    """Array elements of the raw order documents: file_name, received_at, position, element."""
    return flatten_documents(raw_orders, "data", ["file_name", "received_at"])


def _status_text(v: Column, key: str) -> Column:
    return default_if_null(normalize_text(text(v, key), "upper"), S.UNKNOWN)


def clean_order_elements(elements: DataFrame, at: datetime | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch cleaning of order elements that have an order_id key (JSON null included)."""
    v = F.col("element")
    return require_json_keys(elements, v, ["order_id"]).select(
        text(v, "order_id").alias("order_id"),
        sentinel_to_null(text(v, "customer_id"), S.INVALID_CUSTOMER).alias("customer_id"),
        text(v, "product_id").alias("product_id"),
        clamp_non_negative(number(v, "order_amount")).cast("double").alias("order_amount"),
        text(v, "currency").alias("currency"),
        _status_text(v, "payment_method").alias("payment_method"),
        subdocument(v, "shipping_address").alias("shipping_address"),
        default_if_null(text(v, "shipping_address.city"), S.UNKNOWN).alias("city"),
        iso_timestamp(text(v, "order_timestamp")).alias("order_timestamp"),
        iso_date(text(v, "delivery_date")).alias("delivery_date"),
        iso_timestamp(text(v, "created_at")).alias("created_at"),
        iso_timestamp(text(v, "updated_at")).alias("updated_at"),
        _status_text(v, "status").alias("status"),
        load_time(at).alias("load_ts"),
        *keep,
    )


def build_valid_orders(raw_orders: DataFrame, at: datetime | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per order element with an order_id key; repeats are kept.

    ``keep`` names columns of the flattened elements (file_name, received_at, position) to
    carry along after the validated columns.
    """
    return clean_order_elements(order_elements(raw_orders), at, keep)


def clean_order_changes(elements: DataFrame, rates: dict[str, float] | None = None,
                        target_currency: str = S.TARGET_CURRENCY,
                        keep: tuple[str, ...] = ("file_name", "received_at")) -> DataFrame:
    """Incremental cleaning of order elements for the merge into orders_clean.

    As the batch rules, without city and load time, dropping elements without a
    product_id key, converting listed currencies and labelling every row ``target_currency``.
    """
    rates = S.CONVERSION_RATES if rates is None else rates
    v = F.col("element")
    amount = number(v, "order_amount")
    return require_json_keys(elements, v, ["order_id", "product_id"]).select(
        text(v, "order_id").alias("order_id"),
        sentinel_to_null(text(v, "customer_id"), S.INVALID_CUSTOMER).alias("customer_id"),
        text(v, "product_id").alias("product_id"),
        convert_currency(amount, text(v, "currency"), has_key(v, "order_amount"), rates)
        .cast("double").alias("order_amount"),
        F.lit(target_currency).alias("currency"),
        _status_text(v, "payment_method").alias("payment_method"),
        subdocument(v, "shipping_address").alias("shipping_address"),
        iso_timestamp(text(v, "order_timestamp")).alias("order_timestamp"),
        iso_date(text(v, "delivery_date")).alias("delivery_date"),
        iso_timestamp(text(v, "created_at")).alias("created_at"),
        iso_timestamp(text(v, "updated_at")).alias("updated_at"),
        _status_text(v, "status").alias("status"),
        *keep,
    )

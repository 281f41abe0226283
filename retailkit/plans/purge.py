"""Copies of landing files without the personal data of customers who are no longer active."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.timestamps import iso_timestamp
from retailkit.operators.documents import text
from retailkit.sources.csv_files import parse_customer_lines
from retailkit.sources.files import accepted_rows, rejected_files
from retailkit.sources.json_docs import parse_order_documents
from retailkit.sources.storage import staged

#: Keys of an order object that say who ordered.
PERSONAL_KEYS = ("customer_id", "shipping_address", "gift_message")


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _order_objects(data: Column) -> Column:
    """The objects of a top-level array, or a lone object, as an array."""
    elements = F.coalesce(F.try_variant_get(data, "$", "array<variant>"), F.array(data))
    return F.filter(elements, _is_object)


def inactive_ids(customers: DataFrame, orders: DataFrame, active_since: datetime) -> DataFrame:
    """customer_id of customers all of whose records and orders date from before active_since.

    customers are loaded records, orders have the variant column data. A time that is missing or
    unreadable counts as recent. Every customer is reduced to one flag before the shuffle.
    """
    seen = customers.select("customer_id", F.col("created_at").alias("at")).unionByName(
        orders.select(F.explode(_order_objects(F.col("data"))).alias("order")).select(
            text(F.col("order"), "customer_id").alias("customer_id"), iso_timestamp(text(F.col("order"), "order_timestamp")).alias("at")))
    recent = F.coalesce(F.col("at") >= F.lit(active_since.replace(tzinfo=None)).cast("timestamp_ntz"), F.lit(True))
    return seen.where(F.col("customer_id") != S.INVALID_CUSTOMER).groupBy("customer_id").agg(
        F.bool_or(recent).alias("recent")).where(~F.col("recent")).select("customer_id")


def _stripped(order: Column, gone: Column) -> Column:
    """The order object without its personal keys if its customer is in the array gone."""
    members = F.try_variant_get(order, "$", "map<string,variant>")
    rest = F.to_variant_object(F.map_filter(members, lambda key, _: ~key.isin(*PERSONAL_KEYS)))
    return F.when(_is_object(order) & F.array_contains(gone, text(order, "customer_id")), rest).otherwise(order)


def _counts(entity: str, landing: DataFrame, counted: DataFrame) -> DataFrame:
    """entity, file_name, records and purged for every landed file, 0 for one without records."""
    sums = counted.groupBy("file_name").agg(F.sum("records").alias("records"), F.sum("purged").alias("purged"))
    return landing.select("file_name").distinct().join(sums, "file_name", "left").select(
        F.lit(entity).alias("entity"), "file_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "purged")])


def purge(customer_lines: DataFrame, order_docs: DataFrame, active_since: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copies of the accepted customer and order files, and what was purged from each file.

    Records of inactive customers are left out; their orders stay without the personal keys. Other
    lines and documents stay as they are, headers, empty lines and repeats included. Files that the
    load jobs reject have no copy.
    """
    parsed, documents = parse_customer_lines(customer_lines), parse_order_documents(order_docs, keep=("body",))
    bad = {name: staged(rejected_files(rows, name), f"rejected-{name}") for name, rows in (("customers", parsed), ("orders", documents))}
    records, docs = accepted_rows(parsed, bad["customers"]), accepted_rows(documents, bad["orders"])
    inactive = staged(inactive_ids(records, docs, active_since), "inactive-customers")

    accepted = customer_lines.join(bad["customers"].select("file_name"), "file_name", "left_anti").select(*customer_lines.columns)
    purged = records.join(inactive, "customer_id", "left_semi").select("file_name", "line")
    customers = accepted.join(purged.distinct(), ["file_name", "line"], "left_anti").select(*customer_lines.columns)
    counted = records.select("file_name", F.lit(1).alias("records"), F.lit(0).alias("purged")).unionByName(
        purged.select("file_name", F.lit(0).alias("records"), F.lit(1).alias("purged")))

    # The inactive customers of each different document; equal documents have the same.
    held = F.transform(_order_objects(F.col("data")), lambda o: text(o, "customer_id"))
    digest = F.sha2("body", 256).alias("digest")
    gone = docs.select(digest, F.explode(F.array_distinct(held)).alias("customer_id")).join(
        inactive, "customer_id", "left_semi").groupBy("digest").agg(F.collect_set("customer_id").alias("gone"))
    marked = staged(docs.select("*", digest).join(gone, "digest", "left").drop("digest"), "marked-documents")
    elements = F.try_variant_get("data", "$", "array<variant>")
    rewritten = F.when(elements.isNotNull(), F.to_json(F.transform(elements, lambda o: _stripped(o, F.col("gone"))))).otherwise(
        F.to_json(_stripped(F.col("data"), F.col("gone"))))
    orders = marked.select("file_name", "received_at", F.when(F.col("gone").isNull(), F.col("body")).otherwise(rewritten).alias("body"))
    hit = F.filter(held, lambda c: F.array_contains("gone", c))
    order_counts = marked.select("file_name", F.size(held).alias("records"), F.when(F.col("gone").isNull(), 0).otherwise(F.size(hit)).alias("purged"))
    return customers, orders, _counts("customers", accepted, counted).unionByName(_counts("orders", docs, order_counts))

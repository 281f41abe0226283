"""Raw layer: typed raw tables from landing files, and the list of rejected files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailkit.sources.csv_files import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    parse_customer_lines,
    parse_product_lines,
)
from retailkit.sources.files import accepted_rows, rejected_files
from retailkit.sources.json_docs import ORDER_DOCUMENT_COLUMNS, parse_order_documents


def load_customer_files(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed raw customers from accepted files, repeats kept.

    With ``keep_line`` the source line is kept last; validation uses it to break ties.
    """
    rows = accepted_rows(parse_customer_lines(lines))
    return rows.select(*CUSTOMER_COLUMNS, *(["line"] if keep_line else []))


def load_product_files(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed raw products from accepted files, repeats kept."""
    rows = accepted_rows(parse_product_lines(lines))
    return rows.select(*PRODUCT_COLUMNS, *(["line"] if keep_line else []))


def load_order_documents(docs: DataFrame) -> DataFrame:
    """Raw orders: one variant per document of an accepted file, repeats kept."""
    return accepted_rows(parse_order_documents(docs)).select(*ORDER_DOCUMENT_COLUMNS)


def rejected_landing_files(customer_lines: DataFrame, product_lines: DataFrame,
                           order_docs: DataFrame) -> DataFrame:
    """Files the three loads reject: entity, file_name, received_at, bad_records, reason."""
    return (
        rejected_files(parse_customer_lines(customer_lines), "customers")
        .unionByName(rejected_files(parse_product_lines(product_lines), "products"))
        .unionByName(rejected_files(parse_order_documents(order_docs), "orders"))
    )

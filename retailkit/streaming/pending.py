"""Landed rows not yet merged, shown without consuming them.

The merge position is an instant: files received up to it count as merged. Reading
pending rows is a plain batch query, so two reads in a row return the same rows and the
streams' checkpoints are untouched. A file's rows share one arrival instant, so the
instant filter is applied to the landing rows first and reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from retailkit.plans import load
from retailkit.settings import INITIAL_LOAD_END
from retailkit.sources.landing import received_after


def pending_customer_changes(lines: DataFrame, consumed_through: datetime = INITIAL_LOAD_END) -> DataFrame:
    """Raw customer rows of accepted files received after ``consumed_through``."""
    return load.load_customer_files(received_after(lines, consumed_through))


def pending_product_changes(lines: DataFrame, consumed_through: datetime = INITIAL_LOAD_END) -> DataFrame:
    """Raw product rows of accepted files received after ``consumed_through``."""
    return load.load_product_files(received_after(lines, consumed_through))


def pending_order_changes(docs: DataFrame, consumed_through: datetime = INITIAL_LOAD_END) -> DataFrame:
    """Raw order documents of accepted files received after ``consumed_through``."""
    return load.load_order_documents(received_after(docs, consumed_through))

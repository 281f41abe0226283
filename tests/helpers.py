"""Helpers to build small landing tables inside tests."""

from __future__ import annotations

from datetime import datetime, timezone

from retailkit.settings import CUSTOMER_HEADER, PRODUCT_HEADER


def at(day: str, hour: int = 0) -> datetime:
    """A UTC instant on an ISO day."""
    return datetime.fromisoformat(day).replace(hour=hour, tzinfo=timezone.utc)


def csv_landing(spark, files: dict[str, tuple[datetime, list[str]]], header: str):
    """Landing CSV rows: each file gets the header line first, then its lines."""
    data = []
    for name, (received, lines) in files.items():
        data.append((name, received, header))
        data.extend((name, received, line) for line in lines)
    return spark.createDataFrame(data, "file_name string, received_at timestamp, line string")


def customer_landing(spark, files):
    return csv_landing(spark, files, CUSTOMER_HEADER)


def product_landing(spark, files):
    return csv_landing(spark, files, PRODUCT_HEADER)


def order_landing(spark, files: dict[str, tuple[datetime, list[str]]]):
    data = [(name, received, body) for name, (received, bodies) in files.items() for body in bodies]
    return spark.createDataFrame(data, "file_name string, received_at timestamp, body string")

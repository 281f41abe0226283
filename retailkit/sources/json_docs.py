"""Load landing JSON documents whole into semi-structured (variant) values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_DOCUMENT_COLUMNS = ["file_name", "received_at", "data"]


def parse_order_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each ``body`` into a variant ``data``; ``bad_reason`` is set for invalid JSON.

    The variant keeps the document's own structure: arrays, objects, and JSON null as a
    value distinct from a missing key. A valid document that is not an array is kept as it
    is; the order jobs ignore it. ``keep`` names columns of ``docs`` to carry along.
    """
    data = F.try_parse_json(F.col("body"))
    return docs.select(
        "file_name", "received_at", *keep,
        data.alias("data"),
        F.when(data.isNull(), F.lit("invalid JSON")).alias("bad_reason"),
    )

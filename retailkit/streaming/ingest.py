"""Ingest newly landed files into the raw tables, each file once.

A landing table is read as a stream. A file may reach the stream in one micro-batch or in
parts over several. Every batch appends its good records to the raw table and lists what it
saw of each file in a log; a file is accepted or rejected by all its parts, when the tables
are read. Rows that repeat a part or the whole of a known file are a second delivery and are
skipped. Each batch writes its own version of the tables, so a replayed batch changes nothing
and a restarted query resumes from its checkpoint without loading twice. Every few batches the
log so far is written as one compacted list, so a batch checks its files against that list and
the few log versions after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.sources import storage
from retailkit.sources.csv_files import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, parse_customer_lines, parse_product_lines
from retailkit.sources.files import file_parts
from retailkit.sources.json_docs import ORDER_DOCUMENT_COLUMNS, parse_order_documents
from retailkit.sources.landing import CSV_LANDING_SCHEMA, JSON_LANDING_SCHEMA, landing_stream

LOG_COLUMNS = ["entity", "file_name", "received_at", "record_count"]


@dataclass(frozen=True)
class Entity:
    """How one landing entity is parsed and which raw columns it keeps."""

    name: str
    landing_schema: str
    parse: Callable[[DataFrame], DataFrame]
    raw_columns: list[str]


CUSTOMERS = Entity("customers", CSV_LANDING_SCHEMA, parse_customer_lines, [*CUSTOMER_COLUMNS, "line"])
PRODUCTS = Entity("products", CSV_LANDING_SCHEMA, parse_product_lines, [*PRODUCT_COLUMNS, "line"])
ORDERS = Entity("orders", JSON_LANDING_SCHEMA, parse_order_documents, ORDER_DOCUMENT_COLUMNS)


def _parts(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame | None:
    """The parts of files seen by batches before ``below`` (default: all).

    The newest compacted list before ``below`` plus the log versions written after it.
    """
    log_table, compact_table = f"{folder}/log", f"{folder}/loaded"
    base = storage.latest_version(spark, compact_table, below=below)
    versions = [v for v in storage.committed_versions(spark, log_table)
                if (base is None or v > base) and (below is None or v < below)]
    paths = storage.version_paths(spark, log_table, versions)
    if base is not None:
        paths.append(storage.version_path(spark, compact_table, base))
    return spark.read.parquet(*paths) if paths else None


def _accepted(parts: DataFrame) -> DataFrame:
    """Files without a bad record in any part: entity, file_name, received_at, record_count."""
    files = parts.groupBy("entity", "file_name").agg(
        F.min("received_at").alias("received_at"), F.sum("record_count").alias("record_count"),
        F.sum("bad_records").alias("bad_records"))
    return files.where(F.col("bad_records") == 0).select(*LOG_COLUMNS)


def loaded_files(spark: SparkSession, folder: str, below: int) -> DataFrame | None:
    """Names of the accepted files, by the batches before ``below``."""
    parts = _parts(spark, folder, below)
    return None if parts is None else _accepted(parts).select("file_name")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, entity: Entity,
                 folder: str, compact_every: int = 20) -> None:
    """Load one micro-batch of landing rows; a replay of a finished batch changes nothing.

    The log version is written last and marks the batch as done. Every ``compact_every``
    batches the log so far is written as one compacted list.
    """
    if not storage.is_complete(spark, f"{folder}/log", batch_id):
        _load_batch(spark, batch, batch_id, entity, folder)
    if (batch_id + 1) % compact_every == 0:
        storage.ensure_version(spark, _parts(spark, folder, batch_id + 1), f"{folder}/loaded", batch_id)


def _load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, entity: Entity, folder: str) -> None:
    batch = batch.persist()
    try:
        parsed = entity.parse(batch)
        parts = file_parts(batch, parsed)
        earlier = _parts(spark, folder, batch_id)
        if earlier is not None:
            same = ["file_name", "landed_rows", "content"]
            whole = earlier.groupBy("file_name").agg(
                F.sum("landed_rows").alias("landed_rows"), F.sum("content").alias("content"))
            parts = parts.join(earlier.select(*same).unionByName(whole), same, "left_anti")
        parts = parts.select(F.lit(entity.name).alias("entity"), "*").persist()
        good = parts.where(F.col("bad_records") == 0).select("file_name")
        rows = parsed.join(good, "file_name", "left_semi").select(*entity.raw_columns)
        storage.write_version(rows, f"{folder}/raw", batch_id)
        storage.write_version(parts, f"{folder}/log", batch_id)
        parts.unpersist()
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, landing_folder: str, pattern: str, entity: Entity,
                 folder: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str = "1 minute", source: DataFrame | None = None,
                 compact_every: int = 20):
    """Start the ingest stream of one entity; returns the running ``StreamingQuery``.

    ``folder`` holds the raw table, the log of files and the checkpoint.
    The landing rows come from the Parquet landing table in ``landing_folder``, or from
    ``source``, any streaming DataFrame of landing rows (such as landed text files). The
    log of files is compacted into one list every ``compact_every`` batches.
    """
    stream = source if source is not None else landing_stream(
        spark, landing_folder, pattern, entity.landing_schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(spark, df, bid, entity, folder, compact_every)
    ).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """Accepted files so far: entity, file_name, received_at, record_count."""
    parts = _parts(spark, folder)
    return None if parts is None else _accepted(parts)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Files with a bad record so far: entity, file_name, received_at, bad_records, reason."""
    parts = _parts(spark, folder)
    if parts is None:
        return None
    return parts.where(F.col("bad_records") > 0).groupBy("entity", "file_name").agg(
        F.min("received_at").alias("received_at"), F.sum("bad_records").alias("bad_records"),
        F.min("first_reason").alias("reason"))


def raw_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows of accepted files ingested so far."""
    rows = storage.read_all_versions(spark, f"{folder}/raw")
    if rows is None:
        return None
    return rows.join(rejected_files(spark, folder).select("file_name"), "file_name", "left_anti").select(*rows.columns)

"""Keep the validated tables current with streaming upserts.

Each landing table is read as a stream; every micro-batch cleans its good records with the
same rules as the batch build and lists the files it saw. A file may come in parts over several
batches: it counts as one, and is left out if any part has a bad record. The target is kept merge-on-read: base
snapshots (version 0 is the initial target) plus one change version per micro-batch. The
current target is the newest base upserted with the later changes in order of
batch, received_at and file_name, as one set-based merge (see ``operators.upsert``), which equals
applying every file's MERGE one after another. A micro-batch therefore writes only its own
rows; compaction every few batches writes a new base. A replayed batch finds its change
version complete and writes nothing, so NULL keys (always inserted) never repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.operators.upsert import ordered_upsert
from retailkit.plans import validate
from retailkit.plans.validate import (
    customer_recency,
    ORDERS_CLEAN_COLUMNS,
    VALID_CUSTOMER_COLUMNS,
    VALID_PRODUCT_COLUMNS,
)
from retailkit.sources import storage
from retailkit.sources.csv_files import parse_customer_lines, parse_product_lines
from retailkit.sources.files import accepted_rows
from retailkit.sources.json_docs import parse_order_documents
from retailkit.sources.landing import (
    CSV_LANDING_SCHEMA,
    JSON_LANDING_SCHEMA,
    arrival_files,
    initial_files,
    landing_stream,
)

@dataclass(frozen=True)
class MergeSpec:
    """What one entity's upsert needs."""

    name: str
    landing_schema: str
    key: str
    columns: list[str]
    update_columns: list[str]
    reduce_order: Callable[[], list[Column]]
    parse: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame]
    arrivals_only: bool
    hooks: Sequence[BatchHook] = field(default_factory=tuple)


#: Called after each batch with the session, the spec, the batch's version and the stream's folder.
BatchHook = Callable[[SparkSession, MergeSpec, int, str], None]


def clean_customers(raw: DataFrame, at: datetime | None = None) -> DataFrame:
    """Cleaned customer rows, with file order and line for tie-breaks."""
    return validate.clean_customers(raw, at).select(
        *VALID_CUSTOMER_COLUMNS, "received_at", "file_name", "line")


def clean_products(raw: DataFrame) -> DataFrame:
    """Distinct cleaned product rows of each file."""
    return validate.clean_products(raw.select(*VALID_PRODUCT_COLUMNS, "received_at", "file_name")) \
        .select(*VALID_PRODUCT_COLUMNS, "received_at", "file_name").distinct()


def clean_orders(raw: DataFrame) -> DataFrame:
    """Incrementally cleaned order rows (USD converted, all INR)."""
    elements = validate.order_elements(raw)
    return validate.clean_order_changes(elements, keep=("file_name", "received_at", "position"))


def customer_changes(lines: DataFrame) -> DataFrame:
    """Cleaned customer rows of accepted files."""
    return clean_customers(accepted_rows(parse_customer_lines(lines)))


def order_changes(docs: DataFrame) -> DataFrame:
    """Incrementally cleaned order rows of accepted files."""
    return clean_orders(accepted_rows(parse_order_documents(docs)))


def product_tie_break() -> list[Column]:
    """Several distinct rows of one id in one file: any may win; pick one deterministically."""
    return [F.col(c).asc_nulls_first() for c in (
        "product_name", "category", "price", "currency", "stock_quantity", "availability_status")]


def order_recency() -> list[Column]:
    """Latest updated_at (NULL first) inside a file; equal stamps fall back to the content."""
    return [F.col("updated_at").desc_nulls_first(), F.col("status").asc_nulls_first(),
            F.col("order_amount").desc_nulls_first(), F.col("position").desc()]


CUSTOMER_MERGE = MergeSpec(
    name="valid_customers",
    landing_schema=CSV_LANDING_SCHEMA,
    key="customer_id",
    columns=VALID_CUSTOMER_COLUMNS,
    update_columns=["name", "email", "phone", "gender", "age", "country", "created_at", "load_ts"],
    reduce_order=customer_recency,
    parse=parse_customer_lines,
    clean=clean_customers,
    arrivals_only=True,
)

PRODUCT_MERGE = MergeSpec(
    name="valid_products",
    landing_schema=CSV_LANDING_SCHEMA,
    key="product_id",
    columns=VALID_PRODUCT_COLUMNS,
    update_columns=["product_name", "category", "price", "stock_quantity", "availability_status"],
    reduce_order=product_tie_break,
    parse=parse_product_lines,
    clean=clean_products,
    arrivals_only=True,
)

ORDER_MERGE = MergeSpec(
    name="orders_clean",
    landing_schema=JSON_LANDING_SCHEMA,
    key="order_id",
    columns=ORDERS_CLEAN_COLUMNS,
    update_columns=["order_amount", "currency", "status", "updated_at"],
    reduce_order=order_recency,
    parse=parse_order_documents,
    clean=clean_orders,
    arrivals_only=False,
)


def empty_target(spark: SparkSession, spec: MergeSpec) -> DataFrame:
    """A target with the right columns and no rows."""
    nothing = spec.parse(spark.createDataFrame([], spec.landing_schema))
    schema = spec.clean(nothing).select(*spec.columns).schema
    return spark.createDataFrame([], schema)


def initial_target(spark: SparkSession, spec: MergeSpec, landing: DataFrame | None) -> DataFrame:
    """The target before any arrival: the batch build over the initial load, or empty."""
    if spec.name == "valid_customers":
        raw = accepted_rows(parse_customer_lines(initial_files(landing)))
        return validate.build_valid_customers(raw)
    if spec.name == "valid_products":
        raw = accepted_rows(parse_product_lines(initial_files(landing)))
        return validate.build_valid_products(raw)
    return empty_target(spark, spec)


VERSION = "_version"
CHANGE_ORDER = (VERSION, "received_at", "file_name")


def _tables(spec: MergeSpec, folder: str) -> tuple[str, str, str]:
    """The target's base snapshots, and the changes and files of each batch."""
    return f"{folder}/{spec.name}", f"{folder}/{spec.name}_changes", f"{folder}/{spec.name}_files"


def merged_files(spark: SparkSession, spec: MergeSpec, folder: str, as_of: int | None = None) -> DataFrame | None:
    """Every file that the batches up to ``as_of`` saw: file_name, its first version (_version),
    its last one (last) and whether any part of it has a bad record (bad).

    Read from the newest compacted list and the few lists written after it, so a reader opens a
    bounded number of folders, however long the stream has run.
    """
    files_table = _tables(spec, folder)[2]
    below = None if as_of is None else as_of + 1
    compacted = storage.latest_version(spark, f"{files_table}_so_far", below=below)
    later = [v for v in storage.committed_versions(spark, files_table)
             if (compacted is None or v > compacted) and (below is None or v < below)]
    parts = []
    if compacted is not None:
        parts.append(storage.read_version(spark, f"{files_table}_so_far", compacted))
    if later:
        parts.append(spark.read.parquet(*storage.version_paths(spark, files_table, later)).select(
            "file_name", VERSION, F.col(VERSION).alias("last"), "bad"))
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(
        F.min(VERSION).alias(VERSION), F.max("last").alias("last"), F.max("bad").alias("bad"))


def current_target(spark: SparkSession, spec: MergeSpec, folder: str,
                   as_of: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """The target after batch version ``as_of`` (default: the newest), or only its rows with one of ``keys``.

    The newest base snapshot at or before ``as_of`` is merged with the change versions
    written after it, in version order, as one set-based upsert. A base that was written
    between two parts of one file is passed over for an older one.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        return rows if keys is None else rows.join(keys, spec.key, "left_semi").select(*rows.columns)

    base_table, changes_table, _ = _tables(spec, folder)
    below = None if as_of is None else as_of + 1
    bases = [v for v in storage.committed_versions(spark, base_table) if below is None or v < below]
    versions = [v for v in storage.committed_versions(spark, changes_table) if below is None or v < below]
    if not versions or versions[-1] <= bases[-1]:
        return chosen(storage.read_version(spark, base_table, bases[-1]))
    files = merged_files(spark, spec, folder, as_of=versions[-1])
    while not files.where((F.col(VERSION) <= bases[-1]) & (F.col("last") > bases[-1])).isEmpty():
        bases.pop()
    base = chosen(storage.read_version(spark, base_table, bases[-1]))
    later = storage.version_paths(spark, changes_table, [v for v in versions if v > bases[-1]])
    changes = chosen(spark.read.parquet(*later)).join(files.where(~F.col("bad")).select("file_name", VERSION), "file_name")
    merged = ordered_upsert(base, changes, spec.key, spec.update_columns, spec.reduce_order(),
                            batch_order=CHANGE_ORDER)
    return merged.select(*spec.columns)


def changed_rows(spark: SparkSession, spec: MergeSpec, folder: str, version: int) -> DataFrame | None:
    """The target's rows that the batch of this version changed or added, as they stood after it.

    None if the batch has further parts of a file that an earlier one began: a bad record in them
    takes back what the file had changed, so any row may differ.
    """
    files = merged_files(spark, spec, folder, as_of=version).where(F.col("last") == version)
    if not files.where(F.col(VERSION) < version).isEmpty():
        return None
    changes = storage.read_version(spark, _tables(spec, folder)[1], version).join(
        files.where(~F.col("bad")), "file_name", "left_semi")
    keys = changes.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    return current_target(spark, spec, folder, as_of=version, keys=keys).unionByName(
        changes.where(F.col(spec.key).isNull()).select(*spec.columns))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, spec: MergeSpec,
                folder: str, compact_every: int = 20) -> None:
    """Record one micro-batch's cleaned changes; a replay of a finished batch changes nothing.

    Only the batch's own rows are written (version ``batch_id + 1`` of the change table), so
    a batch costs what it carries, not the size of the target. Every ``compact_every``
    versions the current target is written as a new base snapshot and the files seen so far as
    one list, which bounds the changes and the lists that a reader opens.
    """
    base_table, changes_table, files_table = _tables(spec, folder)
    version = batch_id + 1
    if not storage.is_complete(spark, changes_table, version):
        parsed = spec.parse(arrival_files(batch) if spec.arrivals_only else batch)
        files = parsed.groupBy("file_name").agg((F.count("bad_reason") > 0).alias("bad"))
        storage.ensure_version(spark, files.withColumn(VERSION, F.lit(version)), files_table, version)
        good = parsed.where(F.col("bad_reason").isNull())
        storage.write_version(spec.clean(good), changes_table, version)
    if version % compact_every == 0:
        compact(spark, spec, folder, version)
    for hook in spec.hooks:
        hook(spark, spec, version, folder)


def compact(spark: SparkSession, spec: MergeSpec, folder: str, version: int) -> None:
    """Write the target and the list of files, both as of a version, so that readers start there."""
    base_table, _, files_table = _tables(spec, folder)
    storage.ensure_version(spark, current_target(spark, spec, folder, as_of=version), base_table, version)
    files = merged_files(spark, spec, folder, as_of=version)
    if files is not None:
        storage.ensure_version(spark, files, f"{files_table}_so_far", version)


def write_target(spark: SparkSession, spec: MergeSpec, folder: str) -> DataFrame:
    """Write the current target as a base snapshot, unless it is one already; returns it."""
    base_table, changes_table, _ = _tables(spec, folder)
    version = storage.latest_version(spark, changes_table) or 0
    storage.ensure_version(spark, current_target(spark, spec, folder), base_table, version)
    return storage.read_latest(spark, base_table)


def prepare_target(spark: SparkSession, spec: MergeSpec, folder: str,
                   landing: DataFrame | None = None) -> None:
    """Write base version 0 of the target once; an existing one is kept on restart."""
    base_table = _tables(spec, folder)[0]
    if storage.latest_version(spark, base_table) is None:
        storage.write_version(initial_target(spark, spec, landing).select(*spec.columns), base_table, 0)
        for hook in spec.hooks:
            hook(spark, spec, 0, folder)


def start_merge(spark: SparkSession, spec: MergeSpec, landing_folder: str, pattern: str,
                folder: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                processing_time: str = "1 minute", source: DataFrame | None = None,
                initial: DataFrame | None = None, compact_every: int = 20):
    """Start the continuous upsert of one entity; returns the running ``StreamingQuery``.

    The initial target is built first from the batch landing table (initial-load files).
    ``source`` and ``initial`` replace the Parquet landing table with any streaming and
    batch DataFrames of landing rows (such as landed text files). A new base snapshot is
    written every ``compact_every`` batches.
    """
    landing = initial if initial is not None else spark.read.schema(spec.landing_schema).parquet(
        f"{landing_folder.rstrip('/')}/{pattern}")
    prepare_target(spark, spec, folder, landing)
    stream = source if source is not None else landing_stream(
        spark, landing_folder, pattern, spec.landing_schema, max_files_per_trigger)
    if spec.arrivals_only:
        stream = stream.where(F.col("received_at") >= F.lit(S.INITIAL_LOAD_END))
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: merge_batch(spark, df, bid, spec, folder, compact_every)
    ).option("checkpointLocation", f"{folder}/_checkpoint_{spec.name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


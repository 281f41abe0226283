"""Alerts for orders that stay pending for too long, raised while order files stream in.

Three tables stand in the stream's folder, with one version per micro-batch. ``seen`` has when each
order of the batch was first received as pending and with another status. ``open_orders`` is the
short list of orders that are still waiting or have an alert. ``alerts`` has the alerts that the
batch raised, for whoever is to be told. A repeated batch finds its versions written.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.plans import validate
from retailkit.sources import storage
from retailkit.sources.files import accepted_rows
from retailkit.sources.json_docs import parse_order_documents
from retailkit.sources.landing import JSON_LANDING_SCHEMA, landing_stream
from retailkit.sources.storage import staged

SEEN, OPEN, ALERTS = "seen", "open_orders", "alerts"

OPEN_SCHEMA = "order_id string, pending_since timestamp, alert_due timestamp, resolved_at timestamp, raised boolean"


def first_seen(accepted: DataFrame) -> DataFrame:
    """When each order was first received as PENDING, and first with any other known status."""
    rows = validate.build_valid_orders(accepted, keep=("received_at",)).where(
        F.col("order_id").isNotNull() & (F.col("status") != S.UNKNOWN))
    pending = F.col("status") == S.PENDING
    return rows.groupBy("order_id").agg(
        F.min(F.when(pending, F.col("received_at"))).alias("pending_since"), F.min(F.when(~pending, F.col("received_at"))).alias("resolved_at"))


def _moved_on(seen: DataFrame) -> DataFrame:
    """One row for each order that was received with another status than PENDING."""
    return seen.where(F.col("resolved_at").isNotNull()).groupBy("order_id").agg(
        F.min("pending_since").alias("pending_since"), F.min("resolved_at").alias("resolved_at"))


def alert_batch(spark: SparkSession, docs: DataFrame, batch_id: int, folder: str, wait: timedelta = S.PENDING_WAIT,
                compact_every: int = 20) -> None:
    """Take one micro-batch of order files in; safe to repeat.

    An order joins the open ones when it is first pending, unless an earlier batch had it with
    another status: of all that was seen before, only ids are looked at for this. It leaves them if
    another status was received in time. An alert is due ``wait`` after the order was first pending,
    and raised by the first batch with an accepted file received later than that. Every few batches
    the ids that have moved on are written as one table, which bounds what a batch opens.
    """
    version = batch_id + 1
    if storage.is_complete(spark, f"{folder}/{OPEN}", version):
        return
    accepted = staged(accepted_rows(parse_order_documents(docs)), "accepted-documents")
    storage.ensure_version(spark, first_seen(accepted), f"{folder}/{SEEN}", version)
    seen = storage.read_version(spark, f"{folder}/{SEEN}", version)
    now = accepted.agg(F.unix_micros(F.max("received_at"))).first()[0]

    earlier = storage.latest_version(spark, f"{folder}/{OPEN}", below=version)
    still_open = spark.createDataFrame([], OPEN_SCHEMA) if earlier is None else storage.read_version(spark, f"{folder}/{OPEN}", earlier)
    new = seen.where(F.col("pending_since").isNotNull()).join(still_open, "order_id", "left_anti")
    before = storage.rows_so_far(spark, f"{folder}/{SEEN}", below=version)
    if before is not None:
        new = new.join(before.where(F.col("resolved_at").isNotNull()).select("order_id"), "order_id", "left_anti")
    known = still_open.join(seen.select("order_id", F.col("resolved_at").alias("_moved_on")), "order_id", "left") \
        .withColumn("resolved_at", F.least("resolved_at", "_moved_on")).drop("_moved_on")
    new = new.select("order_id", "pending_since", (F.col("pending_since") + F.lit(wait)).alias("alert_due"), "resolved_at", F.lit(False).alias("raised"))
    waiting = known.unionByName(new).where(F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("alert_due")))
    due = F.lit(False) if now is None else F.col("alert_due") < F.timestamp_micros(F.lit(now))
    judged = staged(waiting.withColumn("_due", due), "judged-orders")
    storage.ensure_version(spark, judged.where(F.col("_due") & ~F.col("raised")).drop("_due", "raised"), f"{folder}/{ALERTS}", version)
    if version % compact_every == 0:
        storage.summarise_rows(spark, f"{folder}/{SEEN}", version, _moved_on)
    storage.ensure_version(spark, judged.withColumn("raised", F.col("raised") | F.col("_due")).drop("_due"), f"{folder}/{OPEN}", version)


def start_alerts(spark: SparkSession, landing_folder: str, pattern: str, folder: str, wait: timedelta = S.PENDING_WAIT,
                 available_now: bool = True, max_files_per_trigger: int | None = None, processing_time: str = "1 minute"):
    """Start raising alerts; returns the running ``StreamingQuery``.

    Order files must arrive in order of their received_at, and each within one micro-batch.
    """
    stream = landing_stream(spark, landing_folder, pattern, JSON_LANDING_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: alert_batch(spark, df, bid, folder, wait)) \
        .option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def raised_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far: order_id, pending_since, alert_due, and resolved_at once the order has moved on."""
    columns = ["order_id", "pending_since", "alert_due", "resolved_at"]
    if storage.latest_version(spark, f"{folder}/{OPEN}") is None:
        return spark.createDataFrame([], OPEN_SCHEMA).select(*columns)
    return storage.read_latest(spark, f"{folder}/{OPEN}").where(F.col("raised")).select(*columns)

"""Whole-file acceptance: a landing file is loaded completely or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.sources.storage import new_run_folder, write_new_table


def rejected_files(parsed: DataFrame, entity: str) -> DataFrame:
    """One row per file holding at least one bad record.

    Columns: entity, file_name, received_at, bad_records, reason. The per-file counts are
    combined map-side before the shuffle, so a very large file costs one row per task.
    """
    return (
        parsed.where(F.col("bad_reason").isNotNull())
        .groupBy("file_name")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("bad_records"),
            F.min("bad_reason").alias("first_reason"),
        )
        .select(
            F.lit(entity).alias("entity"),
            "file_name",
            "received_at",
            "bad_records",
            F.concat(F.col("bad_records").cast("string"), F.lit(" bad record(s), e.g. "),
                     F.col("first_reason")).alias("reason"),
        )
    )


def accepted_rows(parsed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Rows of files without any bad record.

    ``rejected`` is the stored list of bad files (file_name). Without it the list is written
    first: Spark then knows how small it is and sends it to the rows, which stay in place.
    """
    if rejected is None:
        spark = parsed.sparkSession
        bad = parsed.where(F.col("bad_reason").isNotNull()).select("file_name").distinct()
        path = new_run_folder(spark, "rejected-files")
        write_new_table(bad, path)
        rejected = spark.read.schema(bad.schema).parquet(path)
    return parsed.join(rejected.select("file_name"), "file_name", "left_anti").drop("bad_reason")


def file_parts(landing: DataFrame, parsed: DataFrame) -> DataFrame:
    """What some landing rows hold of each file: file_name, received_at, record_count,
    bad_records, first_reason, and landed_rows with content, a sum of row hashes.

    Files are counted from their landing rows, so one with nothing but a header is listed too.
    """
    text = [c for c in landing.columns if c not in ("file_name", "received_at")]
    landed = landing.select(
        "file_name", "received_at", F.lit(0).alias("record"), F.lit(None).cast("string").alias("bad_reason"),
        F.lit(1).alias("landed"), F.xxhash64(*text).cast("decimal(38,0)").alias("hash"))
    records = parsed.select(
        "file_name", "received_at", F.lit(1).alias("record"), "bad_reason",
        F.lit(0).alias("landed"), F.lit(0).cast("decimal(38,0)").alias("hash"))
    return landed.unionByName(records).groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.sum("record").alias("record_count"),
        F.count("bad_reason").alias("bad_records"),
        F.min("bad_reason").alias("first_reason"),
        F.sum("landed").alias("landed_rows"),
        F.sum("hash").alias("content"),
    )

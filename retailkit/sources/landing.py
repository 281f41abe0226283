"""Landing tables: one row per line or document of each landed file.

A landing table has ``file_name`` and ``received_at`` first, then ``line`` (CSV files) or
``body`` (JSON files). Files received before the initial-load cut-off form the initial load;
later files are arrivals, applied in order of ``received_at`` then ``file_name``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.settings import INITIAL_LOAD_END
from retailkit.sources.storage import is_folder

CSV_LANDING_SCHEMA = "file_name string, received_at timestamp, line string"
JSON_LANDING_SCHEMA = "file_name string, received_at timestamp, body string"


def read_landing(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Batch read of a landing table stored as Parquet (a file or a folder of files).

    Spark splits the files by size. A table stored as one large row group is parsed by one
    task; ``partitions`` deals its rows out to that many, at the cost of a shuffle.
    """
    df = spark.read.parquet(path)
    return df.repartition(partitions) if partitions else df


def landing_stream(spark: SparkSession, folder: str, pattern: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing table: the Parquet files in the folder ``folder/pattern``,
    or, if there is no such folder, the files in ``folder`` whose names match ``pattern``.

    Each new Parquet file is picked up once; the query's checkpoint records which files
    were read, so a restarted query resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{folder.rstrip('/')}/{pattern}"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def _from_text(reader_df: DataFrame, column: str) -> DataFrame:
    rows = reader_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias(column),
    )
    if column == "body":
        # A JSON Lines file may end in blank lines; they hold no document.
        rows = rows.where(F.trim(F.col("body")) != "")
    return rows


def landing_from_files(spark: SparkSession, folder: str, pattern: str = "*",
                       documents: bool = False, whole_files: bool = False) -> DataFrame:
    """Landing rows read straight from landed text files in ``folder``.

    CSV files give one ``line`` per text line. With ``documents``, JSON files give one
    ``body`` per line (JSON Lines), or one per file with ``whole_files`` (a document spread
    over several lines). ``file_name`` is the file's path and ``received_at`` its
    modification time, when the landing process wrote it.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    df = reader.text(folder, wholetext=whole_files)
    return _from_text(df, "body" if documents else "line")


def landing_stream_from_files(spark: SparkSession, folder: str, pattern: str = "*",
                              documents: bool = False, whole_files: bool = False,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming version of :func:`landing_from_files`: each new file is read once."""
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(folder, wholetext=whole_files)
    return _from_text(df, "body" if documents else "line")


def initial_files(df: DataFrame, cutoff: datetime = INITIAL_LOAD_END) -> DataFrame:
    """Rows of files received before the cut-off instant."""
    return df.where(F.col("received_at") < F.lit(cutoff))


def arrival_files(df: DataFrame, cutoff: datetime = INITIAL_LOAD_END) -> DataFrame:
    """Rows of files received at or after the cut-off instant."""
    return df.where(F.col("received_at") >= F.lit(cutoff))


def received_after(df: DataFrame, instant: datetime) -> DataFrame:
    """Rows of files received strictly after ``instant``."""
    return df.where(F.col("received_at") > F.lit(instant))

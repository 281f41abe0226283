"""The scheduled refresh: merge what has landed since the last run, then rebuild the star schema.

A refresh is known by its name. The three merged tables, the lists of files taken so far and the
star tables stand under that name in the shared folder, so the next run finds them and goes on
where the last one stopped. A run first writes down which files it takes and then merges them; a
run that was interrupted in between is finished, with the same files, by the next one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.plans import layers
from retailkit.sources import storage
from retailkit.sources.files import file_parts
from retailkit.streaming import merge

MERGES = {"customers": merge.CUSTOMER_MERGE, "products": merge.PRODUCT_MERGE, "orders": merge.ORDER_MERGE}


def state_folder(spark: SparkSession, name: str) -> str:
    """Where the refresh of this name keeps its tables, the same in every run."""
    return storage.table_folder(spark, name)


def _list_new_files(landing: DataFrame, entity: str, state: str, version: int) -> bool:
    """Write down the landed files that no earlier run took; returns whether there are any.

    Only the names and times of the landing table are read to find them. The rows of the new
    files are then looked for among those received since the earliest one.
    """
    spark, spec = landing.sparkSession, MERGES[entity]
    names = landing.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    seen = merge.merged_files(spark, spec, state, as_of=version - 1)
    new = names if seen is None else names.join(seen, "file_name", "left_anti")
    staged = storage.new_run_folder(spark, "new-files")
    storage.write_new_table(new, staged)
    new = spark.read.schema(new.schema).parquet(staged)
    if new.isEmpty():
        return False
    rows = _rows_of(landing, new)
    parts = file_parts(rows, spec.parse(rows)).select(
        "file_name", "received_at", "bad_records", F.col("first_reason").alias("reason"),
        (F.col("bad_records") > 0).alias("bad"), F.lit(version).alias(merge.VERSION))
    storage.write_version(parts, f"{state}/{spec.name}_files", version)
    return True


def _rows_of(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Landing rows of the listed files; the scan skips what was received before all of them."""
    first = files.agg(F.unix_micros(F.min("received_at"))).first()[0]
    since = landing.where(F.col("received_at") >= F.timestamp_micros(F.lit(first)))
    return since.join(files.select("file_name"), "file_name", "left_semi").select(*landing.columns)


def merge_new_files(landing: DataFrame, entity: str, state: str) -> int:
    """Merge the files that no earlier run took into the entity's table; returns how many were accepted.

    The first run builds the table from the initial load and merges the arrivals into it.
    """
    spark, spec = landing.sparkSession, MERGES[entity]
    files_table, accepted = f"{state}/{spec.name}_files", 0
    while True:
        version = (storage.latest_version(spark, f"{state}/{spec.name}_changes") or 0) + 1
        interrupted = storage.is_complete(spark, files_table, version)
        if not interrupted and not _list_new_files(landing, entity, state, version):
            return accepted
        files = storage.read_version(spark, files_table, version)
        rows = _rows_of(landing, files)
        if version == 1:
            merge.prepare_target(spark, spec, state, rows)
        else:
            spec = replace(spec, arrivals_only=False)
        merge.merge_batch(spark, rows, version - 1, spec, state)
        accepted += files.where(~F.col("bad")).count()
        if not interrupted:
            return accepted


def merged_table(spark: SparkSession, name: str, entity: str) -> DataFrame:
    """The merged table of an entity as the last run of this refresh left it."""
    return storage.read_latest(spark, f"{state_folder(spark, name)}/{MERGES[entity].name}")


def rejected_files(spark: SparkSession, name: str) -> DataFrame:
    """Files that the runs of this refresh skipped: entity, file_name, received_at, bad_records, reason."""
    out = None
    for entity, spec in MERGES.items():
        lists = storage.read_all_versions(spark, f"{state_folder(spark, name)}/{spec.name}_files")
        if lists is not None:
            bad = lists.where(F.col("bad")).select(
                F.lit(entity).alias("entity"), "file_name", "received_at", "bad_records", "reason")
            out = bad if out is None else out.unionByName(bad)
    return out


def star_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """A star table as the last run of this refresh built it."""
    return layers.current_table(spark, f"{name}/star", table)


def run_refresh(spark: SparkSession, landing: dict[str, DataFrame], name: str) -> list[tuple[str, int, int]]:
    """One run: merge the new files of the three entities, then rebuild the star tables.

    landing: the landing rows of customers, products and orders. Returns for each merged table
    its name, how many accepted files the run took in and how many rows it has now. A run
    without new files writes nothing, unless the star tables of an interrupted run are missing.
    """
    state = state_folder(spark, name)
    taken: dict[str, int] = {}

    def step(entity: str) -> None:
        taken[entity] = merge_new_files(landing[entity], entity, state)
        spec = MERGES[entity]
        merge.prepare_target(spark, spec, state, landing[entity])
        version = storage.latest_version(spark, f"{state}/{spec.name}_changes")
        if version is not None:
            merge.compact(spark, spec, state, version)

    storage.run_together([lambda e=e: step(e) for e in MERGES])
    tables = {e: storage.read_latest(spark, f"{state}/{spec.name}") for e, spec in MERGES.items()}
    versions = ",".join(str(storage.latest_version(spark, f"{state}/{spec.name}")) for spec in MERGES.values())
    if layers.current_source(spark, f"{name}/star") != versions:
        out = storage.new_run_folder(spark, "refreshed-star")
        layers.write_star_tables(tables["customers"], tables["products"], tables["orders"], out)
        layers.set_current(spark, f"{name}/star", out, source=versions)
    return [(MERGES[e].name, taken[e], tables[e].count()) for e in MERGES]

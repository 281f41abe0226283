"""Tables written by the jobs: versioned snapshots in the cluster's shared folder.

Jobs write under the folder the session names in ``spark.checkpoint.dir`` (never a
machine-local temporary folder). A streaming job writes one snapshot per micro-batch; each
write attempt goes to a new folder ``<table>/v=<n>.<attempt>``. A version is complete once one
of its attempts has its ``_SUCCESS`` marker, and is never rewritten: a replayed batch (same
input, by the stream's checkpoint) finds it complete and skips it, and an interrupted write is
redone in a fresh attempt folder, so no write ever replaces or removes files. Readers take the
first complete attempt of each version only.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local session without ``spark.checkpoint.dir`` uses its warehouse folder; on a cluster
    the setting is required, as a folder on one machine would lose what the others write.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = spark.conf.get("spark.sql.warehouse.dir") + "/_retailkit_work"
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/retailkit/{name}-{uuid.uuid4().hex[:12]}"


def write_new_table(df: DataFrame, path: str) -> None:
    """Materialize a DataFrame as Parquet at a path that must not exist yet.

    Tables of a job go to a folder of their own, so an existing path means a caller pointed
    the job at data it did not write; that data is left alone and the write fails.
    """
    df.write.mode("errorifexists").parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written to a new shared folder and read back.

    Steps that follow start from the files, so a lost executor does not repeat what came before,
    and Spark knows how large the table is when it plans joins with it.
    """
    path = new_run_folder(df.sparkSession, name)
    write_new_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(steps: Sequence[Callable[[], None]], parallelism: int = 4) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raises the first failure.

    Each step submits its own jobs; running them side by side lets small tables fill the
    executors while a large one is still writing, instead of leaving them idle between
    jobs. Every step runs to its end before this returns.
    """
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


def write_new_tables(tables: Sequence[tuple[DataFrame, str]], parallelism: int = 4) -> None:
    """Write several independent new tables (DataFrame, path) concurrently."""
    run_together([lambda df=df, path=path: write_new_table(df, path) for df, path in tables],
                 parallelism)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """The path exists and is a folder."""
    fs, p = _hadoop_path(spark, path)
    return fs.isDirectory(p)


def _complete_attempts(spark: SparkSession, table: str, version: str = "*") -> dict[int, str]:
    """Folder of the first complete attempt of each version, by version.

    One glob listing finds every marker, so the cost does not grow by a storage call per
    version as a long-running stream adds versions.
    """
    fs, markers = _hadoop_path(spark, f"{table}/v={version}.*/_SUCCESS")
    found = fs.globStatus(markers)
    out: dict[int, str] = {}
    for status in found or []:
        name = status.getPath().getParent().getName()
        number, _, attempt = name[2:].partition(".")
        if number.isdigit() and attempt:
            v = int(number)
            if v not in out or name < out[v]:
                out[v] = name
    return {v: f"{table}/{name}" for v, name in out.items()}


_claiming = threading.Lock()


def _claim_version(spark: SparkSession, table: str) -> int:
    """A version number above every complete one, which no other writer gets.

    The number is claimed by creating a file that must not exist yet. Shared file systems create
    it atomically; the lock does the same for the threads of one session on a local folder.
    """
    newest = latest_version(spark, table)
    version = 0 if newest is None else newest + 1
    with _claiming:
        while True:
            fs, claim = _hadoop_path(spark, f"{table}/_claims/{version}")
            try:
                if fs.createNewFile(claim):
                    return version
            except Py4JJavaError as error:
                if "AlreadyExists" not in error.java_exception.getClass().getName():
                    raise
            version += 1


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of a snapshot table whose write completed (a ``_SUCCESS`` marker exists)."""
    return sorted(_complete_attempts(spark, table))


def is_complete(spark: SparkSession, table: str, version: int) -> bool:
    """The version's write finished."""
    return version in _complete_attempts(spark, table, str(version))


def version_path(spark: SparkSession, table: str, version: int) -> str:
    """Folder of the complete version; raises if no attempt finished."""
    found = _complete_attempts(spark, table, str(version))
    if version not in found:
        raise FileNotFoundError(f"version {version} of {table} is not complete")
    return found[version]


def version_paths(spark: SparkSession, table: str, versions: Sequence[int]) -> list[str]:
    """Folders of several complete versions, found with one listing."""
    found = _complete_attempts(spark, table)
    return [found[v] for v in versions]


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write one version of a snapshot table into a new attempt folder; returns that folder.

    An earlier unfinished attempt is left as it is; readers skip it for lack of a marker.
    """
    path = f"{table}/v={version}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the batch jobs keep the versions of a named table, the same in every run."""
    return f"{shared_folder(spark)}/retailkit/tables/{name}"


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write the rows as the newest version of a table, and return them read back.

    Readers of the table see the earlier contents until the write is complete, then these.
    Writers that run at the same time each get a version of their own.
    """
    spark = df.sparkSession
    path = write_version(df, table, _claim_version(spark, table))
    return spark.read.schema(df.schema).parquet(path)


def ensure_version(spark: SparkSession, df: DataFrame, table: str, version: int) -> bool:
    """Write the version unless it is already complete; returns whether it wrote."""
    if is_complete(spark, table, version):
        return False
    write_version(df, table, version)
    return True


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The newest complete version, optionally only among versions below ``below``."""
    versions = [v for v in committed_versions(spark, table) if below is None or v < below]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(spark, table, version))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a snapshot table."""
    v = latest_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return read_version(spark, table, v)


def rows_so_far(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The rows of all complete versions before ``below``, from the newest summary of them (see
    ``summarise_rows``) and the versions written after it. So a reader opens a bounded number of
    folders, however many batches have added a version."""
    found = _complete_attempts(spark, table)
    summary = latest_version(spark, f"{table}_so_far", below=below)
    paths = [found[v] for v in sorted(found) if (summary is None or v > summary) and (below is None or v < below)]
    if summary is not None:
        paths.append(version_path(spark, f"{table}_so_far", summary))
    return spark.read.parquet(*paths) if paths else None


def summarise_rows(spark: SparkSession, table: str, version: int, summary: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows up to a version as one table for ``rows_so_far``; ``summary`` may reduce them."""
    rows = rows_so_far(spark, table, below=version + 1)
    if rows is not None:
        ensure_version(spark, summary(rows), f"{table}_so_far", version)


def read_all_versions(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """Union of the complete versions (an append-only table kept one version per batch)."""
    found = _complete_attempts(spark, table)
    versions = sorted(v for v in found if below is None or v < below)
    if not versions:
        return None
    return spark.read.parquet(*[found[v] for v in versions])

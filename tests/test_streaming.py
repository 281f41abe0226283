"""Streaming jobs: restarts resume, replays change nothing, each file loads once."""

from __future__ import annotations

import glob
import os
import tempfile
from dataclasses import replace

import pytest

from retailkit.operators.upsert import ordered_upsert
from retailkit.plans import load
from retailkit.sources import storage
from retailkit.streaming import ingest, merge


def write_chunk(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file ``folder/name``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/out")
    part = glob.glob(tmp + "/out/part-*.parquet")[0]
    os.makedirs(folder, exist_ok=True)
    os.replace(part, f"{folder}/{name}")


def chunks(df, n: int):
    """Split landing rows into ``n`` groups of whole files, in arrival order."""
    files = df.select("file_name", "received_at").distinct() \
        .orderBy("received_at", "file_name").collect()
    size = max(1, len(files) // n + 1)
    groups = [files[i:i + size] for i in range(0, len(files), size)]
    return [df.join(df.sparkSession.createDataFrame(g).select("file_name"), "file_name", "left_semi")
            for g in groups]


def canon(df):
    cols = [c for c in df.columns if c not in ("shipping_address", "load_ts")]
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_customer_merge_equals_batch_composition(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/customer_csv.parquet")
    landing, out = f"{scratch}/landing", f"{scratch}/state"
    for i, part in enumerate(chunks(lines, 5)):
        write_chunk(part, landing, f"customers_{i:03d}.parquet")
    spec = merge.CUSTOMER_MERGE
    # Compacting every second batch: the base snapshots and the changes after them agree.
    merge.start_merge(spark, spec, landing, "*.parquet", out, max_files_per_trigger=1,
                      compact_every=2).awaitTermination()
    assert len(storage.committed_versions(spark, f"{out}/valid_customers")) >= 2
    from retailkit.sources.landing import arrival_files
    initial = merge.initial_target(spark, spec, lines)
    expected = ordered_upsert(initial, merge.customer_changes(arrival_files(lines)), "customer_id",
                              spec.update_columns, spec.reduce_order())
    assert canon(merge.current_target(spark, spec, out)) == canon(expected)


def test_ingest_loads_each_file_once(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/order_docs.parquet")
    landing, out = f"{scratch}/landing", f"{scratch}/state"
    parts = chunks(docs, 3)
    write_chunk(parts[0], landing, "orders_000.parquet")
    ingest.start_ingest(spark, landing, "*.parquet", ingest.ORDERS, out).awaitTermination()
    # The same landing files delivered again in a later Parquet file are skipped.
    write_chunk(parts[0].unionByName(parts[1]), landing, "orders_001.parquet")
    write_chunk(parts[2], landing, "orders_002.parquet")
    ingest.start_ingest(spark, landing, "*.parquet", ingest.ORDERS, out,
                        max_files_per_trigger=1).awaitTermination()

    log = ingest.ingest_log(spark, out)
    assert log.count() == log.select("file_name").distinct().count()
    raw = ingest.raw_table(spark, out)
    expected = load.load_order_documents(docs)
    assert raw.count() == expected.count()
    assert sorted(r.file_name for r in log.collect()) == sorted(
        r.file_name for r in expected.select("file_name").distinct().collect())
    counts = {r.file_name: r.record_count for r in log.collect()}
    by_file = {r.file_name: r["count"] for r in expected.groupBy("file_name").count().collect()}
    assert counts == by_file


def test_ingest_skips_loaded_files_across_compacted_lists(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/order_docs.parquet")
    landing, out = f"{scratch}/landing", f"{scratch}/state"
    parts = chunks(docs, 4)
    for i, part in enumerate(parts):
        write_chunk(part, landing, f"orders_{i:03d}.parquet")
    # Every landing file once more, after the lists of loaded files have been compacted.
    write_chunk(docs, landing, f"orders_{len(parts):03d}.parquet")
    ingest.start_ingest(spark, landing, "*.parquet", ingest.ORDERS, out,
                        max_files_per_trigger=1, compact_every=2).awaitTermination()

    assert storage.committed_versions(spark, f"{out}/loaded") == [1, 3]
    log = ingest.ingest_log(spark, out)
    assert log.count() == log.select("file_name").distinct().count()
    expected = load.load_order_documents(docs)
    assert ingest.raw_table(spark, out).count() == expected.count()
    loaded = ingest.loaded_files(spark, out, len(parts) + 1)
    assert sorted(r.file_name for r in loaded.collect()) == sorted(r.file_name for r in log.collect())


def test_committed_versions_skip_unfinished_writes(spark, scratch):
    table = f"{scratch}/table"
    assert storage.committed_versions(spark, table) == []
    df = spark.range(3)
    for v in (0, 2, 11):
        storage.write_version(df, table, v)
    # A version folder without its success marker, as an interrupted write leaves it.
    os.makedirs(f"{table}/v=5.unfinished")
    open(f"{table}/v=5.unfinished/part-00000.parquet", "wb").close()
    assert storage.committed_versions(spark, table) == [0, 2, 11]
    assert storage.latest_version(spark, table, below=11) == 2
    assert not storage.is_complete(spark, table, 5)

    # Redoing the version writes a new attempt and leaves the unfinished one in place.
    assert storage.ensure_version(spark, spark.range(4), table, 5)
    assert not storage.ensure_version(spark, spark.range(9), table, 5)
    assert os.path.exists(f"{table}/v=5.unfinished/part-00000.parquet")
    assert storage.committed_versions(spark, table) == [0, 2, 5, 11]
    assert storage.read_version(spark, table, 5).count() == 4
    assert storage.read_all_versions(spark, table, below=6).count() == 3 + 3 + 4


def test_tables_written_together_and_failures_raised(spark, scratch):
    tables = [(spark.range(n), f"{scratch}/t{n}") for n in (1, 10, 100)]
    storage.write_new_tables(tables)
    assert [spark.read.parquet(path).count() for _, path in tables] == [1, 10, 100]

    done = []

    def fails():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        storage.run_together([lambda: done.append(1), fails, lambda: done.append(2)])
    assert sorted(done) == [1, 2]


def split_files(spark, folder: str) -> None:
    """A landing table of two part files. Three made-up order files span both: one is good, one
    has its broken document in the second part, one is a lone document."""
    at = "timestamp'2025-02-01 00:00:00'"
    bodies = [("good.json", '[{"order_id": "A", "product_id": "P", "order_amount": 1, "updated_at": "2025-01-01 00:00:00"}]'),
              ("bad.json", '[{"order_id": "B", "product_id": "P", "order_amount": 2}]'),
              ("good.json", '[{"order_id": "C", "product_id": "P", "order_amount": 3}]'),
              ("bad.json", '[{"order_id": '),
              ("last.json", '[{"order_id": "A", "product_id": "P", "order_amount": 9, "updated_at": "2025-01-02 00:00:00"}]')]
    for name, part in (("part-0.parquet", bodies[:2]), ("part-1.parquet", bodies[2:])):
        df = spark.createDataFrame(part, "file_name string, body string").selectExpr("file_name", f"{at} as received_at", "body")
        write_chunk(df, f"{folder}/order_docs.parquet", name)


def test_header_only_file_is_logged(spark, scratch):
    from retailkit.settings import CUSTOMER_HEADER

    df = spark.createDataFrame([("empty.csv", CUSTOMER_HEADER)], "file_name string, line string") \
        .selectExpr("file_name", "timestamp'2025-02-01 00:00:00' as received_at", "line")
    write_chunk(df, f"{scratch}/landing", "customers.parquet")
    ingest.start_ingest(spark, f"{scratch}/landing", "*.parquet", ingest.CUSTOMERS, f"{scratch}/in").awaitTermination()
    assert [(r.file_name, r.record_count) for r in ingest.ingest_log(spark, f"{scratch}/in").collect()] == [("empty.csv", 0)]


def test_jobs_resume_from_their_state(spark, data_dir, scratch):
    from retailkit import catalog

    docs = spark.read.parquet(f"{data_dir}/sf0.001/order_docs.parquet")
    parts = chunks(docs, 2)
    write_chunk(parts[0], f"{scratch}/order_docs.parquet", "part-0.parquet")
    catalog.merge_orders_stream(spark, scratch, f"{scratch}/state")
    write_chunk(parts[1], f"{scratch}/order_docs.parquet", "part-1.parquet")
    got = canon(catalog.merge_orders_stream(spark, scratch, f"{scratch}/state"))
    assert storage.committed_versions(spark, f"{scratch}/state/orders_clean_changes") == [1, 2]
    assert got == canon(catalog.merge_orders_stream(spark, f"{data_dir}/sf0.001"))

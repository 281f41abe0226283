"""The set-based upsert equals applying each file's MERGE one after another."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from retailkit.operators.upsert import ordered_upsert

COLUMNS = ["k", "a", "b", "ts"]
SCHEMA = "k string, a int, b string, ts timestamp_ntz"
CHANGE_SCHEMA = SCHEMA + ", received_at timestamp, file_name string"


def reduce_order():
    return [F.col("ts").desc_nulls_first(), F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]


def sequential_merge(target, files, update):
    """Plain-Python MERGE per file, in file order (the definition being reproduced)."""
    state = [dict(r) for r in target]
    for _, rows in sorted(files.items()):
        keyed = {}
        for r in rows:
            if r["k"] is None:
                continue
            best = keyed.get(r["k"])
            rank = (r["ts"] is not None, -(r["ts"].timestamp()) if r["ts"] else 0,
                    (r["a"] is not None, r["a"] or 0), (r["b"] is not None, r["b"] or ""))
            if best is None or rank < best[0]:
                keyed[r["k"]] = (rank, r)
        matched = set()
        for t in state:
            if t["k"] in keyed:
                matched.add(t["k"])
                for c in update:
                    t[c] = keyed[t["k"]][1][c]
        for k, (_, r) in keyed.items():
            if k not in matched:
                state.append({c: r[c] for c in COLUMNS})
        state += [{c: r[c] for c in COLUMNS} for r in rows if r["k"] is None]
    return [tuple(r[c] for c in COLUMNS) for r in state]


def key(t):
    return tuple((x is None, str(x)) for x in t)


def test_upsert_matches_sequential_merges(spark):
    rnd = random.Random(7)
    base = datetime(2024, 1, 1)
    target = [{"k": f"K{i}", "a": i, "b": f"t{i}", "ts": base} for i in range(6)]
    target.append({"k": None, "a": 99, "b": "null-key", "ts": None})
    files = {}
    for f in range(5):
        rows = []
        for _ in range(8):
            k = rnd.choice(["K0", "K1", "K2", "K7", "K8", None])
            ts = None if rnd.random() < 0.2 else base + timedelta(days=rnd.randint(0, 3))
            rows.append({"k": k, "a": rnd.randint(0, 3), "b": rnd.choice(["x", "y", None]), "ts": ts})
        files[(datetime(2025, 1, 1 + f, tzinfo=timezone.utc), f"f{f}.csv")] = rows
    update = ["a", "ts"]
    expected = sequential_merge(target, files, update)

    t_df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in target], SCHEMA)
    c_df = spark.createDataFrame(
        [tuple(r[c] for c in COLUMNS) + (recv, name) for (recv, name), rows in files.items() for r in rows],
        CHANGE_SCHEMA)
    got = sorted((tuple(r) for r in ordered_upsert(t_df, c_df, "k", update, reduce_order()).collect()), key=key)
    assert got == sorted(expected, key=key)


def test_update_may_write_null_and_protects_other_columns(spark):
    target = spark.createDataFrame([("K1", 5, "keep", datetime(2024, 1, 1))], SCHEMA)
    changes = spark.createDataFrame(
        [("K1", None, "new", datetime(2024, 2, 1), datetime(2025, 1, 1, tzinfo=timezone.utc), "f1")],
        CHANGE_SCHEMA)
    got = ordered_upsert(target, changes, "k", ["a", "ts"], reduce_order()).collect()
    assert [tuple(r) for r in got] == [("K1", None, "keep", datetime(2024, 2, 1))]


def test_older_row_in_later_file_overwrites(spark):
    target = spark.createDataFrame([("K1", 1, "t", datetime(2024, 5, 1))], SCHEMA)
    changes = spark.createDataFrame([
        ("K1", 2, "x", datetime(2024, 6, 1), datetime(2025, 1, 1, tzinfo=timezone.utc), "f1"),
        ("K1", 3, "y", datetime(2020, 1, 1), datetime(2025, 1, 2, tzinfo=timezone.utc), "f2"),
    ], CHANGE_SCHEMA)
    got = ordered_upsert(target, changes, "k", ["a", "ts"], reduce_order()).collect()
    assert [tuple(r) for r in got] == [("K1", 3, "t", datetime(2020, 1, 1))]


def test_repeated_target_keys_all_update(spark):
    target = spark.createDataFrame([("K1", 1, "a", None), ("K1", 2, "b", None)], SCHEMA)
    changes = spark.createDataFrame(
        [("K1", 9, "z", None, datetime(2025, 1, 1, tzinfo=timezone.utc), "f1")], CHANGE_SCHEMA)
    got = sorted(tuple(r) for r in ordered_upsert(target, changes, "k", ["a"], reduce_order()).collect())
    assert got == [("K1", 9, "a", None), ("K1", 9, "b", None)]

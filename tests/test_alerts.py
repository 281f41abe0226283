"""Alerts for stuck orders, whatever the micro-batches."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from helpers import at, order_landing

from retailkit.streaming import alerts


def _document(order, status):
    return json.dumps([{"order_id": order, "status": status}])


def test_same_alerts_in_any_batches_and_after_repeats(spark, scratch):
    pick = random.Random(8)
    files = {}
    for day in range(40):
        bodies = [_document(f"O{pick.randint(0, 90):02d}", pick.choice([" pending", "PENDING", "PENDING", "Shipped", None])) for _ in range(6)]
        files[f"f{day:02d}"] = (at("2025-01-01") + timedelta(days=day), bodies + (["[broken"] if day % 9 == 4 else []))
    pending, other = {}, {}
    accepted = {name: x for name, x in files.items() if "[broken" not in x[1]}
    for received, bodies in accepted.values():
        for body in bodies:
            row = json.loads(body)[0]
            status = (row["status"] or "unknown").strip().upper()
            if status != "UNKNOWN":
                (pending if status == "PENDING" else other).setdefault(row["order_id"], received)
    week, last = timedelta(days=7), max(received for received, _ in accepted.values())
    expected = {(o, t, t + week, other.get(o)) for o, t in pending.items() if t + week < last and not (o in other and other[o] <= t + week)}
    assert len(expected) > 5 and any(x[3] for x in expected)

    def utc(r):
        return tuple(x.astimezone(last.tzinfo) if hasattr(x, "astimezone") else x for x in r)

    for size in (40, 11):
        folder = f"{scratch}/{size}"
        names = sorted(files)
        for batch, start in enumerate(range(0, 40, size)):
            docs = order_landing(spark, {n: files[n] for n in names[start : start + size]})
            alerts.alert_batch(spark, docs, batch, folder, compact_every=2)
            alerts.alert_batch(spark, docs, batch, folder, compact_every=2)  # as after a restart
        assert {utc(r) for r in alerts.raised_alerts(spark, folder).collect()} == expected
        raised = [r.order_id for r in alerts.storage.read_all_versions(spark, f"{folder}/{alerts.ALERTS}").collect()]
        assert sorted(raised) == sorted(x[0] for x in expected)


def test_a_restarted_stream_reads_on(spark, scratch):
    def land(name, day, *statuses):
        docs = order_landing(spark, {name: (at(day), [_document(f"O{k}", s) for k, s in enumerate(statuses)])})
        docs.coalesce(1).write.mode("append").parquet(f"{scratch}/landing/order_docs.parquet")
        alerts.start_alerts(spark, f"{scratch}/landing", "order_docs.parquet", f"{scratch}/state").awaitTermination()
        return sorted((r.order_id, r.resolved_at is not None) for r in alerts.raised_alerts(spark, f"{scratch}/state").collect())

    assert land("a", "2025-01-01", "PENDING", "PENDING", "NEW") == []
    assert land("b", "2025-01-08", "PENDING", "SHIPPED", "PENDING") == []
    assert land("c", "2025-01-20", "NEW") == [("O0", True)]

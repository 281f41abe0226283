"""Records per person, the sales cube, demand forecasts, the schema profile and purged copies."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

from helpers import at, customer_landing, order_landing, product_landing

from retailkit import catalog
from retailkit.plans import cube, demand, history, load, people, purge, schema_profile, star, validate


def test_details_come_from_the_newest_record_that_has_them(spark):
    # Invented people; C1 and C2 share a phone number.
    raw = load.load_customer_files(customer_landing(spark, {
        "a": (at("2024-02-01"), ["C1,Ann,ann@x.org,9876543210,F,,30,India,2024-01-01", "C2,,,9876543210,,,17,,2024-06-01"]),
        "b": (at("2024-03-01"), ["C2, B. Ann ,,9876543210, ,,,Nepal,2024-05-01", "C3,,,,,,,,", ",Nobody,,,,,,,"])}), keep_line=True)
    fact = spark.createDataFrame(
        [("O1", "C1", "COMPLETED", 5.0, datetime(2024, 1, 2)), ("O1", "C2", "COMPLETED", 7.0, datetime(2024, 1, 3)), (None, "C2", "NEW", 1.0, datetime(2024, 1, 1)),
         ("O9", "C9", "COMPLETED", 5.0, datetime(2024, 1, 2)), ("O8", None, "COMPLETED", 5.0, datetime(2024, 1, 2))],
        "order_id string, customer_id string, status string, order_amount double, order_timestamp timestamp_ntz")
    out = {r.person_id: tuple(r)[1:] for r in people.customer_360(raw, people.customer_identity_groups(raw), fact).collect()}
    assert out == {
        "C1": (2, "B. Ann", "ann@x.org", "9876543210", "F", 30, "NEPAL", 1, 12.0, datetime(2024, 1, 1), datetime(2024, 1, 3)),
        "C3": (1, None, None, None, None, None, None, 0, 0.0, None, None)}


def test_cube_of_all_levels_and_of_nothing(spark):
    rows = [("O1", "C1", datetime(2024, 1, 2), 1.0, "COMPLETED", "X", "a"), ("O1", "C1", datetime(2024, 1, 2), 1.0, "COMPLETED", "X", "b"),
            ("O2", None, datetime(2024, 2, 2), 3.0, "COMPLETED", None, "a"), ("O3", "C2", datetime(2024, 2, 2), 9.0, "NEW", "X", "a")]
    schema = "order_id string, customer_id string, order_timestamp timestamp_ntz, order_amount double, status string, country string, category string"
    out = {tuple(r)[:4]: tuple(r)[4:] for r in cube.sales_cube(spark.createDataFrame(rows, schema)).collect()}
    assert out["", None, None, None] == (2, 1, 5.0) and out["country", None, None, None] == (1, 0, 3.0) and out["country", None, "X", None] == (1, 1, 2.0)
    assert out["month,category", date(2024, 1, 1), None, "b"] == (1, 1, 1.0) and len(out) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert [tuple(r) for r in cube.sales_cube(spark.createDataFrame([], schema)).collect()] == [("", None, None, None, 0, 0, None)]


def test_cube_looks_up_what_held_for_completed_orders_only(spark, scratch, monkeypatch):
    orders = [{"order_id": f"O{i}", "customer_id": "C1", "product_id": "P1", "order_amount": 2, "status": status,
               "order_timestamp": "2025-02-03"} for i, status in enumerate(["completed", "PENDING", "CANCELLED", None])]
    for name, rows in {
            "customer_csv": customer_landing(spark, {"c": (at("2025-01-01"), ["C1,Ann,,,,,30,India,2024-01-01"])}),
            "product_csv": product_landing(spark, {"p": (at("2025-01-01"), ["P1,mug,Home,5,INR,3,x"])}),
            "order_docs": order_landing(spark, {"o": (at("2025-03-01"), [json.dumps(orders)])})}.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    looked_up, look_up = [], history.fact_orders_as_of

    def noted(fact, *versions):
        looked_up.extend(r.order_id for r in fact.collect())
        return look_up(fact, *versions)

    monkeypatch.setattr(history, "fact_orders_as_of", noted)
    out = {r.level: r for r in catalog.build_sales_cube(spark, scratch).collect()}
    assert looked_up == ["O0"] and len(out) == 8
    assert tuple(out["month,country,category"])[1:] == (date(2025, 2, 1), "INDIA", "Home", 1, 1, 2.0)


START = datetime(2025, 10, 1, tzinfo=timezone.utc)
ORDERS = "order_id string, customer_id string, product_id string, date_id date, received_at timestamp"


def test_restocking_follows_past_demand_only(spark):
    products = load.load_product_files(product_landing(spark, {
        "p1": (at("2024-01-01"), ["P1,a,H,5,INR,3,x", "P1,a,H,5,INR,2,x", "P2,b,H,5,INR,-4,x", ",c,H,5,INR,4,x"]),
        "p2": (at("2025-12-01"), ["P1,a,H,5,INR,900,x", "P3,a,H,5,INR,900,x"])}))
    rows = [(f"O{k}", "C", "P1", (START - timedelta(days=k)).date(), START - timedelta(days=k - 1)) for k in range(2, 366)]
    rows += [("N1", "C", "P1", START.date(), START + timedelta(days=1))] * 2 + [("N2", "C", "P2", (START + timedelta(days=31)).date(), START)]
    out = {r.product_id: r for r in demand.plan_restocking(products, spark.createDataFrame(rows, ORDERS), START).collect()}
    assert set(out) == {"P1", "P2"} and (out["P1"].stock_quantity, out["P2"].stock_quantity) == (2, 0)
    assert 29 < out["P1"].expected_orders < 32 and 0 < out["P2"].expected_orders < 1 and (out["P1"].actual_orders, out["P2"].actual_orders) == (1, 0)
    assert 27 <= out["P1"].reorder <= 30 and out["P2"].reorder == 1


def test_repeat_orders_are_learned_from_the_past_only(spark):
    pick = random.Random(6)
    rows = []
    for c in range(400):  # every other customer orders each month, the others once
        first = START - timedelta(days=pick.randint(200, 400))
        for k in range(14 if c % 2 else 1):
            placed = first + timedelta(days=30 * k)
            rows.append((f"O{c}-{k}", f"C{c:03d}", "P", placed.date(), placed + timedelta(hours=1)))
    orders = spark.createDataFrame([*rows, ("X", None, "P", START.date(), START)], ORDERS)
    out = {r.customer_id: r for r in demand.predict_repeat_orders(orders, START).collect()}
    assert len(out) == 400 and all(0 <= r.probability <= 1 for r in out.values())
    assert min(out[f"C{c:03d}"].probability for c in range(1, 400, 2)) > max(out[f"C{c:03d}"].probability for c in range(0, 400, 2))
    assert {i for i, r in out.items() if r.ordered} == {r[1] for r in rows if START.date() <= r[3] < (START + timedelta(days=90)).date()}
    known = demand.predict_repeat_orders(spark.createDataFrame([r for r in rows if r[4] < START], ORDERS), START)
    assert {r.customer_id: r.probability for r in known.collect()} == {i: r.probability for i, r in out.items()}
    assert demand.predict_repeat_orders(orders.limit(0), START).count() == 0


def _walk(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, child in value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []:
        yield from _walk(child, path + name if isinstance(value, list) else f"{path}.{name}")


def test_profile_equals_a_walk_through_every_value(spark):
    bodies = ['[{"a":1,"b":{"c":[1,"x",null,[]]}},{"a":1.5,"a b":true,"b.c":2}]', "[]", '{"a":null}', "3", "null", '"x"', "[]", '[{"":{"x y":{}}}]']
    rows = load.load_order_documents(order_landing(spark, {"f": (at("2024-01-01"), bodies[:4]), "g": (at("2024-01-05"), bodies[4:])}))
    expected = {}
    for k, body in enumerate(bodies):
        found = list(_walk(json.loads(body)))
        for label in set(found):
            day = 1 if k < 4 else 5
            n, docs, first, last = expected.get(label, (0, 0, day, day))
            expected[label] = (n + found.count(label), docs + 1, min(first, day), max(last, day))
    out = schema_profile.profile_documents(rows)
    assert {(r.path, r.type): (r.value_count, r.document_count, r.first_received.day, r.last_received.day) for r in out.collect()} == expected
    assert schema_profile.profile_documents(rows.limit(0)).count() == 0


def test_purged_copies_keep_the_books(spark):
    # Invented customers: C1 is inactive, C2 ordered lately, C3 has an order without a readable time.
    customers = customer_landing(spark, {
        "c": (at("2024-02-01"), ["C1,Ann,,,,,,,2024-01-01", "", "C2,Bob,,,,,,,2024-01-01", "C3,Cid,,,,,,,2024-01-01", ",D,,,,,,,2024-01-01"]),
        "bad": (at("2024-02-02"), ["C1,Ann"]), "empty": (at("2024-02-03"), [])})

    def order(customer, day, **more):
        return {"order_id": None, "customer_id": customer, "order_timestamp": day, "order_amount": 1.50, "gift_message": "hi", **more}

    documents = [[order("C1", "2024-03-01", x=None), order("C2", "2025-03-01"), 5], order("C1", "2024-03-01"), [order("C3", "bad")], [], "text", [order("INVALID", "2024-01-01")]]
    orders = order_landing(spark, {"o": (at("2024-03-02"), [json.dumps(d) for d in documents])})
    lines, docs, counts = purge.purge(customers, orders, datetime(2025, 1, 1, tzinfo=timezone.utc))
    assert sorted(r.line for r in lines.collect() if r.file_name == "c")[:3] == ["", ",D,,,,,,,2024-01-01", "C2,Bob,,,,,,,2024-01-01"]
    assert lines.count() == 6
    for gone in (documents[0][0], documents[1]):
        del gone["customer_id"], gone["gift_message"]
    assert sorted(json.dumps(json.loads(r.body), sort_keys=True) for r in docs.collect()) == sorted(json.dumps(d, sort_keys=True) for d in documents)
    assert {tuple(r) for r in counts.collect()} == {("customers", "c", 4, 1), ("customers", "empty", 0, 0), ("orders", "o", 5, 2)}
    before, after = (star.fact_orders(validate.build_valid_orders(load.load_order_documents(d))).drop("customer_id") for d in (orders, docs))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0 and before.count() == 3

"""Cleaning rules of the validated layer."""

from __future__ import annotations

from datetime import datetime

from helpers import at, customer_landing, order_landing, product_landing

from retailkit.plans import load, validate
from retailkit.plans.audits import customer_age_eligibility

FIXED = datetime(2025, 1, 1, 12, 0)


def cust(cid, created, age="30", email="a@b.test", gender="Male", country="India"):
    return f"{cid},N {cid},{email},9000000000,{gender},1990-01-01,{age},{country},{created}"


def test_customers_latest_per_id_with_null_first_and_ties(spark):
    files = {
        "f1.csv": (at("2024-01-01"), [
            cust("C1", "2024-01-01 00:00:00"),
            cust("C1", "", email=" Mixed@Case.TEST "),        # NULL created_at wins
            cust("C2", "2024-05-01 00:00:00", age="17"),
            cust("", "2024-01-01 00:00:00"),
            cust("", "2024-02-01 00:00:00", gender="  "),
            cust("", "2024-03-01 00:00:00", country=""),
        ]),
        "f2.csv": (at("2024-02-01"), [cust("C2", "2024-05-01 00:00:00", age="101")]),
        "f3.csv": (at("2024-02-01"), [cust("C2", "2024-05-01 00:00:00", age="100")]),
    }
    raw = load.load_customer_files(customer_landing(spark, files), keep_line=True)
    got = {r.customer_id: r for r in validate.build_valid_customers(raw, FIXED).collect()}
    assert set(got) == {"C1", "C2", None}
    assert got["C1"].email == "mixed@case.test" and got["C1"].created_at is None
    # Equal created_at: the later file wins (same instant, larger file name).
    assert got["C2"].age == 100
    # All NULL ids form one group; the newest wins and defaults are applied.
    assert got[None].created_at == datetime(2024, 3, 1) and got[None].country == "UNKNOWN"
    assert {r.load_ts for r in got.values()} == {FIXED}


def test_age_label_keeps_batch_text(spark):
    lines = [cust("C1", "2024-01-01 00:00:00", age=a) for a in ("17", "18", "100", "101", "")]
    raw = load.load_customer_files(customer_landing(spark, {"f.csv": (at("2024-01-01"), lines)}))
    labels = sorted((r.age is None, r.age or 0, r.age_label or "")
                    for r in customer_age_eligibility(raw).collect())
    assert labels == [(False, 17, "not elgible"), (False, 18, "18"), (False, 100, "100"),
                      (False, 101, "not elgible"), (True, 0, "")]
    valid_ages = validate.clean_customers(raw).select("age").collect()
    assert sorted((r.age is None, r.age) for r in valid_ages) == [
        (False, 18), (False, 100), (True, None), (True, None), (True, None)]


def test_products_clean_and_distinct(spark):
    lines = [
        "SKU1,  usb-c hUB ,Electronics,-5,USD,-2,",
        "SKU1,USB-C HUB,Electronics,,USD,,",
        "SKU1,usb-c hub,Electronics,3.5,USD,4,In Stock",
        "SKU2,a, ,1,INR,1,In Stock",
    ]
    raw = load.load_product_files(product_landing(spark, {"p.csv": (at("2024-01-01"), lines)}))
    got = sorted(tuple(r) for r in validate.build_valid_products(raw).collect())
    assert got == [
        ("SKU1", "Usb-C Hub", "Electronics", 0.0, "USD", 0, "UNKNOWN"),
        ("SKU1", "Usb-C Hub", "Electronics", 3.5, "USD", 4, "In Stock"),
        ("SKU2", "A", " ", 1.0, "INR", 1, "In Stock"),
    ]


def test_orders_flatten_and_clean(spark):
    docs = [
        '[{"order_id": "O1", "customer_id": "INVALID", "product_id": "P1", "order_amount": -3,'
        ' "currency": "USD", "payment_method": " card ", "shipping_address": {"city": "Pune"},'
        ' "order_timestamp": "2024-03-01T10:00:00+05:30", "delivery_date": "2024-03-05",'
        ' "status": " completed "},'
        ' {"order_id": null, "order_amount": "12.5", "status": null, "shipping_address": {"zip": "1"}},'
        ' {"customer_id": "C9"}]',
        '{"order_id": "LONE"}',
        "[]",
        '[{"order_id": "O2", "order_amount": null, "order_timestamp": "24/03/2024 10:00",'
        ' "delivery_date": "bad", "status": ""}]',
    ]
    raw = load.load_order_documents(order_landing(spark, {"o.json": (at("2024-03-02"), docs)}))
    got = sorted(validate.build_valid_orders(raw, FIXED).collect(), key=lambda r: (r.order_id is None, r.order_id or ""))
    assert [r.order_id for r in got] == ["O1", "O2", None]
    o1, o2, null_id = got
    assert o1.customer_id is None and o1.order_amount == 0.0 and o1.currency == "USD"
    assert o1.payment_method == "CARD" and o1.status == "COMPLETED" and o1.city == "Pune"
    assert o1.order_timestamp == datetime(2024, 3, 1, 10, 0)
    assert null_id.order_amount == 12.5 and null_id.status == "UNKNOWN" and null_id.city == "UNKNOWN"
    assert null_id.payment_method == "UNKNOWN"
    assert o2.order_amount == 0.0 and o2.order_timestamp is None and o2.delivery_date is None
    assert o2.status == ""


def test_incremental_order_cleaning(spark):
    docs = ['[' + ", ".join([
        '{"order_id": "A", "product_id": "P", "order_amount": 10, "currency": "USD"}',
        '{"order_id": "B", "product_id": "P", "order_amount": -10, "currency": "USD"}',
        '{"order_id": "C", "product_id": "P", "currency": "USD"}',
        '{"order_id": "D", "product_id": "P", "order_amount": -10, "currency": "INR"}',
        '{"order_id": "E", "product_id": "P", "order_amount": 10, "currency": "EUR"}',
        '{"order_id": "F", "product_id": "P", "currency": "INR"}',
        '{"order_id": "G", "product_id": "P", "order_amount": null, "currency": "INR"}',
        '{"order_id": "H", "order_amount": 1}',
    ]) + ']']
    raw = load.load_order_documents(order_landing(spark, {"o.json": (at("2024-03-02"), docs)}))
    changes = validate.clean_order_changes(validate.order_elements(raw))
    got = {r.order_id: (r.order_amount, r.currency) for r in changes.collect()}
    assert got == {"A": (830.0, "INR"), "B": (-830.0, "INR"), "C": (None, "INR"),
                   "D": (0.0, "INR"), "E": (10.0, "INR"), "F": (0.0, "INR"), "G": (None, "INR")}

"""Loading landing files: CSV field rules, JSON documents, whole-file rejection."""

from __future__ import annotations

from datetime import date, datetime

from helpers import at, customer_landing, order_landing, product_landing

from retailkit.plans import load

GOOD = "CUST000000001,Ann,ann@x.test,9000000001,Female,1990-05-01 10:00:00.000001,30,India,2024-01-02 03:04:05.000006"


def test_csv_fields_quotes_and_nulls(spark):
    lines = [
        GOOD,
        # Quoted comma, doubled quote, quoted empty string, unquoted empty field.
        'CUST000000002,"Doe, ""J""","",,male,1980-01-01,,UK,2024-02-01 00:00:00',
        # Padding is kept as written.
        "CUST000000003,  Bo  , B@X.TEST ,+91 98765 43210,\tOther,,45, usa ,2024-03-01T10:00:00Z",
        "",
    ]
    df = load.load_customer_files(customer_landing(spark, {"c1.csv": (at("2024-06-01"), lines)}))
    got = {r.customer_id: r for r in df.collect()}
    assert len(got) == 3
    a = got["CUST000000001"]
    assert a.date_of_birth == date(1990, 5, 1) and a.age == 30
    assert a.created_at == datetime(2024, 1, 2, 3, 4, 5, 6)
    b = got["CUST000000002"]
    assert b.name == 'Doe, "J"' and b.email == "" and b.phone is None and b.age is None
    c = got["CUST000000003"]
    assert c.name == "  Bo  " and c.email == " B@X.TEST " and c.gender == "\tOther"
    assert c.date_of_birth is None and c.created_at == datetime(2024, 3, 1, 10, 0)


def test_malformed_record_rejects_whole_file(spark):
    files = {
        "ok.csv": (at("2024-06-01"), [GOOD]),
        "few_fields.csv": (at("2024-06-02"), [GOOD, "CUST9,a,b"]),
        "bad_age.csv": (at("2024-06-03"), [GOOD.replace(",30,", ",x,")]),
        "bad_date.csv": (at("2024-06-04"), [GOOD.replace("1990-05-01 10:00:00.000001", "01/05/1990")]),
        "extra_field.csv": (at("2024-06-05"), [GOOD + ",extra"]),
    }
    landing = customer_landing(spark, files)
    loaded = load.load_customer_files(landing)
    assert {r.file_name for r in loaded.collect()} == {"ok.csv"}
    empty = product_landing(spark, {"p.csv": (at("2024-06-01"), [])})
    rejected = load.rejected_landing_files(landing, empty, order_landing(spark, {}).limit(0))
    got = {r.file_name: (r.entity, r.bad_records) for r in rejected.collect()}
    assert got == {name: ("customers", 1) for name in files if name != "ok.csv"}


def test_product_types(spark):
    lines = [
        "SKU1,usb-c hUB,Electronics,10.5,USD,3,In Stock",
        "SKU2,x,,-1.250,inr,,",
        "SKU3,y,Toys,abc,INR,1,In Stock",
    ]
    landing = product_landing(spark, {"p1.csv": (at("2024-06-01"), lines[:2]),
                                      "p2.csv": (at("2024-06-02"), lines[2:])})
    got = {r.product_id: r for r in load.load_product_files(landing).collect()}
    assert set(got) == {"SKU1", "SKU2"}
    assert got["SKU2"].price == -1.25 and got["SKU2"].stock_quantity is None
    assert got["SKU2"].category is None and got["SKU2"].availability_status is None


def test_order_documents(spark):
    files = {
        "o1.json": (at("2024-06-01"), ['[{"order_id": "A"}]', "[]", '{"order_id": "B"}', "null"]),
        "o2.json": (at("2024-06-02"), ['[{"order_id": "C"}]', '[{"order_id": "D"']),
    }
    docs = order_landing(spark, files)
    raw = load.load_order_documents(docs)
    assert raw.count() == 4
    assert {r.file_name for r in raw.collect()} == {"o1.json"}
    rejected = load.rejected_landing_files(
        customer_landing(spark, {}).limit(0), product_landing(spark, {}).limit(0), docs)
    assert [(r.entity, r.file_name, r.bad_records) for r in rejected.collect()] == [("orders", "o2.json", 1)]

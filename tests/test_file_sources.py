"""Loading straight from landed CSV and JSON files in a folder."""

from __future__ import annotations

import os

from retailkit.plans import load, validate
from retailkit.settings import CUSTOMER_HEADER
from retailkit.sources.landing import landing_from_files, landing_stream_from_files
from retailkit.streaming import ingest


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_csv_and_json_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # Made-up customers; the second file has a record with too few fields.
    write(landing, "customers_1.csv", CUSTOMER_HEADER + "\r\n"
          + 'C1,"Doe, J",a@b.test,9000000001,Male,1990-01-01,30,India,2024-01-01 00:00:00\r\n\r\n')
    write(landing, "customers_2.csv", CUSTOMER_HEADER + "\nC2,x\n")
    write(landing, "orders_1.json", '[{"order_id": "A", "order_amount": 5}]\n[]\n\n')
    write(landing, "orders_2.json", '[{"order_id": "B",\n  "order_amount": 7}]\n')

    lines = landing_from_files(spark, landing, "*.csv")
    customers = load.load_customer_files(lines).collect()
    assert [(r.customer_id, r.name, r.age) for r in customers] == [("C1", "Doe, J", 30)]
    assert customers[0].file_name.endswith("customers_1.csv")

    docs = landing_from_files(spark, landing, "orders_1.json", documents=True)
    orders = validate.build_valid_orders(load.load_order_documents(docs)).collect()
    assert [(r.order_id, r.order_amount) for r in orders] == [("A", 5.0)]

    whole = landing_from_files(spark, landing, "orders_2.json", documents=True, whole_files=True)
    assert [r.order_id for r in validate.build_valid_orders(load.load_order_documents(whole)).collect()] == ["B"]


def test_stream_ingest_from_files(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    write(landing, "customers_1.csv", CUSTOMER_HEADER
          + "\nC1,N,a@b.test,1,Male,1990-01-01,30,India,2024-01-01 00:00:00\n")
    source = landing_stream_from_files(spark, landing, "*.csv")
    ingest.start_ingest(spark, landing, "*.csv", ingest.CUSTOMERS, out, source=source).awaitTermination()
    write(landing, "customers_2.csv", CUSTOMER_HEADER
          + "\nC2,N,a@b.test,1,Male,1990-01-01,31,India,2024-01-01 00:00:00\n")
    source = landing_stream_from_files(spark, landing, "*.csv")
    ingest.start_ingest(spark, landing, "*.csv", ingest.CUSTOMERS, out, source=source).awaitTermination()
    log = ingest.ingest_log(spark, out).collect()
    assert sorted(os.path.basename(r.file_name) for r in log) == ["customers_1.csv", "customers_2.csv"]
    assert sorted(r.customer_id for r in ingest.raw_table(spark, out).collect()) == ["C1", "C2"]

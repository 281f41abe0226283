"""Jobs over a fact in which one customer, one product or the missing key owns most rows."""

from __future__ import annotations

import random

from retailkit.functions.text import title_case
from retailkit.plans import audits, reports


def test_quantiles_with_a_very_active_customer(spark):
    pick = random.Random(1)
    rows = [("hot" if k % 3 else f"C{k % 50}", round(pick.lognormvariate(5, 2), 2), "COMPLETED") for k in range(30_000)]
    fact = spark.createDataFrame([*rows, (None, 1.0, "COMPLETED"), ("gone", 1.0, "COMPLETED"), ("hot", 1e9, "NEW")],
                                 "customer_id string, order_amount double, status string")
    country = {"hot": "X"} | {f"C{k}": "Y" if k % 2 else "X" for k in range(50)} | {"idle": "Z"}
    out = reports.approx_order_amount_quantiles(fact, spark.createDataFrame(list(country.items()), "customer_id string, country string")).collect()
    assert {r.country for r in out} == {"X", "Y"}
    for r in out:
        amounts = sorted(a for c, a, _ in rows if country[c] == r.country)
        assert r.orders == len(amounts)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            assert value in amounts and abs(amounts.index(value) - share * len(amounts)) <= 0.01 * len(amounts) + 1


def test_orphans_among_popular_products(spark):
    rows = [(f"O{k}", pick, product) for k, (pick, product) in enumerate([("C1", "P1")] * 500 + [(None, "P1")] * 3 + [("C2", "P1"), ("C1", "P2"), (None, None)])]
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string")
    out = audits.orphan_fact_keys(fact, spark.createDataFrame([("C1",), ("C1",), (None,)], "customer_id string"),
                                  spark.createDataFrame([("P1",), (None,)], "product_id string"))
    assert sorted((int(r.order_id[1:]), r.missing_customer, r.missing_product) for r in out.collect()) == [
        (500, True, False), (501, True, False), (502, True, False), (503, True, False), (504, False, True), (505, True, True)]


def test_words_start_after_any_white_space(spark):
    names = ["large\u00a0widget", "usb-c\u3000hub", "o'neil\tmug", " tea pot "]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(title_case("name").alias("t"), title_case(title_case("name")).alias("again"))
    assert [tuple(r) for r in df.collect()] == [(t, t) for t in ("Large\u00a0Widget", "Usb-C\u3000Hub", "O'neil\tMug", "Tea Pot")]

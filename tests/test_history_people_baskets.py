"""Customer versions, orders as of their time, identity groups, segments, baskets and the forecast."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations

from helpers import at, customer_landing, order_landing, product_landing
from pyspark.sql import functions as F

from retailkit.operators.as_of import as_of_join
from retailkit.operators.components import connected_components
from retailkit.operators.ranks import values_at_ranks
from retailkit.plans import baskets, forecast, history, load, people


def test_late_record_takes_its_place_in_time(spark):
    raw = load.load_customer_files(customer_landing(spark, {
        "first": (at("2024-02-01"), ["C1,Ann,,,,,30,India,2024-01-01", "C1,Ann,,,,,30,Nepal,2024-03-01", ",No id,,,,,,,2024-01-01"]),
        "late": (at("2025-02-01"), ["C1,Ann,,,,,30,Japan,2024-02-01", "C1,Ann,,5,,,30,Nepal,2024-04-01", "C1,Ann,,,,,30,Nowhere,"])}),
        keep_line=True)
    out = history.dim_customers_history(raw).orderBy("version").collect()
    assert [(r.version, r.country, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in out] == [
        (1, "INDIA", 1, 2, False), (2, "JAPAN", 2, 3, False), (3, "NEPAL", 3, None, True)]


def test_as_of_join_equals_looking_back_row_by_row(spark):
    pick = random.Random(3)
    rows = [(i, "hot" if i % 3 else pick.choice([None, "a", "b", "unknown"]), pick.choice([None, *range(60)])) for i in range(300)]
    versions = [(k, t, pick.choice([None, t])) for k in ("hot", "a", "b") for t in sorted(pick.sample(range(60), 9))]
    got = as_of_join(spark.createDataFrame(rows, "id long, key string, at long"),
                     spark.createDataFrame(versions, "key string, at long, was long"), "key", "at", ["was"], width=7)

    def before(key, t):
        held = [was for k, v, was in versions if k == key and t is not None and v <= t]
        return held[-1] if held else None

    assert sorted((r.id, r.was) for r in got.collect()) == [(i, before(k, t)) for i, k, t in rows]


def test_as_of_join_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        computed.add(1)
        return key

    rows = spark.range(50).select("id", counted(F.lit("a")).alias("key"), F.col("id").alias("at"))
    versions = spark.createDataFrame([("a", 10, "x")], "key string, at long, was string")
    assert as_of_join(rows, versions, "key", "at", ["was"], width=7).where("was = 'x'").count() == 40
    assert computed.value == 50


def test_later_changes_leave_orders_alone(spark):
    customers = load.load_customer_files(customer_landing(spark, {
        "c": (at("2025-06-01"), ["C1,Ann,,,,,30,India,2024-01-01", "C1,Ann,,,,,31,Nepal,2025-01-01"])}), keep_line=True)
    products = load.load_product_files(product_landing(spark, {
        "p1": (at("2024-02-01"), ["P1,mug,Home,5,INR,3,x", "P1,mug,Garden,9,INR,3,x", "P1,mug,Art,9,INR,3,x"]),
        "p2": (at("2025-02-01"), ["P1,mug,Home,50,INR,3,x"])}))
    fact = spark.createDataFrame(
        [("O1", "C1", "P1", datetime(2024, 6, 1), 1.0, "NEW"), ("O1", "C1", "P1", datetime(2024, 6, 1), 1.0, "NEW"),
         ("O2", "C1", "P1", datetime(2024, 1, 1), 1.0, "NEW"), ("O3", None, "P9", datetime(2025, 6, 1), 1.0, "NEW")],
        "order_id string, customer_id string, product_id string, order_timestamp timestamp_ntz, order_amount double, status string")
    out = history.fact_orders_as_of(fact, history.dim_customers_history(customers), products)
    assert sorted((r.order_id, r.country, r.category, r.list_price) for r in out.collect() if r.order_id != "O3") == [
        ("O1", "INDIA", "Art", 9.0), ("O1", "INDIA", "Art", 9.0), ("O2", "INDIA", None, None)]
    assert out.where("order_id = 'O3' and country is null and category is null").count() == 1


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(700)]
    random.Random(1).shuffle(chain)
    hub = [(f"h{i:04d}", "h0500") for i in range(1000)]
    out = connected_components(spark.createDataFrame(chain + hub + [("x", "x")], "a string, b string"))
    roots = {r.node: r.root for r in out.collect()}
    assert out.count() == len(roots) == 1701
    assert {roots[f"c{i:04d}"] for i in range(701)} == {"c0000"} and {roots[f"h{i:04d}"] for i in range(1000)} == {"h0000"}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_people_share_emails_or_phones_but_not_defaults(spark):
    # Invented contact details.
    raw = load.load_customer_files(customer_landing(spark, {"f": (at("2025-01-01"), [
        "C5,E,One@x.org,,,,,,", "C4,D, one@x.org ,+91 98765 43210,,,,,", "C3,C,,09876543210,,,,,", "C2,B,,43210,,,,,",
        "C1,A,,43210,,,,,", "C1,A,unknown@mail.com,0000000000,,,,,", "C2,B,UNKNOWN@mail.com,+91 0000000000,,,,,", ",X,one@x.org,,,,,,"])}))
    out = {r.customer_id: (r.person_id, r.group_size) for r in people.customer_identity_groups(raw).collect()}
    assert out == {"C5": ("C3", 3), "C4": ("C3", 3), "C3": ("C3", 3), "C2": ("C2", 1), "C1": ("C1", 1)}


def test_values_at_ranks_equal_a_sorted_list(spark):
    pick = random.Random(5)
    values = [7] * 500 + [pick.randint(0, 1000) for _ in range(700)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    ranks = [1, 240, 480, 481, 1200]
    assert values_at_ranks(df, "v", ranks) == [sorted(values)[r - 1] for r in ranks]


def test_equal_values_get_equal_scores(spark):
    orders = [(f"C{i}", f"O{i}-{n}", date(2025, 1, 1) if i < 7 else date(2025, 1, i), 10.0, "COMPLETED")
              for i in range(10) for n in range(1 if i < 8 else 2)]
    fact = spark.createDataFrame(orders + [(None, "X", date(2025, 1, 1), 1.0, "COMPLETED")],
                                 "customer_id string, order_id string, date_id date, order_amount double, status string")
    out = {r.customer_id: r for r in people.customer_segments(fact).collect()}
    assert [out[f"C{i}"].recency_score for i in range(10)] == [1] * 7 + [4, 5, 5]
    assert [out[f"C{i}"].segment for i in (0, 7, 9)] == ["111", "411", "555"]
    assert people.customer_segments(fact.limit(0)).count() == 0


def basket(products, order="O"):
    return "[" + ",".join(f'{{"order_id":"{order}","customer_id":"{order}","product_id":"{p}"}}' for p in products) + "]"


def test_pairs_of_a_huge_basket_and_repeated_documents(spark):
    large = [f"P{i:04d}" for i in range(1500)]
    docs = order_landing(spark, {"f": (at("2025-01-01"), [
        basket(reversed(large)), basket(large[:2]), basket(large[:2]), basket(["P0000", "P0000"]), '{"order_id":"1","product_id":"P0001"}'])})
    out = baskets.products_ordered_together(docs)
    assert out.count() == 1500 * 1499 // 2
    first = out.where("product_a = 'P0000' and product_b = 'P0001'").first()
    assert (first.baskets, first.baskets_a, first.baskets_b, first.lift) == (2, 2, 2, 1.0)


def test_recommendations_with_a_very_popular_product(spark):
    pick = random.Random(2)
    orders = {(f"C{c:03d}", p) for c in range(120) for p in ["P00", *pick.sample([f"P{i:02d}" for i in range(40)], 2)]}
    pairs = {pair: pick.randint(1, 4) for pair in combinations([f"P{i:02d}" for i in range(40)], 2) if pair[0] == "P00" or pick.random() < 0.2}
    out = baskets.recommend_products(
        spark.createDataFrame(sorted(orders) + [(None, "P01"), ("C999", None)], "customer_id string, product_id string"),
        spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "product_a string, product_b string, baskets long"), block=7)
    expected = []
    for customer in sorted({c for c, _ in orders}):
        own, score = {p for c, p in orders if c == customer}, {}
        for (a, b), n in pairs.items():
            for mine, other in ((a, b), (b, a)):
                if mine in own and other not in own:
                    score[other] = score.get(other, 0) + n
        best = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(customer, i + 1, p, n) for i, (p, n) in enumerate(best)]
    assert sorted(tuple(r) for r in out.collect()) == expected


def test_buyers_of_a_popular_product_do_not_meet_its_rare_partners(spark):
    own = spark.createDataFrame([(f"C{c:03d}", "HIT") for c in range(300)], "customer_id string, product_id string")
    counts = [("HIT", f"P{p}", 50 + p) for p in range(6)] + [("HIT", f"RARE{p:03d}", 1) for p in range(400)]
    partners = spark.createDataFrame(counts + [(b, a, n) for a, b, n in counts], "own string, product_id string, baskets long")
    met = baskets.met_partners(own, partners, 5)
    assert {r.product_id for r in met.select("product_id").distinct().collect()} == {f"P{p}" for p in range(1, 6)}
    assert met.count() == 300 * 5


def test_forecast_follows_weekdays_and_ignores_the_future(spark):
    start, pick = date(2025, 12, 1), random.Random(4)
    days = [start - timedelta(days=i) for i in range(1, 500)] + [start + timedelta(days=i) for i in range(40)]
    sales = {d: (300.0 if d.weekday() == 5 else 100.0) + pick.randint(-5, 5) for d in days}
    schema = "date_id date, order_amount double, status string"
    past = spark.createDataFrame([(d, v, "COMPLETED") for d, v in sales.items()], schema)
    out = forecast.forecast_daily_revenue(past, start).collect()
    assert len(out) == 31 and all(abs(r.forecast - r.actual) < 25 for r in out)
    changed = spark.createDataFrame([(d, v if d < start else 9e9, "COMPLETED") for d, v in sales.items()], schema)
    assert [r.forecast for r in forecast.forecast_daily_revenue(changed, start).collect()] == [r.forecast for r in out]
    assert [tuple(r)[1:] for r in forecast.forecast_daily_revenue(past.limit(0), start).collect()] == [(0.0, 0.0)] * 31

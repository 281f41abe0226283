"""Scheduled refreshes, stored KPI tables, replaced tables and repaired files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from helpers import at, customer_landing, order_landing, product_landing

from retailkit import catalog
from retailkit.sources import storage
from retailkit.streaming import merge, refresh


def canon(df):
    return sorted(str(r) for r in df.drop("load_ts", "shipping_address").collect())


def small_landing(spark, orders: dict):
    customers = customer_landing(spark, {
        "c0": (at("2024-05-01"), ["CUST1,Ann,a@x.org,1,f,,30,India,2024-01-01"]),
        "c1": (at("2025-02-01"), ["CUST1,Anna,a@x.org,1,f,,31,India,2025-01-01", "CUST2,Bo,,,,,,,2025-01-02"]),
        "bad": (at("2025-02-02"), ["CUST3,Cy"]), "empty": (at("2025-02-03"), [])})
    products = product_landing(spark, {"p0": (at("2024-05-01"), ["SKU1,mug,Home,5,INR,3,In Stock"])})
    return {"customers": customers, "products": products, "orders": order_landing(spark, orders)}


def test_refresh_goes_on_where_the_last_run_stopped(spark):
    first = {"o1": (at("2025-01-05"), ['[{"order_id":"O1","product_id":"SKU1","order_amount":5,"currency":"USD",'
                                       '"order_timestamp":"2025-01-05","status":"pending"}]'])}
    later = {"o2": (at("2025-01-06"), ['[{"order_id":"O1","product_id":"SKU1","order_amount":6,"currency":"INR",'
                                       '"order_timestamp":"2025-01-05","status":"completed"}]'])}
    done = refresh.run_refresh(spark, small_landing(spark, first), "small")
    assert done == [("valid_customers", 3, 2), ("valid_products", 1, 1), ("orders_clean", 1, 1)]
    assert refresh.star_table(spark, "small", "fact_orders").first().order_amount == 5 * 83
    assert [r.file_name for r in refresh.rejected_files(spark, "small").collect()] == ["bad"]

    done = refresh.run_refresh(spark, small_landing(spark, first | later), "small")
    assert done == [("valid_customers", 0, 2), ("valid_products", 0, 1), ("orders_clean", 1, 1)]
    fact = refresh.star_table(spark, "small", "fact_orders").first()
    assert (fact.status, fact.order_amount) == ("COMPLETED", 6)
    assert refresh.star_table(spark, "small", "dim_customers").where("name = 'Anna'").count() == 1

    # Without new files nothing is taken in, and no table gets a new version.
    state = refresh.state_folder(spark, "small")
    tables = [f"{state}/star", f"{state}/orders_clean", f"{state}/valid_customers"]
    before = [storage.committed_versions(spark, t) for t in tables]
    again = refresh.run_refresh(spark, small_landing(spark, first | later), "small")
    assert [taken for _, taken, _ in again] == [0, 0, 0]
    assert [storage.committed_versions(spark, t) for t in tables] == before


def test_refresh_finishes_an_interrupted_run_first(spark, scratch):
    one = {"o1": (at("2025-01-05"), ['[{"order_id":"O1","product_id":"SKU1","order_amount":5}]'])}
    two = one | {"o2": (at("2025-01-04"), ['[{"order_id":"O2","product_id":"SKU1","order_amount":6}]'])}
    # A run that wrote down its files and then stopped.
    assert refresh._list_new_files(order_landing(spark, one), "orders", scratch, 1)
    assert refresh.merge_new_files(order_landing(spark, two), "orders", scratch) == 2
    assert storage.committed_versions(spark, f"{scratch}/orders_clean_changes") == [1, 2]
    merged = merge.current_target(spark, merge.ORDER_MERGE, scratch)
    assert sorted(r.order_id for r in merged.collect()) == ["O1", "O2"]


def test_two_refreshes_equal_the_merge_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = {(r.run, r.table_name): r for r in catalog.run_incremental_refresh(spark, folder, name="two-runs").collect()}
    assert len(out) == 6
    jobs = {"customers": catalog.merge_customers_stream, "products": catalog.merge_products_stream,
            "orders": catalog.merge_orders_stream}
    for entity, job in jobs.items():
        expected, merged = job(spark, folder), refresh.merged_table(spark, "two-runs", entity)
        assert canon(merged) == canon(expected)
        assert out[2, refresh.MERGES[entity].name].row_count == expected.count()
    rejected = refresh.rejected_files(spark, "two-runs")
    assert canon(rejected.select("entity", "file_name")) == canon(
        catalog.rejected_landing_files(spark, folder).select("entity", "file_name"))


def test_merge_reads_a_bounded_number_of_file_lists(spark, scratch):
    spec = merge.ORDER_MERGE
    merge.prepare_target(spark, spec, scratch)
    for i in range(5):
        docs = order_landing(spark, {f"f{i}": (at("2025-01-05", i), [f'[{{"order_id":"O{i % 2}","product_id":"P","order_amount":{i}}}]'])})
        merge.merge_batch(spark, docs, i, spec, scratch, compact_every=2)
    assert storage.committed_versions(spark, f"{scratch}/orders_clean_files_so_far") == [2, 4]
    files = merge.merged_files(spark, spec, scratch)
    assert files.count() == 5
    assert len(files.inputFiles()) <= 1 + len(storage.read_version(spark, f"{scratch}/orders_clean_files_so_far", 4).inputFiles())
    assert {r.order_id: r.order_amount for r in merge.current_target(spark, spec, scratch).collect()} == {"O0": 4, "O1": 3}


def test_writers_at_the_same_time_each_get_a_version(spark, scratch):
    table = f"{scratch}/table"
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: storage.replace_table(spark.range(i + 1), table), range(6)))
    assert storage.committed_versions(spark, table) == list(range(6))
    assert sorted(storage.read_version(spark, table, v).count() for v in range(6)) == [1, 2, 3, 4, 5, 6]
    storage.replace_table(spark.range(50), table)
    assert storage.read_latest(spark, table).count() == 50

"""Plan shape: no Python in the hot path, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from retailkit import catalog, tables
from retailkit.sources.files import accepted_rows

BATCH_JOBS = [
    "kpi_total_revenue", "kpi_top_products", "kpi_revenue_by_country", "latest_order_state",
    "customer_order_summary", "orphan_fact_keys", "cohort_retention_monthly",
    "new_vs_returning_customers_monthly", "order_status_history", "out_of_order_updates",
    "customer_version_audit", "approx_daily_active_customers",
]
LAYERS = ["valid_customers", "valid_products", "valid_orders", "fact_orders"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAYERS + BATCH_JOBS)
def test_no_python_or_cartesian(spark, data_dir, name):
    job = getattr(tables if name in LAYERS else catalog, name)
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(catalog.kpi_total_revenue(spark, f"{data_dir}/sf0.001"))
    # Total revenue needs neither the arrival time nor any other landing column.
    assert "ReadSchema: struct<file_name:string,body:string>" in plan


def test_latest_per_key_limits_before_shuffle(spark, data_dir):
    plan = plan_text(tables.valid_customers(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_pending_filter_reaches_scan(spark, data_dir):
    plan = plan_text(catalog.pending_order_changes(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(received_at), GreaterThan(received_at" in plan


def test_landing_rows_are_not_shuffled_to_drop_rejected_files(spark, scratch):
    rows = spark.range(200_000).select(
        F.concat(F.lit("f"), F.col("id") % 5).alias("file_name"), F.col("id").cast("string").alias("text"),
        F.when(F.col("id") == 3, "broken").alias("bad_reason"))
    rows.write.parquet(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        kept = accepted_rows(spark.read.parquet(f"{scratch}/rows"))
        assert kept.count() == 160_000
        assert "Exchange hashpartitioning" not in plan_text(kept)
        assert "RoundRobin" not in plan_text(kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

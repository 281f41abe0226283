"""Reconciliation properties of the KPIs and reports over the sample tables."""

from __future__ import annotations

import math
import os

import pytest

from retailkit import catalog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    """The smallest scale, and the copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def one(df):
    return df.first()[0]


def close(a, b, tol=1e-6):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=tol, abs_tol=1e-6)


def test_revenue_reconciles(spark, folder):
    total = one(catalog.kpi_total_revenue(spark, folder))
    clv = catalog.kpi_customer_lifetime_value(spark, folder).collect()
    daily = catalog.kpi_daily_revenue(spark, folder).collect()
    assert close(sum(r[1] for r in clv), total)
    assert close(sum(r[1] for r in daily), total)
    by_country = sum(r[1] for r in catalog.kpi_revenue_by_country(spark, folder).collect())
    assert by_country <= total + 1e-6
    monthly = catalog.monthly_revenue(spark, folder).collect()
    assert close(sum(r.revenue for r in monthly), total)
    running = catalog.running_daily_revenue(spark, folder).orderBy("date_id").collect()
    assert close(running[-1].cumulative_revenue, total)


def test_counts_reconcile(spark, folder):
    fact = catalog.build_fact_orders(spark, folder).count()
    mix = catalog.kpi_payment_method_mix(spark, folder).collect()
    assert sum(r.total_orders for r in mix) == fact
    status = catalog.order_status_counts(spark, folder).collect()
    assert sum(r.orders for r in status) == fact
    conv = one(catalog.kpi_conversion_rate(spark, folder))
    aband = one(catalog.kpi_cart_abandonment_rate(spark, folder))
    assert conv + aband <= 100.0 + 1e-9


def test_dimensions(spark, folder):
    dims = catalog.build_dim_date(spark, folder)
    assert dims.count() == dims.select("date_id").distinct().count()
    names = {r.day_name for r in dims.collect()}
    assert names <= {"Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}
    cust = catalog.build_valid_customers(spark, folder)
    assert cust.count() == cust.select("customer_id").distinct().count()


def test_top_products_order(spark, folder):
    top = catalog.kpi_top_products(spark, folder).collect()
    assert len(top) <= 10
    keys = [(-r.revenue, r.product_name) for r in top]
    assert keys == sorted(keys)


def test_approximate_counts_close_to_exact(spark, folder):
    from pyspark.sql import functions as F

    from retailkit import tables as T
    from retailkit.plans.kpis import completed

    approx = {r.date_id: r.active_customers for r in catalog.approx_daily_active_customers(spark, folder).collect()}
    fact = completed(T.fact_orders(spark, folder)).where(F.col("customer_id").isNotNull())
    exact = {r.date_id: r.n for r in fact.groupBy("date_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert approx[d] == n if n < 100 else abs(approx[d] - n) <= 0.05 * n

"""The nine KPIs as stored tables, computed from the stored star schema for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.plans import kpis, layers
from retailkit.sources import storage

#: Columns of each KPI table in the common form: (item, orders, value), None where it has none.
KPI_COLUMNS = {
    "total_revenue": (None, None, "total_revenue"),
    "customer_lifetime_value": ("customer_id", None, "customer_lifetime_value"),
    "top_products": ("product_name", "total_orders", "revenue"),
    "daily_revenue": ("date_id", None, "daily_revenue"),
    "conversion_rate": (None, None, "conversion_rate"),
    "cart_abandonment_rate": (None, None, "cart_abandonment_rate"),
    "revenue_by_country": ("country", None, "revenue"),
    "payment_method_mix": ("payment_method", "total_orders", "revenue"),
    "avg_delivery_days": (None, None, "avg_delivery_days"),
}


def kpi_tables(fact: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Each KPI over the star tables, by name."""
    return {
        "total_revenue": kpis.total_revenue(fact),
        "customer_lifetime_value": kpis.customer_lifetime_value(fact),
        "top_products": kpis.top_products(fact, products),
        "daily_revenue": kpis.daily_revenue(fact),
        "conversion_rate": kpis.conversion_rate(fact),
        "cart_abandonment_rate": kpis.cart_abandonment_rate(fact),
        "revenue_by_country": kpis.revenue_by_country(fact, customers),
        "payment_method_mix": kpis.payment_method_mix(fact),
        "avg_delivery_days": kpis.avg_delivery_days(fact),
    }


def _common_form(table: DataFrame, name: str) -> DataFrame:
    item, orders, value = KPI_COLUMNS[name]
    return table.select(
        F.lit(name).alias("kpi"),
        (F.col(item).cast("string") if item else F.lit(None).cast("string")).alias("item"),
        (F.col(orders) if orders else F.lit(None)).cast("long").alias("orders"),
        F.col(value).cast("double").alias("value"))


def refresh_kpi_tables(spark: SparkSession, star_job: str) -> DataFrame:
    """Compute the KPIs from the star tables that ``star_job`` stored last, and store them.

    The nine tables go to a new folder and replace the ones before together, so that a dashboard
    never mixes two refreshes; ``layers.current_table(spark, "kpi_tables", name)`` reads one.
    Returns the rows of all nine in one form: kpi, item, orders, value.
    """
    fact, customers, products = (layers.current_table(spark, star_job, t)
                                 for t in ("fact_orders", "dim_customers", "dim_products"))
    out = storage.new_run_folder(spark, "kpi_tables")
    tables = kpi_tables(fact, customers, products)
    storage.write_new_tables([(df, layers.table_path(out, name)) for name, df in tables.items()])
    layers.set_current(spark, "kpi_tables", out, source=star_job)
    return reduce(DataFrame.unionByName, [
        _common_form(spark.read.schema(df.schema).parquet(layers.table_path(out, name)), name)
        for name, df in tables.items()])

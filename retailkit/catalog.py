"""Every job of the library as a function of (spark, folder of landing tables).

Each returns a DataFrame; jobs that write tables do so under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit import tables as T
from retailkit.plans import audits, baskets, history, kpis, load, people, reports
from retailkit.sources import storage
from retailkit.sources.csv_files import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, parse_customer_lines, parse_product_lines
from retailkit.sources.files import accepted_rows, rejected_files
from retailkit.settings import ACTIVE_SINCE, FORECAST_START, PREDICT_START, REFRESH_SPLIT, RESTOCK_START
from retailkit.sources.json_docs import ORDER_DOCUMENT_COLUMNS, parse_order_documents

# Raw layer -------------------------------------------------------------------------------


def _write(df: DataFrame, name: str) -> DataFrame:
    """Replace the contents of the named table, and return them as written."""
    return storage.replace_table(df, storage.table_folder(df.sparkSession, name))


def _load(parsed: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Write the tables rejected_<entity> and raw_<entity>; returns the second."""
    rejected = _write(rejected_files(parsed, entity), f"rejected_{entity}")
    return _write(accepted_rows(parsed, rejected).select(*columns), f"raw_{entity}")


def load_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw customer records of accepted landing files."""
    return _load(parse_customer_lines(T.customer_lines(spark, folder)), "customers", CUSTOMER_COLUMNS)


def load_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw product records of accepted landing files."""
    return _load(parse_product_lines(T.product_lines(spark, folder)), "products", PRODUCT_COLUMNS)


def load_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order documents (variant) of accepted landing files."""
    return _load(parse_order_documents(T.order_docs(spark, folder)), "orders", ORDER_DOCUMENT_COLUMNS)


def rejected_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files the loads reject, with entity, count of bad records and reason."""
    return load.rejected_landing_files(
        T.customer_lines(spark, folder), T.product_lines(spark, folder), T.order_docs(spark, folder))


# Validated layer and star schema -----------------------------------------------------------


def build_valid_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers, newest record per id."""
    return _write(T.valid_customers(spark, folder), "valid_customers")


def build_valid_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned product rows."""
    return _write(T.valid_products(spark, folder), "valid_products")


def build_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order rows, one per order element with an order_id key."""
    return _write(T.valid_orders(spark, folder), "valid_orders")


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension."""
    return _write(T.dim_customers(spark, folder), "dim_customers")


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension."""
    return _write(T.dim_products(spark, folder), "dim_products")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of order dates."""
    return _write(T.dim_date(spark, folder), "dim_date")


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact."""
    return _write(T.fact_orders(spark, folder), "fact_orders")


# KPIs --------------------------------------------------------------------------------------


def kpi_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.total_revenue(T.fact_orders(spark, folder))


def kpi_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_lifetime_value(T.fact_orders(spark, folder))


def kpi_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_products(T.fact_orders(spark, folder), T.dim_products(spark, folder))


def kpi_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_revenue(T.fact_orders(spark, folder))


def kpi_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.conversion_rate(T.fact_orders(spark, folder))


def kpi_cart_abandonment_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cart_abandonment_rate(T.fact_orders(spark, folder))


def kpi_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_by_country(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


def kpi_payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_method_mix(T.fact_orders(spark, folder))


def kpi_avg_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_delivery_days(T.fact_orders(spark, folder))


# Reports -----------------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(T.fact_orders(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_growth(T.fact_orders(spark, folder))


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_daily_revenue(T.fact_orders(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(T.fact_orders(spark, folder), T.dim_products(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_city(T.valid_orders(spark, folder))


def revenue_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_day_of_week(T.fact_orders(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_spend(T.fact_orders(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(T.fact_orders(spark, folder), T.dim_products(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_order_summary(T.fact_orders(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales_summary(T.fact_orders(spark, folder))


def average_order_value_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value_by_country(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_gender(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


def revenue_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_age_band(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


def cancellation_rate_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rate_by_payment_method(T.fact_orders(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_counts(T.fact_orders(spark, folder))


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.currency_mix(T.fact_orders(spark, folder))


def delivery_days_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_days_by_city(T.valid_orders(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_purchase_rate(T.fact_orders(spark, folder))


def new_vs_returning_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning_customers_monthly(T.fact_orders(spark, folder))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention_monthly(T.fact_orders(spark, folder))


def stock_value_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_value_by_category(T.valid_products(spark, folder))


def out_of_stock_with_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.out_of_stock_with_demand(T.fact_orders(spark, folder), T.valid_products(spark, folder))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inactive_customers(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unsold_products(T.fact_orders(spark, folder), T.valid_products(spark, folder))


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_active_customers(T.fact_orders(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_order_amount_quantiles(T.fact_orders(spark, folder), T.dim_customers(spark, folder))


# Audits ------------------------------------------------------------------------------------


def customer_age_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_age_eligibility(T.raw_customers(spark, folder))


def title_case_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return audits.title_case_product_names(T.raw_products(spark, folder))


def flatten_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    return audits.flatten_order_documents(T.order_elements(spark, folder))


def orders_missing_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orders_missing_required_keys(T.order_elements(spark, folder))


def order_timestamp_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.order_timestamp_parse_audit(T.order_elements(spark, folder))


def validation_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    report = audits.validation_quality_report(
        T.raw_customers(spark, folder), T.raw_products(spark, folder), T.order_elements(spark, folder))
    return _write(report, "validation_quality_report")


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_fact_keys(
        T.fact_orders(spark, folder), T.dim_customers(spark, folder), T.dim_products(spark, folder))


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_product_ids(T.valid_products(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_order_ids(T.valid_orders(spark, folder, keep=("file_name",)))


def customer_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_version_audit(T.raw_customers(spark, folder))


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arriving_orders(T.valid_orders(spark, folder, keep=("received_at",)))


def negative_delivery_spans(spark: SparkSession, folder: str) -> DataFrame:
    return audits.negative_delivery_spans(T.fact_orders(spark, folder))


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    return audits.latest_order_state(
        T.valid_orders(spark, folder, keep=("file_name", "received_at", "position")))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.order_status_history(
        T.valid_orders(spark, folder, keep=("file_name", "received_at")))


def out_of_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.out_of_order_updates(T.valid_orders(spark, folder, keep=("received_at",)))


# History, people and products ----------------------------------------------------------------


def build_dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer with the period in which it held."""
    return _write(history.dim_customers_history(T.raw_customers(spark, folder, keep_line=True)), "dim_customers_history")


def _orders_as_of(spark: SparkSession, folder: str, fact: DataFrame) -> DataFrame:
    versions = history.dim_customers_history(T.raw_customers(spark, folder, keep_line=True))
    return history.fact_orders_as_of(fact, versions, T.raw_products(spark, folder))


def build_fact_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact with the customer's and product's attributes as they stood when the order was placed."""
    return _write(_orders_as_of(spark, folder, T.fact_orders(spark, folder)), "fact_orders_as_of")


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products found in one checkout, how often, and how much more than by chance."""
    return baskets.products_ordered_together(T.order_docs(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each customer, most often ordered together with those they ordered."""
    pairs = storage.staged(products_ordered_together(spark, folder), "pairs")
    return baskets.recommend_products(T.valid_orders(spark, folder), pairs)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that belong to one person, through shared emails and phone numbers."""
    return people.customer_identity_groups(T.raw_customers(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers scored by how recently, how often and for how much they ordered."""
    return people.customer_segments(T.fact_orders(spark, folder))


def forecast_daily_revenue(spark: SparkSession, folder: str, start: date = FORECAST_START) -> DataFrame:
    """Completed revenue of the 31 days from ``start`` on, forecast from the days before, and what came."""
    from retailkit.plans import forecast

    return forecast.forecast_daily_revenue(T.fact_orders(spark, folder), start)


def repair_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the malformed records of rejected files and write copies of these files that load.

    The tables customer_csv.parquet, product_csv.parquet and order_docs.parquet of the copies stand
    in one new folder, which the load jobs take like any landing folder; ``layers.current_folder(spark,
    "repaired_files")`` names it. Returns the quarantine table.
    """
    from retailkit.plans import layers, repair

    landing = {"customers": T.customer_lines(spark, folder), "products": T.product_lines(spark, folder),
               "orders": T.order_docs(spark, folder)}
    malformed = repair.quarantine(landing)
    out = storage.new_run_folder(spark, "repaired_files")
    tables = {"customers": T.CUSTOMER_LANDING, "products": T.PRODUCT_LANDING, "orders": T.ORDER_LANDING}
    storage.write_new_tables([
        (repair.repaired_copies(rows, malformed, entity), T.path_in(out, tables[entity])) for entity, rows in landing.items()])
    layers.set_current(spark, "repaired_files", out, source=folder)
    return _write(malformed, "quarantined_records")


def build_customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person: the newest known details over all their ids, with all their orders."""
    raw = T.raw_customers(spark, folder, keep_line=True)
    groups = storage.staged(people.customer_identity_groups(raw), "people")
    return _write(people.customer_360(raw, groups, T.fact_orders(spark, folder)), "customer_360")


def build_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales by month, country and category, with every subtotal.

    What held at its time is looked up for completed orders only.
    """
    from retailkit.plans.cube import sales_cube

    completed = kpis.completed(T.fact_orders(spark, folder))
    return _write(sales_cube(_orders_as_of(spark, folder, completed)), "sales_cube")


def plan_restocking(spark: SparkSession, folder: str, plan_from: datetime = RESTOCK_START) -> DataFrame:
    """Orders of each product expected in the coming month, and how many units to reorder."""
    from retailkit.plans import demand

    return demand.plan_restocking(T.raw_products(spark, folder), T.received_orders(spark, folder), plan_from)


def predict_repeat_orders(spark: SparkSession, folder: str, predict_from: datetime = PREDICT_START) -> DataFrame:
    """How likely each customer is to order again within 90 days, and whether they did."""
    from retailkit.plans import demand

    return demand.predict_repeat_orders(T.received_orders(spark, folder), predict_from)


def profile_order_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that occurs in the order documents, with its types and when it came."""
    from retailkit.plans.schema_profile import profile_documents

    return profile_documents(T.raw_orders(spark, folder))


def purge_inactive_customers(spark: SparkSession, folder: str, active_since: datetime = ACTIVE_SINCE) -> DataFrame:
    """Write copies of the accepted landing files without the personal data of inactive customers.

    The tables customer_csv.parquet and order_docs.parquet of the copies stand in one new folder;
    ``layers.current_folder(spark, "purged_files")`` names it. Returns one row per file with the
    number of records landed and purged.
    """
    from retailkit.plans import layers, purge

    customers, orders, counts = purge.purge(T.customer_lines(spark, folder), T.order_docs(spark, folder), active_since)
    out = storage.new_run_folder(spark, "purged_files")
    storage.write_new_tables([(customers, T.path_in(out, T.CUSTOMER_LANDING)), (orders, T.path_in(out, T.ORDER_LANDING))])
    layers.set_current(spark, "purged_files", out, source=folder)
    return _write(counts, "purged_records")


# Batch jobs that write tables ----------------------------------------------------------------


def initial_load_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the initial-load files and write the raw and validated tables.

    Tables go to a new run folder under the shared checkpoint folder, which replaces the one
    before for ``layers.current_table``; returns the row count of each written table.
    """
    from retailkit.plans.layers import set_current, write_raw_and_valid
    from retailkit.sources.landing import initial_files

    out = storage.new_run_folder(spark, "initial_load")
    counts = write_raw_and_valid(
        spark, initial_files(T.customer_lines(spark, folder)),
        initial_files(T.product_lines(spark, folder)), initial_files(T.order_docs(spark, folder)), out)
    set_current(spark, "initial_load", out)
    return counts


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild raw, validated and star tables from all landing files.

    Returns the row count of each of the four star tables.
    """
    from retailkit.plans.layers import set_current, write_raw_and_valid, write_star

    out = storage.new_run_folder(spark, "star_schema")
    write_raw_and_valid(spark, T.customer_lines(spark, folder), T.product_lines(spark, folder),
                        T.order_docs(spark, folder), out)
    counts = write_star(spark, out)
    set_current(spark, "star_schema", out, source=folder)
    set_current(spark, _star_of(folder), out, source=folder)
    return counts


def _star_of(folder: str) -> str:
    """Name under which the star schema of one landing folder is found again."""
    return f"star_schema-{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def refresh_kpi_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the nine KPIs, computed from the stored star schema of the folder, as tables.

    Where no star schema is stored yet, refresh_star_schema runs first.
    """
    from retailkit.plans import kpi_tables, layers

    if layers.current_source(spark, _star_of(folder)) is None:
        refresh_star_schema(spark, folder)
    return kpi_tables.refresh_kpi_tables(spark, _star_of(folder))


def run_incremental_refresh(spark: SparkSession, folder: str, split: datetime = REFRESH_SPLIT,
                            name: str | None = None) -> DataFrame:
    """Two runs of the scheduled refresh: one over files received before ``split``, one over all.

    Both use the state of ``name``, so the second takes in only what the first has not. Without a
    name, a new state is begun. One row per run and merged table: run, table_name, new_files, row_count.
    """
    from retailkit.streaming.refresh import run_refresh

    name = name or f"incremental_refresh/{uuid.uuid4().hex[:12]}"
    landing = {"customers": T.customer_lines(spark, folder), "products": T.product_lines(spark, folder),
               "orders": T.order_docs(spark, folder)}
    before = {entity: rows.where(F.col("received_at") < F.lit(split)) for entity, rows in landing.items()}
    done = [(run, *table) for run, rows in ((1, before), (2, landing)) for table in run_refresh(spark, rows, name)]
    return spark.createDataFrame(done, "run int, table_name string, new_files long, row_count long")


# Streaming jobs --------------------------------------------------------------------------------


# ``state`` is the folder that holds a stream's tables and checkpoint. Called again with the same
# one, a job reads only what has landed since; without it, it starts anew in a folder of its own.


def ingest_new_files(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the three landing tables into raw tables, each landing file once.

    Runs until all landed data is read, then returns the ingest log of accepted files.
    """
    from retailkit.streaming import ingest

    run = state or storage.new_run_folder(spark, "ingest")
    logs = []
    for entity, table in ((ingest.CUSTOMERS, T.CUSTOMER_LANDING), (ingest.PRODUCTS, T.PRODUCT_LANDING),
                          (ingest.ORDERS, T.ORDER_LANDING)):
        out = f"{run}/{entity.name}"
        ingest.start_ingest(spark, folder, table, entity, out).awaitTermination()
        logs.append(ingest.ingest_log(spark, out))
    present = [df for df in logs if df is not None]
    out_df = present[0]
    for df in present[1:]:
        out_df = out_df.unionByName(df)
    return out_df.select(*ingest.LOG_COLUMNS)


def _run_merge(spark: SparkSession, folder: str, spec, landing_table: str, state: str | None) -> DataFrame:
    from retailkit.streaming import merge

    run = state or storage.new_run_folder(spark, spec.name)
    merge.start_merge(spark, spec, folder, landing_table, run).awaitTermination()
    return merge.write_target(spark, spec, run)


def merge_customers_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """valid_customers after streaming every arriving customer file into it."""
    from retailkit.streaming.merge import CUSTOMER_MERGE

    return _run_merge(spark, folder, CUSTOMER_MERGE, T.CUSTOMER_LANDING, state)


def merge_products_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """valid_products after streaming every arriving product file into it."""
    from retailkit.streaming.merge import PRODUCT_MERGE

    return _run_merge(spark, folder, PRODUCT_MERGE, T.PRODUCT_LANDING, state)


def merge_orders_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """orders_clean after streaming every order file into it."""
    from retailkit.streaming.merge import ORDER_MERGE

    return _run_merge(spark, folder, ORDER_MERGE, T.ORDER_LANDING, state)


def _run_live(spark: SparkSession, folder: str, table: str, state: str | None) -> str:
    """Stream the order files and keep the live tables; returns the folder of the state."""
    from dataclasses import replace

    from retailkit.streaming import live, merge

    spec = replace(merge.ORDER_MERGE, hooks=(live.refresh_live_tables,))
    run = state or storage.new_run_folder(spark, table)
    merge.start_merge(spark, spec, folder, T.ORDER_LANDING, run).awaitTermination()
    # Nothing is left to do here, unless the state comes from a merge that kept no live tables.
    newest = storage.latest_version(spark, f"{run}/{spec.name}_changes") or 0
    live.refresh_live_tables(spark, spec, newest, run)
    return run


def live_fact_orders(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Order fact that follows orders_clean after each merged batch; as the latest left it."""
    from retailkit.streaming import live

    return live.live_fact(spark, _run_live(spark, folder, live.LIVE_FACT, state))


def live_kpi_snapshot(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Headline KPIs over orders_clean, refreshed after each merged batch; the latest."""
    from retailkit.streaming.live import LIVE_KPIS

    return storage.read_latest(spark, f"{_run_live(spark, folder, LIVE_KPIS, state)}/{LIVE_KPIS}")


def kpi_history_by_arrival_day(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs of orders_clean as of the end of each arrival date, for trend charts."""
    from retailkit.streaming.live import kpi_history

    return kpi_history(T.order_docs(spark, folder))


def streaming_orders_by_arrival_day(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running per-arrival-day order counts and amounts, kept as order files stream in."""
    from retailkit.streaming import live

    run = state or storage.new_run_folder(spark, "arrivals")
    live.start_arrival_counts(spark, folder, T.ORDER_LANDING, run).awaitTermination()
    return live.arrival_counts(spark, run)


def stuck_order_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """An alert for each order that stays pending for more than a week, raised as order files stream in."""
    from retailkit.streaming import alerts

    run = state or storage.new_run_folder(spark, "alerts")
    alerts.start_alerts(spark, folder, T.ORDER_LANDING, run).awaitTermination()
    return alerts.raised_alerts(spark, run)


def pending_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows landed after the initial load, not yet merged."""
    from retailkit.streaming.pending import pending_customer_changes as pending

    return pending(T.customer_lines(spark, folder))


def pending_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows landed after the initial load, not yet merged."""
    from retailkit.streaming.pending import pending_product_changes as pending

    return pending(T.product_lines(spark, folder))


def pending_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents landed after the initial load, not yet merged."""
    from retailkit.streaming.pending import pending_order_changes as pending

    return pending(T.order_docs(spark, folder))


# Model -----------------------------------------------------------------------------------------


def order_cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the cancellation model on orders in a final state; return a prediction per order.

    Columns: order_id, cancelled, cancel_probability, predicted_cancelled, holdout.
    """
    from retailkit.plans import model

    latest = audits.latest_order_state(
        T.valid_orders(spark, folder, keep=("file_name", "received_at", "position")),
        columns=("customer_id", "order_amount", "payment_method", "city", "status", "updated_at"))
    path = storage.new_run_folder(spark, "cancellation_rows")
    storage.write_new_table(model.training_rows(latest, T.dim_customers(spark, folder)), path)
    rows = spark.read.parquet(path)
    fitted = model.fit(rows)
    return model.predictions(fitted, rows)


# Added reports ---------------------------------------------------------------------------------


def purchase_interval_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: completed orders, first and last order, mean days between orders."""
    return reports.purchase_interval_by_customer(T.fact_orders(spark, folder))


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: files landed, accepted and rejected, records loaded, arrival range."""
    return audits.landing_file_summary(
        T.customer_lines(spark, folder), T.product_lines(spark, folder), T.order_docs(spark, folder))

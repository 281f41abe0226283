"""Data-quality audits of the raw and validated layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.text import title_case
from retailkit.functions.timestamps import iso_date, iso_timestamp, ntz_micros
from retailkit.operators.documents import has_key, is_json_null, number, raw_text, text
from retailkit.plans.validate import age_label
from retailkit.sources.storage import staged


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def customer_age_eligibility(raw_customers: DataFrame) -> DataFrame:
    """Each raw customer's age with the batch path's text label for out-of-range ages."""
    return raw_customers.select(
        "file_name", "customer_id", "age", age_label(F.col("age")).alias("age_label"))


def title_case_product_names(raw_products: DataFrame) -> DataFrame:
    """Each distinct raw product name and its cleaned title-case form."""
    names = raw_products.where(F.col("product_name").isNotNull()) \
        .select(F.col("product_name").alias("product_name_raw")).distinct()
    return names.withColumn("product_name_title", title_case("product_name_raw"))


def flatten_order_documents(elements: DataFrame) -> DataFrame:
    """Array elements with their fields as raw text, before any cleaning."""
    v = F.col("element")
    return elements.select(
        "file_name", "received_at", F.col("position").cast("int").alias("position"),
        *[raw_text(v, k).alias(k) for k in (
            "order_id", "customer_id", "product_id", "order_amount", "currency", "status",
            "order_timestamp")],
        raw_text(v, "shipping_address.city").alias("city"),
    )


def orders_missing_required_keys(elements: DataFrame) -> DataFrame:
    """Per landing file with an element lacking order_id or product_id: the counts."""
    v = F.col("element")
    no_order = ~has_key(v, "order_id")
    no_product = ~has_key(v, "product_id")
    per_file = elements.groupBy("file_name").agg(
        _count_if(no_order).alias("missing_order_id"),
        _count_if(no_product).alias("missing_product_id"),
        _count().alias("total_elements"),
    )
    return per_file.where((F.col("missing_order_id") > 0) | (F.col("missing_product_id") > 0))


def _unpivot(df: DataFrame, ids: list[str], pairs: list[tuple[str, list[Column]]],
             names: list[str]) -> DataFrame:
    """One output row per (label, values) pair of the single-row input ``df``."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])])
        for label, cols in pairs
    ]))
    return df.select(*ids, rows.alias("_r")).select(*ids, "_r.*")


def order_timestamp_parse_audit(elements: DataFrame) -> DataFrame:
    """Per order date field: values present, parsed by the pipeline's rule, and failed."""
    v = F.col("element")
    rows = elements.where(has_key(v, "order_id"))
    aggs = []
    fields = ["order_timestamp", "created_at", "updated_at", "delivery_date"]
    for f in fields:
        raw = text(v, f)
        parsed = iso_date(raw) if f == "delivery_date" else iso_timestamp(raw)
        present = has_key(v, f) & ~is_json_null(v, f)
        aggs += [_count_if(present).alias(f"{f}_present"),
                 _count_if(present & parsed.isNotNull()).alias(f"{f}_parsed")]
    counts = rows.agg(*aggs)
    return _unpivot(counts, [], [
        (f, [F.col(f"{f}_present"), F.col(f"{f}_parsed"),
             F.col(f"{f}_present") - F.col(f"{f}_parsed")]) for f in fields
    ], ["field", "present", "parsed", "failed"])


def validation_quality_report(raw_customers: DataFrame, raw_products: DataFrame,
                              elements: DataFrame) -> DataFrame:
    """Per table and cleaning rule: rows the rule changed or dropped, and rows in."""
    def blank(c: str, case: str | None = None) -> Column:
        t = F.trim(F.col(c))
        t = F.lower(t) if case == "lower" else F.upper(t) if case == "upper" else t
        return F.coalesce(t, F.lit("")) == ""

    cust = raw_customers.agg(
        _count().alias("total"),
        _count_if(blank("email", "lower")).alias("email_default"),
        _count_if(blank("phone")).alias("phone_default"),
        _count_if(blank("gender", "upper")).alias("gender_default"),
        _count_if(blank("country", "upper")).alias("country_default"),
        _count_if(F.col("age").isNotNull() & ~F.col("age").between(S.MIN_AGE, S.MAX_AGE))
        .alias("age_out_of_range"),
    )
    prod = raw_products.agg(
        _count().alias("total"),
        _count_if(F.col("price").isNull() | (F.col("price") < 0)).alias("price_clamped"),
        _count_if(F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0)).alias("stock_clamped"),
        _count_if(F.col("category").isNull()).alias("category_default"),
        _count_if(F.col("availability_status").isNull()).alias("availability_default"),
    )
    v = F.col("element")
    amount = number(v, "order_amount")
    ts_text = text(v, "order_timestamp")
    orders = elements.where(has_key(v, "order_id")).agg(
        _count().alias("total"),
        _count_if(text(v, "customer_id") == F.lit(S.INVALID_CUSTOMER)).alias("customer_invalid"),
        _count_if(amount.isNull() | (amount < 0)).alias("amount_clamped"),
        _count_if(text(v, "payment_method").isNull()).alias("payment_default"),
        _count_if(text(v, "status").isNull()).alias("status_default"),
        _count_if(text(v, "shipping_address.city").isNull()).alias("city_default"),
        _count_if(ts_text.isNotNull() & iso_timestamp(ts_text).isNull()).alias("timestamp_unparsed"),
    )

    def report(df: DataFrame, table: str, rules: list[str]) -> DataFrame:
        out = _unpivot(df, ["total"], [(r, [F.col(r)]) for r in rules], ["rule", "affected"])
        return out.select(F.lit(table).alias("table_name"), "rule", "affected", "total")

    return (
        report(cust, "customers", ["email_default", "phone_default", "gender_default",
                                   "country_default", "age_out_of_range"])
        .unionByName(report(prod, "products", ["price_clamped", "stock_clamped",
                                                "category_default", "availability_default"]))
        .unionByName(report(orders, "orders", ["customer_invalid", "amount_clamped",
                                               "payment_default", "status_default",
                                               "city_default", "timestamp_unparsed"]))
    )


def _missing(fact: DataFrame, key: str, dimension: DataFrame, name: str) -> DataFrame:
    """The distinct keys of the fact that the dimension lacks, with a column ``name`` that is true."""
    keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    return staged(keys.join(dimension.select(key), key, "left_anti").withColumn(name, F.lit(True)), "missing-keys")


def orphan_fact_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product is NULL or missing from its dimension.

    Distinct keys meet the dimensions first, so a popular product is looked up once. The keys that
    are missing are few as a rule, and Spark then sends them to the fact rows, which stay in place.
    """
    flagged = fact.select("order_id", "customer_id", "product_id")
    for key, dimension, name in (("customer_id", customers, "_no_customer"), ("product_id", products, "_no_product")):
        flagged = flagged.join(_missing(fact, key, dimension, name), key, "left")
    missing_c = F.col("customer_id").isNull() | F.col("_no_customer").isNotNull()
    missing_p = F.col("product_id").isNull() | F.col("_no_product").isNotNull()
    return flagged.where(missing_c | missing_p).select(
        "order_id", "customer_id", "product_id",
        missing_c.alias("missing_customer"), missing_p.alias("missing_product"))


def duplicate_product_ids(valid_products: DataFrame) -> DataFrame:
    """Product ids on two or more validated rows, with their price range."""
    return valid_products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        _count().alias("rows"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    ).where(F.col("rows") >= 2)


def duplicate_order_ids(valid_orders: DataFrame) -> DataFrame:
    """Order ids on two or more validated rows: rows, distinct statuses, distinct files.

    ``valid_orders`` carries file_name. Rows are first counted per order, status and file.
    """
    seen = valid_orders.where(F.col("order_id").isNotNull()) \
        .groupBy("order_id", "status", "file_name").agg(_count().alias("n"))
    return seen.groupBy("order_id").agg(
        F.sum("n").alias("rows"), F.count_distinct("status").alias("statuses"),
        F.count_distinct("file_name").alias("files"),
    ).where(F.col("rows") >= 2)


def customer_version_audit(raw_customers: DataFrame) -> DataFrame:
    """Per customer id: raw records, files, and whether a later file carries an older stamp.

    Records are first reduced to one row per id and file arrival (earliest and latest
    created_at), then each arrival is compared with the latest stamp of all earlier ones.
    """
    rows = raw_customers.where(F.col("customer_id").isNotNull())
    per_arrival = rows.groupBy("customer_id", "received_at").agg(
        _count().alias("n"),
        F.min("created_at").alias("lo"),
        F.max("created_at").alias("hi"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("received_at") \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_arrival.withColumn("late", F.coalesce(F.max("hi").over(earlier) > F.col("lo"), F.lit(False)))
    per_id = flagged.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("records"), F.max("late").alias("late_stamp"))
    files = rows.select("customer_id", "file_name").distinct().groupBy("customer_id") \
        .agg(_count().alias("files"))
    return per_id.join(files, "customer_id").select("customer_id", "records", "files", "late_stamp")


def late_arriving_orders(valid_orders: DataFrame, hours: float = 24.0) -> DataFrame:
    """Validated order rows whose file landed more than ``hours`` after the order time.

    The order time is wall clock read as UTC. ``valid_orders`` carries received_at.
    """
    rows = valid_orders.where(F.col("order_timestamp").isNotNull())
    delay_us = F.unix_micros("received_at") - ntz_micros("order_timestamp")
    return rows.select("order_id", "order_timestamp", "received_at", delay_us.alias("_us")) \
        .where(F.col("_us") > F.lit(int(hours * 3_600_000_000))) \
        .select("order_id", "order_timestamp", "received_at",
                (F.col("_us") / F.lit(3_600_000_000.0)).alias("delay_hours"))


def negative_delivery_spans(fact: DataFrame) -> DataFrame:
    """Fact rows delivered before the date they were ordered, with the negative span."""
    return fact.where(F.col("delivery_date") < F.to_date("order_timestamp")).select(
        "order_id", "date_id", "delivery_date",
        F.datediff("delivery_date", F.to_date("order_timestamp")).alias("days"))


LATEST_STATE_COLUMNS = (
    "customer_id", "product_id", "order_amount", "currency", "status", "order_timestamp",
    "delivery_date", "updated_at",
)


def latest_order_state(valid_orders: DataFrame, columns: tuple[str, ...] = LATEST_STATE_COLUMNS) -> DataFrame:
    """Newest cleaned version per order id, and how many versions there were.

    Newest: latest updated_at (NULL counts as latest), then the later file. One
    aggregation with ``max_by`` keeps it map-side combinable.
    """
    rows = valid_orders.where(F.col("order_id").isNotNull())
    recency = F.struct(
        F.col("updated_at").isNull(), F.col("updated_at"), F.col("received_at"),
        F.col("file_name"), F.col("position"), F.col("status"), F.col("order_amount"))
    state = F.struct(*[F.col(c) for c in columns])
    return rows.groupBy("order_id").agg(
        F.max_by(state, recency).alias("s"), _count().alias("versions")
    ).select("order_id", "s.*", "versions")


def order_status_history(valid_orders: DataFrame) -> DataFrame:
    """Per order: its distinct cleaned statuses in update order, repeats collapsed.

    Exact copies are reduced first; then only the versions where the status changes are
    kept, so the text built per order holds the changes, never all copies.
    """
    rows = valid_orders.where(F.col("order_id").isNotNull())
    versions = rows.groupBy("order_id", "updated_at", "received_at", "file_name", "status") \
        .agg(_count().alias("n"))
    order = [F.col("updated_at").asc_nulls_last(), F.col("received_at"), F.col("file_name"),
             F.col("status")]
    w = Window.partitionBy("order_id").orderBy(*order)
    seq = versions.withColumn("_i", F.row_number().over(w)) \
        .withColumn("_prev", F.lag("status").over(w))
    changes = seq.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    history = changes.groupBy("order_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_i", "status"))),
                                 lambda x: x["status"]), ">").alias("history"))
    counts = versions.groupBy("order_id").agg(F.sum("n").cast("long").alias("versions"))
    return history.join(counts, "order_id")


def out_of_order_updates(valid_orders: DataFrame) -> DataFrame:
    """Order versions received after a version of the same order with a later updated_at.

    Repeats are dropped first; each version is then compared with the latest updated_at of all
    earlier arrivals.
    """
    rows = valid_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()) \
        .select("order_id", "updated_at", "received_at").distinct()
    earlier = Window.partitionBy("order_id").orderBy(F.unix_micros("received_at")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("newer_updated_at", F.max("updated_at").over(earlier)) \
        .where(F.col("newer_updated_at") > F.col("updated_at")) \
        .select("order_id", "updated_at", "received_at", "newer_updated_at")


def landing_file_summary(customer_lines: DataFrame, product_lines: DataFrame,
                         order_docs: DataFrame) -> DataFrame:
    """Per entity: landed, accepted and rejected files, records loaded, and arrival range.

    Each landing table is reduced to one row per file (map-side combined) before anything
    else, so the summary costs one pass over the landing rows per entity.
    """
    from retailkit.sources.csv_files import parse_customer_lines, parse_product_lines
    from retailkit.sources.files import file_parts
    from retailkit.sources.json_docs import parse_order_documents

    def per_entity(landing: DataFrame, parsed: DataFrame, entity: str) -> DataFrame:
        files = file_parts(landing, parsed)
        ok = F.col("bad_records") == 0
        return files.agg(
            _count().alias("files"),
            _count_if(ok).alias("accepted_files"),
            _count_if(~ok).alias("rejected_files"),
            F.coalesce(F.sum(F.when(ok, F.col("record_count"))), F.lit(0)).cast("long").alias("records_loaded"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        ).select(F.lit(entity).alias("entity"), "*")

    return (
        per_entity(customer_lines, parse_customer_lines(customer_lines), "customers")
        .unionByName(per_entity(product_lines, parse_product_lines(product_lines), "products"))
        .unionByName(per_entity(order_docs, parse_order_documents(order_docs), "orders"))
    )

"""Business reports over the star schema.

Fact rows are the order fact; "completed" means status exactly COMPLETED. Money is summed
order-independently (as decimals) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.numeric import exact_avg, exact_sum, percent
from retailkit.functions.timestamps import days_between
from retailkit.operators.aggregates import top_k, top_k_per_group
from retailkit.plans.kpis import completed, completed_totals

_MONEY = S.MONEY_SUM_TYPE


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, amount: str = "order_amount") -> Column:
    """Exact sum over the rows meeting ``cond``; 0 when there are none."""
    return F.coalesce(exact_sum(F.when(cond, F.col(amount))), F.lit(0.0))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Completed order count and revenue per calendar month of the order date."""
    return (
        completed(fact)
        .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(_count().alias("orders"), exact_sum("order_amount").alias("revenue"))
    )


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per month, the revenue of the calendar month before, and growth in percent.

    The previous month is matched by calendar, not by row order, so a gap gives NULL.
    """
    monthly = (
        completed(fact)
        .groupBy(F.trunc("date_id", "month").alias("month_start"))
        .agg(F.sum(F.col("order_amount").cast(_MONEY)).alias("rev"))
    )
    previous = monthly.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("rev").alias("prev"))
    joined = monthly.join(previous, "month_start", "left")
    growth = F.when(F.col("prev") != 0,
                    (F.col("rev") - F.col("prev")).cast("double") * 100.0 / F.col("prev").cast("double"))
    return joined.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("rev").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("previous_revenue"),
        growth.alias("growth_pct"),
    )


def running_daily_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue per order date and its running total over all earlier dates.

    The running total runs over the daily aggregate, one row per date, so the single
    ordered window holds as many rows as there are sale days, not orders.
    """
    daily = completed(fact).groupBy("date_id").agg(
        F.sum(F.col("order_amount").cast(_MONEY)).alias("rev"))
    w = Window.orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date_id",
        F.col("rev").cast("double").alias("daily_revenue"),
        F.sum("rev").over(w).cast("double").alias("cumulative_revenue"),
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders and revenue per product category (repeated product ids multiply)."""
    joined = completed_totals(fact, "product_id").join(
        products.select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("n").alias("orders"), F.sum("amount").cast("double").alias("revenue"))


def revenue_by_city(valid_orders: DataFrame) -> DataFrame:
    """Orders with an order timestamp per shipping city, and their completed revenue."""
    rows = valid_orders.where(F.col("order_timestamp").isNotNull())
    done = F.col("status") == F.lit(S.COMPLETED)
    return rows.groupBy("city").agg(
        _count().alias("orders"),
        exact_sum(F.when(done, F.col("order_amount"))).alias("revenue"),
    )


def revenue_by_day_of_week(fact: DataFrame) -> DataFrame:
    """Completed orders and revenue per weekday name (Mon to Sun) of the order date."""
    return (
        completed(fact)
        .groupBy(F.date_format("date_id", "EEE").alias("day_name"))
        .agg(_count().alias("orders"), exact_sum("order_amount").alias("revenue"))
    )


def top_customers_by_spend(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest completed spend, ties by customer id."""
    spend = (
        completed(fact).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_count().alias("orders"), exact_sum("order_amount").alias("spend"))
    )
    return top_k(spend, [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()], k)


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k product names with the highest completed revenue in each category."""
    joined = completed_totals(fact, "product_id").join(
        products.select("product_id", "category", "product_name"), "product_id")
    revenue = joined.groupBy("category", "product_name").agg(
        F.sum("amount").cast("double").alias("revenue"))
    ranked = top_k_per_group(
        revenue, ["category"],
        [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_name", "revenue")


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: all, completed and cancelled orders, completed spend, first and last
    order time. Aggregated map-side first, so a very active customer is no hot spot."""
    status = F.col("status")
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _count().alias("orders"),
            _count_if(status == S.COMPLETED).alias("completed"),
            _count_if(status == S.CANCELLED).alias("cancelled"),
            _sum_if(status == S.COMPLETED).alias("spend"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
    )


def product_sales_summary(fact: DataFrame) -> DataFrame:
    """Per product id: all orders, completed and returned orders, completed revenue."""
    status = F.col("status")
    return (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _count().alias("orders"),
            _count_if(status == S.COMPLETED).alias("completed"),
            _count_if(status == S.RETURNED).alias("returned"),
            _sum_if(status == S.COMPLETED).alias("revenue"),
        )
    )


def _customer_totals(fact: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    """Per known customer: completed rows ``n``, exact ``amount`` and attributes."""
    return completed_totals(fact, "customer_id").join(
        customers.select("customer_id", *cols), "customer_id")


def average_order_value_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and their mean amount per customer country."""
    joined = _customer_totals(fact, customers, "country")
    return joined.groupBy("country").agg(
        F.sum("n").alias("orders"),
        (F.sum("amount").cast("double") / F.sum("n")).alias("avg_order_value"))


def revenue_by_gender(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders and revenue per cleaned customer gender."""
    joined = _customer_totals(fact, customers, "gender")
    return joined.groupBy("gender").agg(
        F.sum("n").alias("orders"), F.sum("amount").cast("double").alias("revenue"))


def age_band(age: Column, bands: list[tuple[str, int, int | None]] = S.AGE_BANDS) -> Column:
    """Label of the band holding the age; UNKNOWN for NULL."""
    out = F.when(age.isNull(), F.lit(S.UNKNOWN))
    for label, lo, hi in bands:
        cond = age >= lo if hi is None else age.between(lo, hi)
        out = out.when(cond, F.lit(label))
    return out


def revenue_by_age_band(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue, orders and distinct customers per customer age band."""
    joined = _customer_totals(fact, customers, "age")
    return joined.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        _count().alias("customers"),
        F.sum("n").alias("orders"),
        F.sum("amount").cast("double").alias("revenue"),
    )


def cancellation_rate_by_payment_method(fact: DataFrame) -> DataFrame:
    """Rows, cancelled rows and their percentage per payment method."""
    counts = fact.groupBy("payment_method").agg(
        _count().alias("orders"),
        _count_if(F.col("status") == S.CANCELLED).alias("cancelled"))
    return counts.withColumn("cancel_rate", percent(F.col("cancelled"), F.col("orders")))


def order_status_counts(fact: DataFrame) -> DataFrame:
    """Rows and amount per cleaned status."""
    return fact.groupBy("status").agg(
        _count().alias("orders"), exact_sum("order_amount").alias("amount"))


def currency_mix(fact: DataFrame) -> DataFrame:
    """Rows, amount and completed amount per currency label as stored (NULL is a group)."""
    return fact.groupBy("currency").agg(
        _count().alias("orders"),
        exact_sum("order_amount").alias("amount"),
        _sum_if(F.col("status") == S.COMPLETED).alias("completed_amount"),
    )


def delivery_days_by_city(valid_orders: DataFrame) -> DataFrame:
    """Mean and largest signed delivery span in days per shipping city, any status."""
    rows = valid_orders.where(
        F.col("order_timestamp").isNotNull() & F.col("delivery_date").isNotNull())
    days = days_between("order_timestamp", "delivery_date")
    return rows.select("city", days.alias("days")).groupBy("city").agg(
        _count().alias("deliveries"),
        exact_avg("days").alias("avg_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Buyers (customers with a completed order), repeat buyers (two or more distinct
    completed orders) and the repeat share in percent."""
    per_customer = (
        completed(fact)
        .where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    return per_customer.agg(
        _count().alias("buyers"),
        _count_if(F.col("n") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", percent(F.col("repeat_buyers"), F.col("buyers")))


def _first_month() -> Column:
    """The customer's first month, over rows that hold each of its months once."""
    return F.min("month_start").over(Window.partitionBy("customer_id"))


def _completed_by_month(fact: DataFrame) -> DataFrame:
    return completed(fact).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_amount", F.trunc("date_id", "month").alias("month_start"))


def new_vs_returning_customers_monthly(fact: DataFrame) -> DataFrame:
    """Per month: customers in their first buying month and their revenue, and the others.

    A revenue over no customers is NULL, as a SQL sum.

    Rows are first reduced to one per customer and month, so the window that finds each
    customer's first month holds its months, not its orders.
    """
    done = _completed_by_month(fact)
    per_month = done.groupBy("customer_id", "month_start").agg(
        F.sum(F.col("order_amount").cast(_MONEY)).alias("rev"))
    tagged = per_month.withColumn("is_new", F.col("month_start") == _first_month())
    new = F.col("is_new")
    return tagged.groupBy("month_start").agg(
        _count_if(new).alias("new_customers"),
        F.sum(F.when(new, F.col("rev"))).cast("double").alias("new_revenue"),
        _count_if(~new).alias("returning_customers"),
        F.sum(F.when(~new, F.col("rev"))).cast("double").alias("returning_revenue"),
    ).select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "new_customers", "new_revenue", "returning_customers", "returning_revenue",
    )


def cohort_retention_monthly(fact: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and months since: active members and cohort size."""
    done = _completed_by_month(fact)
    active = done.select("customer_id", "month_start").distinct()
    months_after = F.months_between("month_start", "cohort_month").cast("int")
    counts = active.withColumn("cohort_month", _first_month()) \
        .groupBy("cohort_month", months_after.alias("months_after")) \
        .agg(_count().alias("active"))
    # Every member is active in month 0.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_after", "active", size.alias("cohort_size"))


def stock_value_by_category(products: DataFrame) -> DataFrame:
    """Distinct products, units in stock and stock value (price times units) per category."""
    value = (F.col("price") * F.col("stock_quantity")).cast(_MONEY)
    return products.groupBy("category").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("stock_quantity").cast("long").alias("units"),
        F.sum(value).cast("double").alias("stock_value"),
    )


def out_of_stock_with_demand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Out-of-stock catalog products that still have pending orders, with their amount."""
    out = products.where(
        (F.col("availability_status") == F.lit(S.OUT_OF_STOCK)) | (F.col("stock_quantity") == 0)
    ).select("product_id").distinct()
    pending = fact.where(F.col("status") == F.lit(S.PENDING)).groupBy("product_id").agg(
        _count().alias("pending_orders"), exact_sum("order_amount").alias("pending_amount"))
    return pending.join(out, "product_id", "left_semi")


def inactive_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers of the dimension without any completed order.

    Buyer ids are made distinct (combined map-side) before the anti-join, so a customer
    with very many orders sends one row per task.
    """
    buyers = completed(fact).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.where(F.col("customer_id").isNotNull()) \
        .join(buyers, "customer_id", "left_anti") \
        .select("customer_id", "name", "country", "created_at")


def unsold_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog product ids never seen in a fact row, with their number of catalog rows."""
    sold = fact.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(_count().alias("rows")) \
        .join(sold, "product_id", "left_anti")


def approx_daily_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct customers with a completed order per date.

    Small days must be exact, so all are: the distinct pairs of date and customer are combined
    map-side and counted.
    """
    active = completed(fact).where(F.col("customer_id").isNotNull()).select("date_id", "customer_id").distinct()
    return active.groupBy("date_id").agg(_count().alias("active_customers"))


def approx_order_amount_quantiles(fact: DataFrame, customers: DataFrame, k: int = 2000) -> DataFrame:
    """Completed orders per customer country with approximate median and 90th percentile.

    Amounts are first summarised per customer by a KLL sketch and the sketches merged per country,
    so a very active customer meets the dimension as one row. Ranks are off by about 0.2 % of the
    orders with this ``k``; the values returned occur in the data.
    """
    amounts = completed(fact).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("n"), F.kll_sketch_agg_double("order_amount", k).alias("amounts"))
    merged = amounts.join(customers.select("customer_id", "country"), "customer_id").groupBy("country").agg(
        F.sum("n").alias("orders"), F.kll_merge_agg_double("amounts", k).alias("amounts"))
    return merged.select("country", "orders", *[
        F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))])


def purchase_interval_by_customer(fact: DataFrame) -> DataFrame:
    """Per customer with completed orders: count, first and last order time, and the mean
    number of days between consecutive completed orders (NULL with a single order).

    The mean of consecutive gaps equals (last - first) / (orders - 1), so no per-customer
    ordered window is needed and a very active customer stays a map-side aggregate.
    """
    from retailkit.functions.timestamps import ntz_micros

    per_customer = (
        completed(fact).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _count().alias("orders"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
    )
    span_days = (ntz_micros("last_order") - ntz_micros("first_order")) / F.lit(86_400_000_000.0)
    return per_customer.withColumn(
        "avg_days_between", F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1)))

"""Customers as people: ids of one person, and segments by buying behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit import settings as S
from retailkit.functions.numeric import exact_sum
from retailkit.operators.components import connected_components
from retailkit.operators.ranks import values_at_ranks
from retailkit.plans import kpis, validate
from retailkit.sources.storage import staged

PHONE_DIGITS = 10


def contacts(raw_customers: DataFrame) -> DataFrame:
    """Distinct customer_id and contact: a cleaned email, or the last ten digits of a phone number.

    The defaults for missing values and numbers with fewer digits are no contacts.
    """
    cleaned = validate.clean_customers(raw_customers.where(F.col("customer_id").isNotNull()))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    found = F.array(
        F.when(F.col("email") != S.UNKNOWN_EMAIL, F.concat(F.lit("email "), "email")),
        F.when(phone != S.UNKNOWN_PHONE, F.concat(F.lit("phone "), phone)))
    return cleaned.select("customer_id", F.explode(F.array_compact(found)).alias("contact")).distinct()


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Which customer ids belong to one person: customer_id, person_id, group_size.

    Ids that share an email or phone number in any of their records are linked, and links chain.
    Each id is linked with the smallest id of every contact it has, never with all others, so a
    number that very many ids share costs one link per id. person_id is the smallest id of the group.
    """
    known = staged(contacts(raw_customers), "contacts")
    shared = known.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = known.join(shared, "contact").select(F.col("customer_id").alias("a"), "b")
    groups = connected_components(links)
    ids = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    people = ids.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = groups.groupBy(F.col("root").alias("person_id")).agg(F.count("*").alias("size"))
    return people.join(sizes, "person_id", "left").select(
        "customer_id", "person_id", F.coalesce("size", F.lit(1)).cast("long").alias("group_size"))


#: Details of a person, and the text that stands for a missing one.
DETAILS = {"name": "", "email": S.UNKNOWN_EMAIL, "phone": S.UNKNOWN_PHONE, "gender": S.UNKNOWN, "age": None, "country": S.UNKNOWN}


def customer_360(raw_customers: DataFrame, groups: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per person: the newest known details over all their customer ids, with all their orders.

    ``raw_customers`` has its ``line`` column, ``groups`` comes from customer_identity_groups(). Each
    detail is taken by itself from the newest record that has it, by the rule that picks a
    customer's newest record. Records are reduced per file and moment and then per person, both
    before they are shuffled, so a person with very many ids is no burden for one task.
    """
    people = groups.select("customer_id", "person_id")
    known = validate.clean_customers(raw_customers.where(F.col("customer_id").isNotNull())).join(people, "customer_id").select(
        "person_id", "created_at", "received_at", "file_name", "line",
        *[(F.col(c) if missing is None else F.nullif(F.col(c), F.lit(missing))).alias(c) for c, missing in DETAILS.items()])
    moment = ["created_at", "received_at", "file_name"]
    per_file = known.groupBy("person_id", *moment).agg(*[
        F.min_by(c, F.when(F.col(c).isNotNull(), F.col("line"))).alias(c) for c in DETAILS])
    newest = F.struct(F.col("created_at").isNull().alias("undated"), *moment)
    details = per_file.groupBy("person_id").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in DETAILS])
    ids = people.groupBy("person_id").agg(F.count("*").alias("customer_ids"))
    orders = fact.join(people, "customer_id").groupBy("person_id").agg(
        F.countDistinct("order_id").alias("orders"), exact_sum(F.when(F.col("status") == S.COMPLETED, F.col("order_amount"))).alias("spend"),
        F.min("order_timestamp").alias("first_order"), F.max("order_timestamp").alias("last_order"))
    return ids.join(details, "person_id").join(orders, "person_id", "left").select(
        "person_id", "customer_ids", *DETAILS, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), "first_order", "last_order")


def _score(value: Column, borders: list) -> Column:
    """1, and one more for every border that the value exceeds."""
    score = F.lit(1)
    for border in borders:
        score = score + F.when(value > F.lit(border), 1).otherwise(0)
    return score.cast("int")


def customer_segments(fact: DataFrame, scores: int = 5) -> DataFrame:
    """Recency, frequency and spend of each buying customer, each scored 1 to ``scores``, 5 being best.

    A customer's score follows from the share of customers with a strictly smaller value, so equal
    values get equal scores. It is found by comparing the value with the exact values at the
    borders between scores, which are the only numbers that leave the tasks.
    """
    completed = kpis.completed(fact).where(F.col("customer_id").isNotNull())
    customers = staged(completed.groupBy("customer_id").agg(
        F.max("date_id").alias("last_order"), F.countDistinct("order_id").alias("orders"),
        exact_sum("order_amount").alias("spend")), "buying-customers")
    n = customers.count()
    ranks = [-(-j * n // scores) for j in range(1, scores)] if n else []
    scored = customers.select("*", *[
        _score(F.col(column), values_at_ranks(customers, column, ranks) if n else []).alias(name)
        for column, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spend", "spend_score"))])
    return scored.withColumn("segment", F.concat(*[
        F.col(c).cast("string") for c in ("recency_score", "frequency_score", "spend_score")]))

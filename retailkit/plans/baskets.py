"""Market baskets: which products are ordered together, and what to recommend because of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.operators.aggregates import top_k_per_group
from retailkit.operators.documents import has_key, text
from retailkit.sources.files import accepted_rows
from retailkit.sources.json_docs import parse_order_documents
from retailkit.sources.storage import staged

#: Products in one part of a basket. A basket's pairs are formed between two parts at a time.
PART = 200


def basket_parts(order_docs: DataFrame, part: int = PART) -> DataFrame:
    """Baskets of accepted order files, cut into pairs of parts: basket, i, j, left, right.

    A basket is a document with at least two different products; documents with the same text are
    one basket, known by the digest of the text. Its sorted products are cut into parts of at most
    ``part``, with one row per two parts (i <= j). So a basket of thousands of products, with its
    millions of pairs, is spread over many tasks. Repeated documents meet in the same shuffle.
    """
    docs = accepted_rows(parse_order_documents(order_docs, keep=("body",)))
    elements = F.try_variant_get("data", "$", "array<variant>")
    products = F.transform(F.filter(elements, lambda e: has_key(e, "order_id")), lambda e: text(e, "product_id"))
    baskets = docs.select(
        F.sha2("body", 256).alias("basket"), F.array_sort(F.array_distinct(F.array_compact(products))).alias("products")
    ).where(F.size("products") > 1)
    last = F.floor((F.size("products") - 1) / F.lit(part)).cast("int")
    rows = baskets.withColumn("i", F.explode(F.sequence(F.lit(0), last))).withColumn("j", F.explode(F.sequence("i", last)))
    cut = rows.select("basket", "i", "j", *[
        F.slice("products", F.col(n) * part + 1, part).alias(side) for n, side in (("i", "left"), ("j", "right"))])
    return cut.dropDuplicates(["basket", "i", "j"])


def products_ordered_together(order_docs: DataFrame) -> DataFrame:
    """Every pair of products found in one basket, with counts and lift.

    Columns: product_a < product_b, baskets (with both), baskets_a, baskets_b, and lift: how many
    times more often they meet than if products fell into baskets independently.
    """
    parts = staged(basket_parts(order_docs), "baskets")
    whole = parts.where(F.col("i") == F.col("j"))
    n = whole.where(F.col("i") == 0).count()
    singles = whole.select(F.explode("left").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = parts.withColumn("product_a", F.explode("left")).select("product_a", F.explode("right").alias("product_b")) \
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")),
                           f"product_{side}")
    lift = F.col("baskets").cast("double") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def sure_scores(own: DataFrame, partners: DataFrame, k: int) -> DataFrame:
    """A score that k products not owned by a customer reach at least: customer_id, sure.

    It is the k-th highest ``baskets`` that such products have with a single own product, the one
    whose k-th partner has most. With n own products, its first k + n - 1 partners are enough to
    find k that are not owned. Customers for whom it has fewer are left out.
    """
    by_baskets = Window.partitionBy("own").orderBy(F.col("baskets").desc(), "product_id")
    placed = staged(partners.withColumn("place", F.row_number().over(by_baskets)), "placed-partners")
    lists = placed.groupBy("own").agg(
        F.coalesce(F.max(F.when(F.col("place") == k, F.col("baskets"))), F.lit(0)).alias("kth"), F.max("place").alias("size"))
    best = own.withColumnRenamed("product_id", "own").join(lists, "own").groupBy("customer_id").agg(
        F.max(F.struct("kth", "own", "size")).alias("best"), F.count("*").alias("n"))
    looked_at = best.select("customer_id", "best.own", F.explode(
        F.sequence(F.lit(1), F.least("best.size", F.col("n").cast("int") + k - 1))).alias("place"))
    others = looked_at.join(placed, ["own", "place"]).join(own, ["customer_id", "product_id"], "left_anti")
    ranked = top_k_per_group(others, ["customer_id"], [F.col("baskets").desc()], k)
    return ranked.where(F.col("rank") == k).select("customer_id", F.col("baskets").alias("sure"))


def met_partners(own: DataFrame, partners: DataFrame, k: int, block: int = 1000) -> DataFrame:
    """What each customer's own products have with every product that can be among its first k.

    ``own`` has the products of each customer, ``partners`` the ``baskets`` of each product ``own``
    with each other product_id. Columns: customer_id, product_id, baskets.

    No score exceeds the product's ``baskets`` summed over all its pairs, its reach. So a customer
    only meets products that reach what k others are sure to score: the many rare partners of a
    popular product never meet its many buyers. To meet by equality, both figures are compared by
    their number of binary digits, the level, and then exactly.

    Customers and partners meet on the own product and level. Those there are dealt into blocks of
    about ``block`` rows each, and every two blocks meet in a task of their own, so that no
    product's share of the work falls to one task.
    """
    sure = F.coalesce("sure", F.lit(0).cast("long"))
    buyers = staged(own.join(sure_scores(own, partners, k), "customer_id", "left").select(
        "customer_id", F.col("product_id").alias("own"), sure.alias("sure"), F.length(F.bin(sure)).alias("level")), "buyers")
    levels = buyers.groupBy("own", "level").agg(F.ceil(F.count("*") / block).cast("int").alias("buyer_blocks"))
    reach = partners.groupBy("product_id").agg(F.sum("baskets").alias("reach"))
    reached = staged(partners.join(reach, "product_id").join(levels.select("own", "level"), "own").where(
        F.length(F.bin("reach")) >= F.col("level")), "partners")
    blocks = staged(levels.join(reached.groupBy("own", "level").agg(
        F.ceil(F.count("*") / block).cast("int").alias("partner_blocks")), ["own", "level"]), "blocks")

    def dealt(rows: DataFrame, by: str, mine: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.join(blocks, ["own", "level"]).select(
            *rows.columns, F.pmod(F.xxhash64(by), F.col(f"{mine}_blocks")).cast("int").alias(mine),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    return dealt(buyers, "customer_id", "buyer", "partner").join(
        dealt(reached, "product_id", "partner", "buyer"), ["own", "level", "buyer", "partner"]
    ).where("reach >= sure").select("customer_id", "product_id", "baskets")


def recommend_products(valid_orders: DataFrame, pairs: DataFrame, k: int = 5, block: int = 1000) -> DataFrame:
    """The k products most often ordered together with those a customer already ordered.

    A product's score is the sum of ``baskets`` over the pairs it forms with the customer's own
    products, which are never recommended. Columns: customer_id, rank, product_id, score; ties go
    to the smaller product_id.
    """
    own = staged(valid_orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                 .select("customer_id", "product_id").distinct(), "own-products")
    both = pairs.select(F.col("product_a").alias("own"), F.col("product_b").alias("product_id"), "baskets").unionByName(
        pairs.select(F.col("product_b").alias("own"), F.col("product_a").alias("product_id"), "baskets"))
    met = met_partners(own, staged(both, "product-pairs"), k, block).withColumn("owned", F.lit(False))
    scored = met.unionByName(own.select("*", F.lit(0).cast("long").alias("baskets"), F.lit(True).alias("owned"))) \
        .groupBy("customer_id", "product_id").agg(F.sum("baskets").alias("score"), F.max("owned").alias("owned"))
    ranked = top_k_per_group(scored.where(~F.col("owned")), ["customer_id"],
                             [F.col("score").desc(), F.col("product_id").asc()], k)
    return ranked.select("customer_id", "rank", "product_id", "score")
